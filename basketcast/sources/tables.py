"""Typed readers for the seven source tables.

Tables are read by column name, never by position: extra columns may exist in
any order and are ignored, and each used column is cast to the type of its
schema.  A missing table or a missing used column stops the job with an error
that names it.  Only the used columns are selected, so a Parquet scan reads no
other column (``ReadSchema`` in the plan lists exactly these).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Used columns of each table and the Spark type each is read into.  Ids and
# category text are strings; money is two-place decimal; the purchase time is
# kept as text here and parsed by ``functions.times``.
TABLE_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "customers": (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_state", "string"),
    ),
    "purchase_orders": (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "string"),
    ),
    "order_items": (
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("price", "decimal(12,2)"),
    ),
    "products": (
        ("product_id", "string"),
        ("product_category_name", "string"),
    ),
    "category_translation": (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
    "order_payments": (
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "decimal(12,2)"),
    ),
    "order_reviews": (
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "int"),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


class SourceError(RuntimeError):
    """A source table or one of its used columns cannot be read."""


@dataclass(frozen=True)
class Sources:
    """The seven typed source tables.  Payments and reviews may be absent.

    When ``payments`` or ``reviews`` is ``None`` the feature table simply has
    no payment or review columns.
    """

    customers: DataFrame
    purchase_orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    category_translation: DataFrame
    order_payments: DataFrame | None = None
    order_reviews: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES if getattr(self, name) is not None}


def _path(data_dir: str, name: str, fmt: str, file_names: Mapping[str, str] | None) -> str:
    if file_names and name in file_names:
        return f"{data_dir.rstrip('/')}/{file_names[name]}"
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def _raw(spark: SparkSession, path: str, fmt: str, multiline: bool) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Every value is read as text and cast by name afterwards: a CSV schema
        # binds by position and would silently read the wrong columns.  Quoted
        # fields may hold newlines and doubled quotes.
        return (
            spark.read.option("header", True)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("inferSchema", False)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    raise ValueError(f"unsupported source format {fmt!r}")


def typed_table(raw: DataFrame, name: str) -> DataFrame:
    """Select the used columns of ``name`` by header and cast them to their types."""
    # A UTF-8 byte-order mark may stick to the first CSV header.
    by_clean_name = {c.lstrip("\ufeff").strip(): c for c in raw.columns}
    missing = [c for c, _ in TABLE_SCHEMAS[name] if c not in by_clean_name]
    if missing:
        raise SourceError(f"table {name} lacks column(s): {', '.join(missing)}")
    cols = []
    for col, typ in TABLE_SCHEMAS[name]:
        source = F.col(f"`{by_clean_name[col]}`")
        if dict(raw.dtypes)[by_clean_name[col]] == typ:
            cols.append(source.alias(col))
        elif typ == "string":
            cols.append(source.cast("string").alias(col))
        else:
            # Text such as NA or NaN in a numeric column becomes null, as do
            # values that do not fit the type.
            cols.append(F.trim(source.cast("string")).try_cast(typ).alias(col))
    return raw.select(*cols)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str = "parquet",
    file_names: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read one source table with its fixed schema.

    Quoted CSV values may hold line breaks, so one task reads a CSV file whole;
    store large tables as several files. Without such breaks, turn ``multiline``
    off and Spark splits the files.
    """
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    path = _path(data_dir, name, fmt, file_names)
    try:
        raw = _raw(spark, path, fmt, multiline)
    except AnalysisException as exc:
        raise SourceError(f"cannot read table {name} at {path}: {exc}") from exc
    return typed_table(raw, name)


def read_sources(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    file_names: Mapping[str, str] | None = None,
    tables: Iterable[str] = TABLE_NAMES,
) -> Sources:
    """Read the requested tables (by default all seven) as a ``Sources`` bundle.

    Tables not requested are left as ``None`` when optional (payments and
    reviews) and are an error otherwise.
    """
    wanted = set(tables)
    frames: dict[str, DataFrame | None] = {}
    for name in TABLE_NAMES:
        if name in wanted:
            frames[name] = read_table(spark, data_dir, name, fmt, file_names)
        elif name in ("order_payments", "order_reviews"):
            frames[name] = None
        else:
            raise ValueError(f"table {name} is required")
    return Sources(**frames)


def read_raw_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a table with every column it has, for reports that look at whole rows."""
    path = _path(data_dir, name, fmt, None)
    try:
        return _raw(spark, path, fmt, True)
    except AnalysisException as exc:
        raise SourceError(f"cannot read table {name} at {path}: {exc}") from exc


def write_typed_copies(sources: Sources, out_dir: str) -> dict[str, str]:
    """Write each typed table as Parquet below ``out_dir``; return the paths."""
    paths = {}
    for name, df in sources.as_dict().items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def row_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """One row per written table: ``table_name`` and ``row_count``."""
    parts = [
        spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").cast("bigint").alias("row_count")
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
