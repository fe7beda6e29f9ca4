"""Data-quality reports over the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unmatched_reference_count(
    check_name: str, rows: DataFrame, key: str, targets: DataFrame, target_key: str
) -> DataFrame:
    """One row: ``check_name``, rows checked and rows whose ``key`` has no match.

    The target keys are reduced to distinct values and joined with a marker,
    so each checked row is counted once however many targets share its key.
    Rows are counted per key before the join, so a key that many rows share
    adds one row to it.
    """
    marks = targets.select(F.col(target_key).alias("_k")).distinct().withColumn("_hit", F.lit(1))
    counts = rows.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = counts.join(marks, "_k", "left")
    return joined.agg(
        F.lit(check_name).alias("check_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_failing"),
    )


def repeated_rows(name: str, table: DataFrame, key: list[str]) -> DataFrame:
    """One row: total rows, distinct whole rows, extra copies and conflicting keys.

    Whole rows are grouped with null equal to null.  A key conflicts when two
    or more different rows carry it.  Both steps are grouped aggregations with
    partial aggregation, so a heavily repeated row never reaches one task whole.
    """
    cols = table.columns
    distinct_rows = table.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"))
    totals = distinct_rows.agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    conflicts = per_key.select(F.count_if(F.col("_variants") > 1).cast("bigint")).scalar()
    return totals.select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
        conflicts.alias("key_conflicts"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def untranslated_categories(products: DataFrame, translation: DataFrame, items: DataFrame) -> DataFrame:
    """Source categories without an English name, with product and order-line counts.

    Lines are counted per product before the join to products, so a
    best-selling product adds one row to the join instead of all its lines.
    """
    names = translation.select(F.col("product_category_name").alias("_name")).distinct()
    untranslated = products.join(
        names, products["product_category_name"] == F.col("_name"), "left_anti"
    ).select("product_id", "product_category_name")
    lines = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        untranslated.join(lines, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("products"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("order_lines"),
        )
    )
