"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from basketcast.sources.tables import TABLE_NAMES

SQL_DIR = Path(__file__).resolve().parents[1] / "basketcast" / "plans" / "sql"

# DuckDB type names and the Spark simple-string type each corresponds to.
DUCK_TO_SPARK = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
}


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_query(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in TABLE_NAMES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return names, types, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_type_of_duck(t: str) -> str:
    if t.endswith("[]"):
        return f"array<{spark_type_of_duck(t[:-2])}>"
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return DUCK_TO_SPARK.get(t, t.lower())


def assert_matches_sql(df, data_dir: str, sql: str, check_types: bool = True) -> None:
    names, types, expected = duck_query(data_dir, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    if check_types:
        got = [t for _, t in df.dtypes]
        want = [spark_type_of_duck(t) for t in types]
        assert got == want, f"types {got} != {want}"
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a, e = normalise(actual), normalise(expected)
    for x, y in zip(a, e):
        assert x == y, f"row {x} != {y}"
