"""Typed reading of the source tables from Parquet and CSV."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from basketcast.sources.tables import TABLE_NAMES, SourceError, read_sources, read_table


def _csv_dir(spark, parquet_dir: str) -> str:
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{parquet_dir}/{name}.parquet")
        df.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{out}/{name}.csv")
    return out


def test_csv_round_trip_gives_the_same_rows(spark, small_dir):
    csv_dir = _csv_dir(spark, small_dir)
    from_parquet = read_sources(spark, small_dir)
    from_csv = read_sources(spark, csv_dir, fmt="csv")
    for name in TABLE_NAMES:
        a = sorted(map(tuple, getattr(from_parquet, name).collect()), key=repr)
        b = sorted(map(tuple, getattr(from_csv, name).collect()), key=repr)
        if name == "purchase_orders":
            # CSV cannot tell an empty text from a missing one.
            a = [tuple(None if v == "" else v for v in r) for r in a]
        assert a == b, name


def test_missing_table_names_it(spark):
    empty = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    with pytest.raises(SourceError, match="customers"):
        read_table(spark, empty, "customers")


def test_missing_column_names_it(spark):
    d = tempfile.mkdtemp(prefix="nocol-", dir="/tmp")
    spark.createDataFrame([("a", "b")], "customer_id STRING, customer_state STRING").write.parquet(f"{d}/customers.parquet")
    with pytest.raises(SourceError, match="customer_unique_id"):
        read_table(spark, d, "customers")


def test_csv_with_bom_extra_reordered_columns_quoted_newlines_and_na(spark):
    d = Path(tempfile.mkdtemp(prefix="odd-csv-", dir="/tmp"))
    # Made-up review rows: a byte-order mark, an extra column, columns out of
    # order, a quoted comment spanning two lines and NA for a missing score.
    text = (
        "﻿review_score,extra,order_id,review_id,review_comment_message\r\n"
        '5,x,o1,r1,"good\r\nsecond line"\r\n'
        'NA,y,o2,r2,"say ""hi"""\r\n'
    )
    (d / "order_reviews.csv").write_text(text, encoding="utf-8")
    rows = read_table(spark, str(d), "order_reviews", fmt="csv").orderBy("review_id").collect()
    assert [tuple(r) for r in rows] == [("r1", "o1", 5), ("r2", "o2", None)]


def test_csv_keeps_padding_and_line_breaks_in_every_table(spark):
    d = Path(tempfile.mkdtemp(prefix="odd-csv-", dir="/tmp"))
    # A made-up account with a padded state and a town name over two lines.
    text = 'customer_id,customer_unique_id,customer_state,customer_city\na,p, SP,"two\nlines"\nb,q,"RS ",x\n'
    (d / "customers.csv").write_text(text, encoding="utf-8")
    rows = read_table(spark, str(d), "customers", fmt="csv").select("customer_id", "customer_state").collect()
    assert sorted(map(tuple, rows)) == [("a", " SP"), ("b", "RS ")]


def test_parquet_scan_reads_only_used_columns(spark, small_dir):
    plan = read_table(spark, small_dir, "purchase_orders")._jdf.queryExecution().executedPlan().toString()
    assert "order_approved_at" not in plan
