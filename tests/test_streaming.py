"""Streaming jobs end in the rows of their batch counterparts, across restarts."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from oracle import assert_matches_sql, reference_sql

from basketcast.plans import labelling
from basketcast.plans.common import open_run
from basketcast.sources.tables import read_raw_table, read_table
from basketcast.streaming import days
from basketcast.streaming import orders as so
from basketcast.streaming import refresh as sr

STREAM_SQL = Path(__file__).resolve().parents[1] / "basketcast" / "streaming" / "sql"


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def _split_table(src_dir: str, name: str, dest: str, parts: int) -> list[Path]:
    """Copy a table as ``parts`` files (later rows in later files) into ``dest``, not yet visible."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    n = table.num_rows
    staged = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = Path(dest) / f".{name}-part{i}.staging"
        pq.write_table(chunk, path)
        staged.append(path)
    return staged


def _publish(staged: Path, name: str, i: int) -> None:
    staged.rename(staged.parent / f"{name}-part{i}.parquet")


def test_order_ingest_equals_batch_and_survives_restart(spark, small_dir):
    out = _fresh("ingest-")
    stream = so.stream_table(spark, small_dir, "purchase_orders")
    valid, bad = so.ingest_orders(stream, out)
    so.ingest_orders(so.stream_table(spark, small_dir, "purchase_orders"), out)
    got = spark.read.parquet(valid)
    assert got.count() == got.select("order_id").distinct().count()
    assert_matches_sql(got, small_dir, reference_sql("clean_purchase_orders"))
    total = read_table(spark, small_dir, "purchase_orders").count()
    assert got.count() + spark.read.parquet(bad).count() == total


def test_order_ingest_with_rows_arriving_late(spark, small_dir):
    src = _fresh("arrivals-")
    out = _fresh("ingest-late-")
    staged = _split_table(small_dir, "purchase_orders", src, 3)
    # Newest rows first, oldest last: the oldest arrive late.
    for i in (2, 0, 1):
        _publish(staged[i], "purchase_orders", i)
        so.ingest_orders(so.stream_table(spark, src, "purchase_orders"), out)
    assert_matches_sql(spark.read.parquet(f"{out}/valid_orders"), small_dir, reference_sql("clean_purchase_orders"))


def test_daily_counts_match_batch(spark, small_dir):
    src = _fresh("daily-src-")
    out = _fresh("daily-")
    staged = _split_table(small_dir, "purchase_orders", src, 2)
    for i in (1, 0):
        _publish(staged[i], "purchase_orders", i)
        log = so.run_daily_counts(so.stream_table(spark, src, "purchase_orders"), out)
    sql = (STREAM_SQL / "streaming_daily_orders.sql").read_text()
    assert_matches_sql(so.current_daily_counts(spark, log), small_dir, sql)


def test_label_refresh_matches_batch_labels_with_lines_before_orders(spark, small_dir):
    src = _fresh("labels-src-")
    out = _fresh("labels-")
    order_parts = _split_table(small_dir, "purchase_orders", src, 2)
    line_parts = _split_table(small_dir, "order_items", src, 2)
    customers = read_table(spark, small_dir, "customers")
    args = (
        customers,
        read_table(spark, small_dir, "products"),
        read_table(spark, small_dir, "category_translation"),
    )
    # All lines first, then orders in two steps: lines wait for their orders.
    steps = [[(line_parts, "order_items", 0), (line_parts, "order_items", 1)],
             [(order_parts, "purchase_orders", 0)],
             [(order_parts, "purchase_orders", 1)]]
    for step in steps:
        for parts, name, i in step:
            _publish(parts[i], name, i)
        sr.run_label_refresh(
            spark, so.stream_table(spark, src, "purchase_orders"), so.stream_table(spark, src, "order_items"), *args, out
        )
    from basketcast.operators.prepare import customer_spine

    got = sr.current_labels(spark, out, customer_spine(customers))
    want = labelling.purchase_label(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    # Nothing new arrived: a further refresh finds nothing to change.
    changes = spark.read.schema(sr.CHANGES).parquet(f"{out}/label_changes").count()
    sr.run_label_refresh(
        spark, so.stream_table(spark, src, "purchase_orders"), so.stream_table(spark, src, "order_items"), *args, out
    )
    assert spark.read.schema(sr.CHANGES).parquet(f"{out}/label_changes").count() == changes


def test_feature_refresh_ends_in_batch_feature_table(spark, small_dir):
    got, want = days.incremental_feature_refresh(spark, small_dir), open_run(spark, small_dir).feature_table
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_streams_read_tables_stored_as_folders(spark, small_dir):
    src = _fresh("folders-")
    for name in ("customers", "products", "category_translation", *days.STREAMED):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{src}/{name}.parquet")
    out = _fresh("resumed-")
    for _ in range(2):  # the second job finds nothing new
        assert_matches_sql(so.streaming_order_ingest(spark, src, out), small_dir, reference_sql("clean_purchase_orders"))
    bad = spark.read.parquet(f"{out}/quarantine")
    assert set(bad.columns) == {*read_raw_table(spark, small_dir, "purchase_orders").columns, "reason"}
    assert_matches_sql(so.streaming_daily_orders(spark, src), small_dir, (STREAM_SQL / "streaming_daily_orders.sql").read_text())
    want = sorted(map(tuple, labelling.purchase_label(spark, small_dir).collect()))
    assert sum(label for _, label in want) > 0
    assert sorted(map(tuple, sr.streaming_label_refresh(spark, src).collect())) == want
    assert days.incremental_feature_refresh(spark, src).where("frequency > 0").count() > 0
