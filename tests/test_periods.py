"""Training rows at many cutoffs, the backtest on the latest, and the choice of a learner."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketcast.config import DEFAULT_CONFIG
from basketcast.operators.sampling import stratified_folds
from basketcast.sources.tables import TABLE_NAMES

QUICK = replace(DEFAULT_CONFIG, fixed_rounds=3)


@pytest.fixture(scope="module")
def later_orders_changed(medium_dir):
    """The tables with every line of the last 90 days moved to one product."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {name: pq.read_table(f"{medium_dir}/{name}.parquet") for name in TABLE_NAMES}
    times = tables["purchase_orders"]["order_purchase_timestamp"]
    late = pc.fill_null(pc.and_(pc.greater(times, "2024-01-10"), pc.starts_with(times, "2024")), False)
    ids = tables["purchase_orders"].filter(late)["order_id"]
    items = tables["order_items"]
    moved = pc.if_else(pc.is_in(items["order_id"], ids.combine_chunks()), items["product_id"][0], items["product_id"])
    tables["order_items"] = items.set_column(items.schema.get_field_index("product_id"), "product_id", moved)
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def test_folds_keep_the_class_ratio(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    counts = {(r["fold"], r["label"]): r["count"] for r in stratified_folds(rows, "key", "label", 3, 1).groupBy("fold", "label").count().collect()}
    assert sorted(counts[f, 1] for f in range(3)) == [33, 33, 34]
    assert sum(counts.values()) == 1000
