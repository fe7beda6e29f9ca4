"""Sums per person and day from streams: equal to one batch read, and resumable."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from oracle import assert_matches_sql

from basketcast.plans.common import open_run
from basketcast.sources.tables import read_table
from basketcast.streaming import days
from basketcast.streaming.orders import stream_table

SQL = Path(__file__).resolve().parents[1] / "basketcast" / "streaming" / "sql" / "incremental_feature_state.sql"


def test_late_and_resumed_facts_end_in_the_sums_of_one_read(spark, small_dir):
    src, out = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("arrivals-", "days-"))
    static = {name: read_table(spark, small_dir, name) for name in days.STATIC}
    # Later halves first, and lines, payments and reviews before their orders.
    steps = [(1, days.STREAMED[1:]), (0, days.STREAMED[:1]), (1, days.STREAMED[:1]), (0, days.STREAMED[1:])]
    for half, names in steps:
        for name in days.STREAMED:
            table = pq.read_table(f"{small_dir}/{name}.parquet")
            middle = table.num_rows // 2
            part = table.slice(middle) if half else table.slice(0, middle)
            pq.write_table(part if name in names else table.slice(0, 0), f"{src}/{name}-{half}-{names[0]}.parquet")
        days.keep_days(spark, {name: stream_table(spark, src, name) for name in days.STREAMED}, static, out)
    changes = spark.read.parquet(f"{out}/day_changes")
    assert changes.select("batch_id").distinct().count() >= 3

    # A job started again with nothing new changes nothing.
    before = changes.count()
    days.keep_days(spark, {name: stream_table(spark, src, name) for name in days.STREAMED}, static, out)
    assert spark.read.parquet(f"{out}/day_changes").count() == before

    want = open_run(spark, small_dir).feature_table
    table = days.features_from_days(spark, out, static["customers"])
    assert table.dtypes == want.dtypes
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_days_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(days.incremental_feature_state(spark, folder), folder, SQL.read_text())
