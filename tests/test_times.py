"""Purchase times are valid only as the exact text of a real date and time."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketcast.functions.times import parse_purchase_time


def test_only_exact_times_are_valid(spark):
    texts = {
        "2023-01-02 03:04:05": True,
        "2023-01-02T03:04:05": True,
        "2023-01-02 03:04:05\n": False,
        " 2023-01-02 03:04:05": False,
        "2023-02-30 03:04:05": False,
        "02-01-2023 03:04:05": False,
        "": False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", parse_purchase_time(F.col("t")).isNotNull()).collect()
    assert dict(map(tuple, rows)) == texts
