"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketcast.session import new_run_dir

#: Bytes of text that a sample holds, at most, and the most that one of its texts has.
SAMPLE_BYTES = 512 << 20
LONGEST = SAMPLE_BYTES // 64


def id_remainder(doc_id: Column, parts: int) -> Column:
    """The part of a fixed split that an id falls in: crc32 of its text, modulo ``parts``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, seed: int, *more: str) -> DataFrame:
    """(doc_id, text, label and the columns ``more``) of at most ``size`` labelled documents, half of each class at most.

    The sample is drawn by a seeded hash of the id, the same on every run. Only
    the drawn ids (``size`` rows) are broadcast, so no text is shuffled. Rows
    without a label or an id are passed over; an id labelled twice counts once.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    drawn = [marked.where(F.col("label") == y).orderBy(order, "doc_id").limit(size // 2) for y in (0, 1)]
    ids = drawn[0].union(drawn[1]).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text", *more).join(F.broadcast(ids), "doc_id")


def fetch_sample(rows: DataFrame, seed: int) -> pa.Table:
    """Bring a sample with (doc_id, text) to the driver, as much of it as fits into SAMPLE_BYTES.

    Whole texts are taken in the order of a seeded hash until the bound is reached;
    single texts over LONGEST are passed over.
    """
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "sample")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("size")).where(F.col("size") <= LONGEST)
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id"))  # ids and sizes of the sample alone
    fitting = sizes.select("doc_id", so_far.alias("total")).where(F.col("total") <= SAMPLE_BYTES).select("doc_id").distinct()
    return rows.join(F.broadcast(fitting), "doc_id", "left_semi").toArrow()
