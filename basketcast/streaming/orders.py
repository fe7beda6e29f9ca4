"""Structured Streaming over arriving orders.

Orders are read as a file stream in arrival order.  Rows that arrive after
newer ones are still accepted: nothing here uses a watermark, because no
lateness limit applies.  Each job keeps its progress in a checkpoint folder,
so stopping and restarting with the same output folder neither loses nor
repeats a row: file sinks commit each micro-batch once, and the day-count
log is written so that a repeated batch cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import prepare as prep
from basketcast.plans.common import output_dir
from basketcast.sources.tables import TABLE_SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started meanwhile keep their state in RocksDB, since it grows with the data."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def table_schema(name: str) -> str:
    """Stream schema of a source table (DDL): its used columns with their types."""
    return ", ".join(f"{c} {t}" for c, t in TABLE_SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None, whole_rows: bool = False
) -> DataFrame:
    """Stream table ``name`` in ``data_dir``: one file, several (``name*.parquet``) or folders of part files.

    ``whole_rows`` keeps every column that the table has when the stream starts.
    """
    path = f"{data_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema if whole_rows else table_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ingest_orders(stream: DataFrame, out_dir: str) -> tuple[str, str]:
    """Append valid orders and quarantined rows from an order stream; run until caught up.

    Returns the paths of the valid-order table and the quarantine table.
    Calling again with the same ``out_dir`` resumes from the checkpoints.
    """
    valid_path, bad_path = f"{out_dir}/valid_orders", f"{out_dir}/quarantine"
    queries = [
        prep.clean_orders(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/valid")
        .trigger(availableNow=True)
        .start(valid_path),
        prep.quarantined_orders(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start(bad_path),
    ]
    for q in queries:
        q.awaitTermination()
    return valid_path, bad_path


def streaming_order_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid orders appended once each from purchase_orders read as a stream.

    A job started again with the ``out_dir`` of an earlier one goes on where that stopped.
    """
    stream = stream_table(spark, data_dir, "purchase_orders", whole_rows=True)
    valid_path, _ = ingest_orders(stream, out_dir or output_dir(spark, "order-stream"))
    return spark.read.parquet(valid_path)


def daily_order_counts(stream: DataFrame) -> DataFrame:
    """Running count of valid orders per purchase day and status (update mode)."""
    valid = prep.clean_orders(stream)
    return valid.groupBy(F.to_date("purchase_ts").alias("purchase_date"), "order_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )


def run_daily_counts(stream: DataFrame, out_dir: str) -> str:
    """Maintain day counts in an update log until caught up; return the log path.

    Each micro-batch appends its updated ``(day, status, orders)`` rows with
    the batch id.  The current table is the row of the latest batch per key
    (``current_daily_counts``); a batch that runs twice appends identical
    rows, so the result is unchanged.  State holds one count per day and
    status, which stays small without a watermark.
    """
    log = f"{out_dir}/daily_count_updates"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log)

    q = (
        daily_order_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/daily")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return log


def current_daily_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Latest count per (purchase_date, order_status) from the update log."""
    return (
        spark.read.parquet(log_path)
        .groupBy("purchase_date", "order_status")
        .agg(F.max_by("orders", "batch_id").alias("orders"))
    )


def streaming_daily_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid orders per purchase day and status, counted from an order stream; ``out_dir`` resumes a job."""
    stream = stream_table(spark, data_dir, "purchase_orders")
    log = run_daily_counts(stream, out_dir or output_dir(spark, "daily-orders"))
    return current_daily_counts(spark, log)
