"""Keep the label table current while orders and order lines stream in.

Orders and lines arrive as two file streams, in any order and without a
lateness limit: a line that arrives before its order counts once the order
arrives.  Two streaming queries keep what labelling needs:

1. the latest purchase time, as an append-only log of per-batch maxima
   (stateless; a repeated batch appends the same maximum again);
2. target orders, from a stream-stream inner join of valid orders with
   target-category lines.  Without a watermark the join keeps both sides in
   Spark's state store keyed by ``order_id``, so a late order or line is
   matched whenever its partner arrives, and each micro-batch only looks up
   its own new rows.  Matches go to a file sink, committed once per batch.

After each micro-batch of matches, persons whose label flipped (a new target
order, or the window moving past their last one) or whose last target
purchase moved are appended to a label change log, which also records that
last purchase time; a batch therefore merges only its own matches with the
log.  The label table is the latest change per person, 0 for everyone else;
a refresh that runs twice finds nothing left to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.config import DEFAULT_CONFIG, JobConfig
from basketcast.functions.times import days_before
from basketcast.operators import prepare as prep
from basketcast.plans.common import output_dir
from basketcast.sources.tables import read_table
from basketcast.streaming.orders import state_on_disk, stream_table

PERSON = "customer_unique_id"
LATEST = "latest_ts TIMESTAMP_NTZ, batch_id BIGINT"
CHANGES = f"{PERSON} STRING, label INT, last_target_ts TIMESTAMP_NTZ, batch_id BIGINT"


def target_orders_stream(orders: DataFrame, items: DataFrame, target_products: DataFrame) -> DataFrame:
    """Stream of valid orders that have a target-category line.

    A stream-static semi join keeps target lines only; the stream-stream
    inner join then pairs them with their orders in either arrival order.
    An order with several target lines appears once per line, which changes
    no latest time.
    """
    valid = prep.clean_orders(orders).select("order_id", "customer_id", "purchase_ts")
    lines = items.join(target_products, "product_id", "left_semi").select("order_id")
    return valid.join(lines, "order_id")


def current_labels(spark: SparkSession, out_dir: str, persons: DataFrame) -> DataFrame:
    """The label table: every person, 1 if their latest change says so."""
    latest = (
        spark.read.schema(CHANGES).parquet(f"{out_dir}/label_changes")
        .groupBy(PERSON)
        .agg(F.max_by("label", "batch_id").alias("_label"))
    )
    return persons.join(latest, PERSON, "left").select(
        PERSON, F.coalesce("_label", F.lit(0)).cast("int").alias("label")
    )


def refresh_labels(
    spark: SparkSession,
    out_dir: str,
    id_map: DataFrame,
    prediction_days: int,
    change_id: int,
    new_targets: DataFrame | None = None,
) -> None:
    """Append a change for every person whose label or last target purchase moved.

    The change log carries each person's last target purchase time, so a
    refresh merges the log's latest state with this batch's target orders
    only (``new_targets``, none for a settling pass) and never re-reads
    earlier orders: the work per batch grows with the batch and the number
    of buyers, not with all orders seen.  A person turns 1 when their last
    target purchase is in the window and 0 when the window moves past it.
    ``change_id`` must exceed every id already in the log.
    """
    latest = spark.read.schema(LATEST).parquet(f"{out_dir}/latest_purchase").select(F.max("latest_ts")).scalar()
    window_start = days_before(latest, prediction_days - 1)
    known = (
        spark.read.schema(CHANGES).parquet(f"{out_dir}/label_changes")
        .groupBy(PERSON)
        .agg(F.max_by(F.struct("label", "last_target_ts"), "batch_id").alias("_s"))
        .select(PERSON, F.col("_s.label").alias("_was"), F.col("_s.last_target_ts").alias("_last"))
    )
    if new_targets is None:
        merged = known.withColumn("_arrived", F.lit(None).cast("timestamp_ntz"))
    else:
        arrived = (
            new_targets.join(id_map, "customer_id")
            .groupBy(PERSON)
            .agg(F.max("purchase_ts").alias("_arrived"))
        )
        merged = known.join(arrived, PERSON, "full_outer")
    last = F.greatest("_last", "_arrived")
    rows = merged.select(
        PERSON,
        F.coalesce("_was", F.lit(0)).alias("_was"),
        "_last",
        last.alias("last_target_ts"),
        F.coalesce((last >= window_start).cast("int"), F.lit(0)).alias("label"),
    )
    changed = rows.where((F.col("label") != F.col("_was")) | ~F.col("last_target_ts").eqNullSafe(F.col("_last")))
    changed.select(
        PERSON, F.col("label").cast("int"), "last_target_ts", F.lit(change_id).cast("bigint").alias("batch_id")
    ).write.mode("append").parquet(f"{out_dir}/label_changes")


def run_label_refresh(
    spark: SparkSession,
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    out_dir: str,
    config: JobConfig = DEFAULT_CONFIG,
    order_stream_copy: DataFrame | None = None,
) -> None:
    """Process both streams until caught up, keeping the label change log current.

    ``order_stream_copy`` is a second reader of the same order files for the
    latest-time query (one streaming source per query); it defaults to
    ``orders``, which Spark reads again for the second query.
    """
    target_products = (
        prep.product_categories(products, translation)
        .where(F.col("category_english") == F.lit(config.target_category))
        .select("product_id")
    )
    id_map = prep.identity_map(customers)
    for path, schema in ((f"{out_dir}/label_changes", CHANGES), (f"{out_dir}/latest_purchase", LATEST)):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def keep_latest(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.max("purchase_ts").alias("latest_ts")).where(F.col("latest_ts").isNotNull()).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).write.mode("append").parquet(f"{out_dir}/latest_purchase")

    latest_q = (
        prep.clean_orders(order_stream_copy if order_stream_copy is not None else orders)
        .writeStream.foreachBatch(keep_latest)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/latest")
        .trigger(availableNow=True)
        .start()
    )
    latest_q.awaitTermination()

    def keep_targets(batch: DataFrame, batch_id: int) -> None:
        refresh_labels(
            spark, out_dir, id_map, config.prediction_days, _next_change_id(spark, out_dir), new_targets=batch
        )

    with state_on_disk(spark):
        match_q = (
            target_orders_stream(orders, items, target_products)
            .writeStream.foreachBatch(keep_targets)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/targets")
            .trigger(availableNow=True)
            .start()
        )
        match_q.awaitTermination()
    # The window may have moved after the last match; settle every label.
    refresh_labels(spark, out_dir, id_map, config.prediction_days, _next_change_id(spark, out_dir))


def _next_change_id(spark: SparkSession, out_dir: str) -> int:
    """One more than the largest id in the change log (0 for an empty log)."""
    last = spark.read.schema(CHANGES).parquet(f"{out_dir}/label_changes").select(F.max("batch_id")).first()[0]
    return 0 if last is None else int(last) + 1


def streaming_label_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Person labels kept current from streamed orders and order lines; ``out_dir`` resumes a job."""
    out = out_dir or output_dir(spark, "label-stream")
    customers = read_table(spark, data_dir, "customers")
    run_label_refresh(
        spark,
        stream_table(spark, data_dir, "purchase_orders"),
        stream_table(spark, data_dir, "order_items"),
        customers,
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_translation"),
        out,
    )
    return current_labels(spark, out, prep.customer_spine(customers))
