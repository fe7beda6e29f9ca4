"""Purchase histories kept as sums per person and day while facts stream in.

Orders, lines, payments and reviews arrive as streams, in any order and however
late. Three streaming queries turn them into sums that a feature table needs:

1. valid orders land with their person, once each;
2. a stream-stream join gives every line, payment and review the person and time
   of its order. Whichever comes first waits in the state store, without a limit;
3. a streaming aggregation keeps one row of sums per person and purchase day. Each
   micro-batch appends the days that it changed, and no others, to a log.

The current days are the latest row of each in the log. A job that starts again
with the same folder goes on from its checkpoints: files are committed once, and a
batch that runs twice appends the same sums again.

A feature table adds up whole days. Only the cutoff's own day has orders on both
sides of the cutoff, so that day alone is added up from its facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.config import DEFAULT_CONFIG, JobConfig
from basketcast.operators import labels as lab
from basketcast.operators import prepare as prep
from basketcast.operators import totals as tot
from basketcast.plans.common import output_dir, write_table
from basketcast.sources.tables import read_table
from basketcast.streaming.orders import state_on_disk, stream_table

PERSON = tot.PERSON
STREAMED = ("purchase_orders", "order_items", "order_payments", "order_reviews")
STATIC = ("customers", "products", "category_translation")
FACTS = f"{tot.FACT}, {PERSON} STRING, purchase_ts TIMESTAMP_NTZ"


def keep_days(spark: SparkSession, streams: dict[str, DataFrame], static: dict[str, DataFrame], out_dir: str, config: JobConfig = DEFAULT_CONFIG) -> None:
    """Take in everything that has arrived on the four streams."""
    cats = prep.product_categories(static["products"], static["category_translation"])
    target = cats.where(F.col("category_english") == F.lit(config.target_category))
    orders = prep.clean_orders(streams["purchase_orders"]).join(prep.identity_map(static["customers"]), "customer_id", "left")
    details = tot.order_details(streams["order_items"], target, streams["order_payments"], streams["order_reviews"])
    landed = {
        "orders": tot.orders_as_facts(orders),
        "details": tot.with_orders(details, orders.where(F.col(PERSON).isNotNull())),
    }
    with state_on_disk(spark):
        queries = [
            facts.writeStream.format("parquet")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start(f"{out_dir}/{name}")
            for name, facts in landed.items()
        ]
        for query in queries:
            query.awaitTermination()

        def append(batch: DataFrame, batch_id: int) -> None:
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out_dir}/day_changes")

        facts = [spark.readStream.schema(FACTS).parquet(f"{out_dir}/{name}") for name in landed]
        day = F.to_date("purchase_ts").alias("purchase_day")
        days = tot.totals(facts[0].union(facts[1]), PERSON, day)
        query = (
            days.writeStream.outputMode("update")
            .foreachBatch(append)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/days")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def stored_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current sums of each person and day; orders of unknown accounts have no person."""
    log = spark.read.parquet(f"{out_dir}/day_changes")
    sums = [c for c in log.columns if c not in (PERSON, "purchase_day", "batch_id")]
    latest = log.groupBy(PERSON, "purchase_day").agg(F.max_by(F.struct(*sums), "batch_id").alias("latest"))
    return latest.select(PERSON, "purchase_day", "latest.*")


def features_from_days(spark: SparkSession, out_dir: str, customers: DataFrame, config: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """The person feature table, to the second, from the stored days."""
    days = stored_days(spark, out_dir)
    bounds = lab.bounds_of(days.withColumnRenamed("last_purchase", "purchase_ts"), config.prediction_days)
    known = days.where(F.col(PERSON).isNotNull())
    facts = [spark.read.schema(FACTS).parquet(f"{out_dir}/{name}") for name in ("orders", "details")]
    # Files hold facts as they arrived, mostly by time, so few of them have any of this day.
    cut_day = facts[0].union(facts[1]).where((F.col("purchase_ts") >= F.to_date(bounds.cutoff)) & (F.col("purchase_ts") <= bounds.cutoff))
    partial = tot.totals(cut_day.where(F.col(PERSON).isNotNull()), PERSON)
    history = known.where(F.col("purchase_day") < F.to_date(bounds.cutoff)).drop("purchase_day").unionByName(partial)
    history = history.groupBy(PERSON).agg(*tot.add_up())
    buyers = known.where(F.col("last_target_purchase") >= bounds.window_start).select(PERSON).distinct()
    persons = lab.purchase_label(prep.person_states(customers), buyers)
    fill = history.select(tot.review_mean().alias("mean")).select(F.coalesce(F.median("mean"), F.lit(float(config.neutral_review_score)))).scalar()
    table = persons.join(history, PERSON, "left")
    return table.select(PERSON, "label", "customer_state", *tot.history_features(bounds.cutoff, fill, config))


def _take_in(spark: SparkSession, data_dir: str, out_dir: str | None) -> tuple[str, dict[str, DataFrame]]:
    out = out_dir or output_dir(spark, "person-days")
    static = {name: read_table(spark, data_dir, name) for name in STATIC}
    keep_days(spark, {name: stream_table(spark, data_dir, name) for name in STREAMED}, static, out)
    return out, static


def incremental_feature_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sums of orders, spend, payments and reviews for each person and purchase day, kept from streams.

    ``out_dir`` resumes a job. The feature table that follows from the days is
    written each time, to a folder of its own.
    """
    out, static = _take_in(spark, data_dir, out_dir)
    write_table(features_from_days(spark, out, static["customers"]), f"{output_dir(spark, 'refreshed-features')}/feature_table")
    days = stored_days(spark, out).where(F.col(PERSON).isNotNull())
    money = {c: F.col(c).cast("double") for c in ("monetary", "target_amount", "payment_value_sum")}
    columns = (
        "orders", "last_purchase", "monetary", "target_orders", "target_amount", "last_target_purchase", "payments",
        "payment_types", "installments_sum", "installments_max", "payment_value_sum", "reviews", "review_scores",
    )
    return days.withColumns(money).select(PERSON, "purchase_day", *columns)


def incremental_feature_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The person feature table after all orders, lines, payments and reviews that streams have brought.

    ``out_dir`` resumes a job; each refresh writes a feature table of its own.
    """
    out, static = _take_in(spark, data_dir, out_dir)
    return write_table(features_from_days(spark, out, static["customers"]), f"{output_dir(spark, 'refreshed-features')}/feature_table")
