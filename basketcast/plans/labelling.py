"""Jobs about the prediction window and who buys in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.times import days_before
from basketcast.operators import labels as lab
from basketcast.operators.joins import broadcast_if_small
from basketcast.plans.common import open_run, output_dir, write_table

PERSON = "customer_unique_id"
LABEL_TABLES = ["customers", "purchase_orders", "order_items", "products", "category_translation"]


def prediction_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed in the 90-day prediction window."""
    return open_run(spark, data_dir, tables=LABEL_TABLES).window_orders.select(
        "order_id", "customer_id", "purchase_ts"
    )


def target_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window order lines whose product is in the target category."""
    return open_run(spark, data_dir, tables=LABEL_TABLES).target_lines.select(
        "order_id", "order_item_id", "product_id", "price"
    )


def target_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons who bought the target category in the window."""
    return open_run(spark, data_dir, tables=LABEL_TABLES).buyers


def purchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with label 1 if a window buyer of the target category, else 0."""
    return open_run(spark, data_dir, tables=LABEL_TABLES).labels.select(PERSON, "label")


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons, buyers and positive rate."""
    return lab.label_summary(open_run(spark, data_dir, tables=LABEL_TABLES).labels)


def build_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the person label table and return it as written."""
    labels = open_run(spark, data_dir, tables=LABEL_TABLES).labels.select(PERSON, "label")
    return write_table(labels, f"{output_dir(spark, 'labels')}/labels")


def label_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons, buyers and positive rate per person state (null is its own group)."""
    labels = open_run(spark, data_dir, tables=LABEL_TABLES).labels
    return labels.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"),
        F.sum("label").cast("bigint").alias("buyers"),
        (F.sum("label") / F.count(F.lit(1))).cast("double").alias("positive_rate"),
    )


def history_person_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of persons with at least one history order, of any status."""
    run = open_run(spark, data_dir, tables=LABEL_TABLES)
    with_history = run.history_orders.select(PERSON)
    return run.labels.join(with_history, PERSON, "left_semi").select(PERSON, "label")


def multi_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (person, English category) bought in the window."""
    run = open_run(spark, data_dir, tables=LABEL_TABLES)
    return lab.category_buyer_pairs(run.enriched_items, run.window_orders, run.id_map)


def category_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window buyers and positive rate for every English category, sold or not."""
    run = open_run(spark, data_dir, tables=LABEL_TABLES)
    pairs = lab.category_buyer_pairs(run.enriched_items, run.window_orders, run.id_map)
    buyers = pairs.groupBy("category_english").agg(F.count(F.lit(1)).alias("buyers"))
    persons = run.person_states.select(F.count(F.lit(1))).scalar()
    names = run.sources.category_translation.select(
        F.col("product_category_name_english").alias("category_english")
    ).distinct()
    return broadcast_if_small(names).join(buyers, "category_english", "left").select(
        "category_english",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        persons.cast("bigint").alias("persons"),
        F.try_divide(F.coalesce("buyers", F.lit(0)).cast("double"), persons).alias("positive_rate"),
    )


# Prediction horizons compared by ``horizon_positive_rates``.
HORIZONS_DAYS = (30, 60, 90, 180)


def horizon_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target buyers and positive rate for windows of 30, 60, 90 and 180 days.

    One pass: each buyer keeps the time of their latest target order, and a
    person buys within ``d`` days when that time is at or after the window
    start of ``d``.
    """
    run = open_run(spark, data_dir, tables=LABEL_TABLES)
    latest = run.bounds.max_date
    starts = {d: days_before(latest, d - 1) for d in HORIZONS_DAYS}
    last = (
        run.person_orders.where(F.col("purchase_ts") >= starts[max(HORIZONS_DAYS)])
        .join(run.target_spend, "order_id", "left_semi")
        .groupBy(PERSON)
        .agg(F.max("purchase_ts").alias("_last"))
    )
    persons = run.person_states.select(F.count(F.lit(1))).scalar()
    counts = last.agg(
        *[
            F.count_if(F.col("_last") >= starts[d]).alias(f"d{d}")
            for d in HORIZONS_DAYS
        ]
    )
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("prediction_days"), F.col(f"d{d}").alias("buyers")) for d in HORIZONS_DAYS])
        ).alias("h")
    )
    return stacked.select(
        F.col("h.prediction_days").cast("int").alias("prediction_days"),
        F.col("h.buyers").cast("bigint").alias("buyers"),
        persons.cast("bigint").alias("persons"),
        F.try_divide(F.col("h.buyers").cast("double"), persons).alias("positive_rate"),
    )


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers of each English category over all valid orders.

    HyperLogLog++ with a 1% relative standard deviation: fixed memory per
    category however many persons buy it.
    """
    run = open_run(spark, data_dir, tables=LABEL_TABLES)
    order_cats = (
        run.enriched_items.where(F.col("category_english").isNotNull())
        .select("order_id", "category_english")
        .distinct()
    )
    buyer_rows = (
        run.valid_orders.select("order_id", "customer_id")
        .join(order_cats, "order_id")
        .join(run.id_map, "customer_id")
    )
    return buyer_rows.groupBy("category_english").agg(
        F.approx_count_distinct(PERSON, rsd=0.01).cast("double").alias("approx_buyers")
    )

