"""Jobs that build per-person history features at the feature cutoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import drift
from basketcast.operators import features as feat
from basketcast.operators.ordered import score_counts, with_counts_below
from basketcast.plans.common import open_run, output_dir, write_table
from basketcast.plans.propensity import HISTORY_TABLES, PropensityRun

PERSON = feat.PERSON
RFM_TABLES = ["customers", "purchase_orders", "order_items", "products", "category_translation"]


def history_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders at or before the cutoff with the person who placed them (null if unknown)."""
    run = open_run(spark, data_dir, tables=RFM_TABLES)
    return feat.history_orders(run.valid_orders, run.id_map, run.bounds)


def history_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of history orders with person and English category."""
    return open_run(spark, data_dir, tables=RFM_TABLES).history_items.select(
        "order_id", "product_id", "price", PERSON, "category_english"
    )


def history_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of history orders with the person."""
    return open_run(spark, data_dir).history_payments.select(
        "order_id", "payment_type", "payment_installments", "payment_value", PERSON
    )


def history_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of history orders with the person, selected by the order's time."""
    return open_run(spark, data_dir).history_reviews.select("review_id", "order_id", "review_score", PERSON)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    run = open_run(spark, data_dir, tables=RFM_TABLES)
    joined = run.person_states.select(PERSON).join(run.spend_block, PERSON, "left")
    return joined.select(
        PERSON,
        F.coalesce("recency", F.lit(run.config.recency_default)).cast("int").alias("recency"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
    )


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each person's last history order to the cutoff, 9999 without one."""
    return rfm_features(spark, data_dir).select(PERSON, "recency")


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct history orders per person, 0 without history."""
    return rfm_features(spark, data_dir).select(PERSON, "frequency")


def monetary_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of history line prices per person, 0 without history."""
    return rfm_features(spark, data_dir).select(PERSON, "monetary")


def rfm_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend of every person with history, each ranked from 1 to 5 (best).

    A rank follows from the share of persons with a worse value; equal values share it.
    """
    run = open_run(spark, data_dir, tables=RFM_TABLES)
    measures = {"recency": -F.col("recency"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("double").alias("score")) for m, v in measures.items()]))
    out = output_dir(spark, "rfm-values")
    long = write_table(run.spend_block.select(PERSON, values.alias("v")).select(PERSON, "v.*"), f"{out}/values")
    below = with_counts_below(score_counts(long.withColumn("label", F.lit(1)), by=["measure"]), by=["measure"])
    rank = (1 + F.floor(5 * F.col("pos_below") / F.col("P"))).cast("int").alias("rank")
    # Most persons share a frequency; with the ranks written, Spark can split or broadcast them.
    ranks = write_table(below.select("measure", "score", rank), f"{out}/ranks")
    ranked = long.join(ranks, ["measure", "score"])
    return ranked.groupBy(PERSON).agg(*[F.max(F.when(F.col("measure") == m, F.col("rank"))).alias(f"{m}_rank") for m in measures])


def purchase_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each person with history last bought, and how often they do."""
    return feat.purchase_times(open_run(spark, data_dir, tables=RFM_TABLES).history_orders)


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, spend and recency of history orders holding a target-category line."""
    run = open_run(spark, data_dir, tables=RFM_TABLES)
    joined = run.person_states.select(PERSON).join(run.target_block, PERSON, "left")
    return joined.select(
        PERSON,
        F.coalesce("target_purchase_count", F.lit(0)).cast("bigint").alias("target_purchase_count"),
        F.coalesce("target_purchase_amount", F.lit(0.0)).alias("target_purchase_amount"),
        F.coalesce("target_recency", F.lit(run.config.recency_default)).cast("int").alias("target_recency"),
    )


def prior_purchase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for persons with a target-category history order, else 0."""
    return category_history(spark, data_dir).select(
        PERSON, (F.col("target_purchase_count") > 0).cast("int").alias("has_purchased_target_before")
    )


def category_spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History orders, spend and recency per person and English category."""
    run = open_run(spark, data_dir, tables=RFM_TABLES)
    return feat.category_spend_history(run.enriched_items, run.history_orders, run.bounds)


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment type count, instalment mean and max, value sum and mean per person."""
    run = open_run(spark, data_dir)
    joined = run.person_states.select(PERSON).join(run.payment_block, PERSON, "left")
    return joined.select(
        PERSON,
        F.coalesce("payment_types_count", F.lit(0)).cast("bigint").alias("payment_types_count"),
        F.coalesce("payment_installments_mean", F.lit(0.0)).alias("payment_installments_mean"),
        F.coalesce("payment_installments_max", F.lit(0)).cast("int").alias("payment_installments_max"),
        F.coalesce("payment_value_sum", F.lit(0.0)).alias("payment_value_sum"),
        F.coalesce("payment_value_mean", F.lit(0.0)).alias("payment_value_mean"),
    )


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review mean, median, minimum and count per person with history reviews."""
    return open_run(spark, data_dir).review_block


def review_fill_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number that fills missing review scores."""
    run = open_run(spark, data_dir)
    return feat.review_fill_value(run.review_block, run.config.neutral_review_score)


def approx_review_fill_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review fill value from a bounded-memory quantile sketch."""
    run = open_run(spark, data_dir)
    return feat.approx_review_fill_value(run.review_block, run.config.neutral_review_score)


def impute_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores for every person, missing ones filled, with the review count."""
    return open_run(spark, data_dir).imputed_reviews


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the person feature table (label, state, sixteen features) and return it."""
    table = open_run(spark, data_dir).feature_table
    return write_table(table, f"{output_dir(spark, 'features')}/feature_table")


def feature_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over the feature table: persons, positives, sums and default counts.

    Money totals are summed exactly from the decimal per-person sums.
    """
    run = open_run(spark, data_dir)
    table = (
        run.labels.select(PERSON, "label")
        .join(run.spend_block, PERSON, "left")
        .join(run.target_block, PERSON, "left")
        .join(run.payment_block.select(PERSON, "payment_value_exact"), PERSON, "left")
        .join(run.review_block.select(PERSON, "review_count", "review_score_mean"), PERSON, "left")
    )
    return table.agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"),
        F.sum("label").cast("bigint").alias("positives"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("frequency_sum"),
        F.coalesce(F.sum("monetary_exact"), F.lit(0)).cast("decimal(22,2)").alias("monetary_sum"),
        F.coalesce(F.sum("target_purchase_count"), F.lit(0)).cast("bigint").alias("target_count_sum"),
        F.coalesce(F.sum("payment_value_exact"), F.lit(0)).cast("decimal(22,2)").alias("payment_value_sum"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("review_count_sum"),
        F.count_if(F.col("frequency").isNull()).cast("bigint").alias("no_history"),
        F.count_if(F.coalesce("target_purchase_count", F.lit(0)) == 0).cast("bigint").alias("no_target_history"),
        F.count_if(F.col("review_score_mean").isNull()).cast("bigint").alias("imputed"),
    )


def _at_default(name: str) -> Column:
    """True where the feature holds its filled-in value because the person lacks that kind of fact."""
    if name == "label":
        return F.col("label") == 0
    if name in feat.PAYMENT_COLUMNS:
        return F.col("payment_types_count") == 0
    if name == "review_count":
        return F.col("review_count") == 0
    if name in feat.REVIEW_COLUMNS:  # reviews may lack a score
        return F.col("review_score_filled")
    if name.startswith("target_") or name == "has_purchased_target_before":
        return F.col("target_purchase_count") == 0
    return F.col("frequency") == 0


def _write_joined(run: PropensityRun, folder: str) -> None:
    """Write the joined tables that a run and the one before it both read, so that each join runs once."""
    # Kept by order, as every table is joined with them on it.
    orders = run.person_orders = run.person_orders.repartition("order_id").persist()
    for name in ("person_states", "buyers", *HISTORY_TABLES):
        rows = getattr(run, name).drop("order_id", "review_id", "payment_sequential")
        setattr(run, name, write_table(rows, f"{folder}/{name}"))
    orders.unpersist()


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the feature table moved since the run one horizon earlier.

    The earlier run is the same job over the data as it stood at this run's
    cutoff.  Both feature tables are written next to the report; per label
    and feature the report gives the mean and the share of persons at the
    default on both sides, and per state its share of persons with history.
    """
    current = open_run(spark, data_dir)
    out = output_dir(spark, "drift")
    _write_joined(current, f"{out}/joined")
    earlier = current.earlier()
    filled = F.col("review_score_mean").isNull().alias("review_score_filled")
    cur = write_table(current.feature_rows(filled), f"{out}/current_features")
    ear = write_table(earlier.feature_rows(filled), f"{out}/earlier_features")
    defaults = {name: _at_default(name) for name in ("label", *current.feature_names)}
    active = F.col("frequency") > 0

    def profile(table: DataFrame) -> DataFrame:
        return drift.column_profile(table, defaults).unionByName(drift.state_profile(table, active))

    return drift.drift_report(profile(ear), profile(cur))
