"""Per-person history features at the cutoff.

Each fact table (order lines, payments, reviews) is joined to the history
orders on ``order_id`` and aggregated by person on its own, so facts never
multiply each other; every repeated fact row counts.  The blocks come out
hash-partitioned by person and are joined to the person spine without a
further shuffle.  Persons without history get fixed defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.times import whole_days
from basketcast.operators.joins import never_broadcast
from basketcast.operators.labels import PeriodBounds

PERSON = "customer_unique_id"

# The sixteen history features in model order.
HISTORY_FEATURES: tuple[str, ...] = (
    "recency",
    "frequency",
    "monetary",
    "target_purchase_count",
    "target_purchase_amount",
    "target_recency",
    "has_purchased_target_before",
    "payment_types_count",
    "payment_installments_mean",
    "payment_installments_max",
    "payment_value_sum",
    "payment_value_mean",
    "review_score_mean",
    "review_score_median",
    "review_score_min",
    "review_count",
)

PAYMENT_COLUMNS = (
    "payment_types_count",
    "payment_installments_mean",
    "payment_installments_max",
    "payment_value_sum",
    "payment_value_mean",
)
REVIEW_COLUMNS = ("review_score_mean", "review_score_median", "review_score_min", "review_count")


def history_orders(valid_orders: DataFrame, id_map: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Valid orders at or before the cutoff with their person (null if the account is unknown)."""
    hist = valid_orders.where(F.col("purchase_ts") <= bounds.cutoff)
    return hist.join(id_map, "customer_id", "left").select(
        "order_id", "customer_id", "purchase_ts", PERSON
    )


def history_facts(facts: DataFrame, hist_orders: DataFrame) -> DataFrame:
    """Rows of a fact table whose order is a history order, with the person attached.

    An inner join on the order key: ``order_id`` is unique among orders, so
    each fact row appears at most once, and repeats in the fact table are kept.
    """
    return facts.join(never_broadcast(hist_orders.select("order_id", "purchase_ts", PERSON)), "order_id")


def order_spend(items: DataFrame) -> DataFrame:
    """Per order: the exact sum of its lines' prices."""
    return items.groupBy("order_id").agg(F.sum("price").alias("order_value"))


def target_spend(target_lines: DataFrame) -> DataFrame:
    """Per order with a target-category line: what such lines cost, and a flag."""
    return target_lines.groupBy("order_id").agg(F.sum("price").alias("target_value"), F.lit(1).alias("has_target"))


def spend_block(hist_spend: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Recency, frequency and monetary value per person with history, from history orders and their spend.

    ``frequency`` counts history orders with or without lines (order ids are
    unique).  Money is summed as exact decimals and returned as double.
    """
    agg = hist_spend.groupBy(PERSON).agg(
        F.max("purchase_ts").alias("_last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_value").alias("monetary_exact"),
    )
    return agg.select(
        PERSON,
        whole_days(bounds.cutoff, F.col("_last_ts")).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary_exact"), F.lit(0)).cast("double").alias("monetary"),
        "monetary_exact",
    )


def target_block(hist_target: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Count, spend and recency of target-category orders per person with any in history."""
    agg = hist_target.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("target_purchase_count"),
        F.sum("target_value").alias("_amount"),
        F.max("purchase_ts").alias("_last_ts"),
    )
    return agg.select(
        PERSON,
        F.col("target_purchase_count").cast("bigint").alias("target_purchase_count"),
        F.coalesce(F.col("_amount"), F.lit(0)).cast("double").alias("target_purchase_amount"),
        whole_days(bounds.cutoff, F.col("_last_ts")).alias("target_recency"),
    )


def purchase_times(hist_orders: DataFrame) -> DataFrame:
    """Weekday (1: Monday), hour and month of each person's last history order, and their mean days between orders."""
    agg = hist_orders.groupBy(PERSON).agg(
        F.max("purchase_ts").alias("_last"), F.min("purchase_ts").alias("_first"), F.count(F.lit(1)).alias("_orders")
    )
    span = F.col("_last") - F.col("_first")
    parts = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    seconds = sum((F.extract(F.lit(p), span).cast("double") * n for p, n in parts.items()), F.lit(0.0))
    return agg.select(
        PERSON,
        (F.weekday("_last") + 1).cast("int").alias("last_weekday"),
        F.hour("_last").cast("int").alias("last_hour"),
        F.month("_last").cast("int").alias("last_month"),
        F.when(F.col("_orders") > 1, seconds / 86_400 / (F.col("_orders") - 1)).alias("mean_interval_days"),
    )


def category_spend_history(
    enriched_items: DataFrame, hist_orders: DataFrame, bounds: PeriodBounds
) -> DataFrame:
    """Per person and English category: history orders, spend and recency.

    The target-category block for every category at once.  Lines without a
    translated category are left out.
    """
    order_cat = (
        enriched_items.where(F.col("category_english").isNotNull())
        .groupBy("order_id", "category_english")
        .agg(F.sum("price").alias("_amount"))
    )
    joined = hist_orders.join(order_cat, "order_id")
    agg = joined.groupBy(PERSON, "category_english").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_amount").alias("_amount"),
        F.max("purchase_ts").alias("_last_ts"),
    )
    return agg.select(
        PERSON,
        "category_english",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("_amount").cast("double").alias("amount"),
        whole_days(bounds.cutoff, F.col("_last_ts")).alias("recency"),
    )


def payment_block(hist_payments: DataFrame) -> DataFrame:
    """Payment features per person with at least one history payment row."""
    agg = hist_payments.groupBy(PERSON).agg(
        F.count_distinct("payment_type").alias("payment_types_count"),
        F.avg("payment_installments").alias("payment_installments_mean"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.sum("payment_value").alias("_value_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        PERSON,
        F.col("payment_types_count").cast("bigint").alias("payment_types_count"),
        F.col("payment_installments_mean").cast("double").alias("payment_installments_mean"),
        F.col("payment_installments_max").cast("int").alias("payment_installments_max"),
        F.col("_value_sum").cast("double").alias("payment_value_sum"),
        (F.col("_value_sum").cast("double") / F.col("_rows")).alias("payment_value_mean"),
        F.col("_value_sum").alias("payment_value_exact"),
    )


def review_block(hist_reviews: DataFrame) -> DataFrame:
    """Review features per person with at least one history review row, before imputation.

    Mean, exact median and minimum are over non-null scores (null when all are
    null); the count includes every row.  The exact median keeps one counter
    per distinct score, which stays tiny for review scores.
    """
    score = F.col("review_score")
    return hist_reviews.groupBy(PERSON).agg(
        F.avg(score).cast("double").alias("review_score_mean"),
        F.median(score).cast("double").alias("review_score_median"),
        F.min(score).cast("double").alias("review_score_min"),
        F.count(F.lit(1)).cast("bigint").alias("review_count"),
    )


def review_fill_value(reviews: DataFrame, neutral: float) -> DataFrame:
    """One row: the exact median of per-person mean scores, or ``neutral`` if there is none."""
    return reviews.agg(
        F.coalesce(F.median("review_score_mean"), F.lit(float(neutral))).cast("double").alias("fill_value")
    )


def approx_review_fill_value(reviews: DataFrame, neutral: float, accuracy: int = 10_000) -> DataFrame:
    """Like ``review_fill_value`` from a quantile sketch.

    ``percentile_approx`` with accuracy ``a`` returns an element whose rank is
    within ``n / a`` of the median, in memory bounded by ``a`` whatever the
    number of persons.
    """
    return reviews.agg(
        F.coalesce(
            F.percentile_approx("review_score_mean", 0.5, accuracy), F.lit(float(neutral))
        ).cast("double").alias("fill_value")
    )


def impute_review_scores(persons: DataFrame, reviews: DataFrame, neutral: float) -> DataFrame:
    """Every person with review mean, median and minimum, missing ones filled.

    All three take one number: the exact median of per-person means, or
    ``neutral`` when nobody has one.  It is computed once as a scalar
    subquery over the (person-level, already aggregated) review block.
    """
    fill = review_fill_value(reviews, neutral).scalar()
    joined = persons.select(PERSON).join(reviews, PERSON, "left")
    return joined.select(
        PERSON,
        *[F.coalesce(F.col(c), fill).alias(c) for c in ("review_score_mean", "review_score_median", "review_score_min")],
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
    )
