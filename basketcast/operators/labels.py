"""Time split and purchase labels.

``max_date`` is the latest valid purchase time.  The prediction window is
``[max_date - (days - 1) days, max_date]`` and history is everything at or
before ``cutoff = window_start - 1 day``; times of day are kept, so an order
strictly between cutoff and window start belongs to neither.

The latest purchase time is computed once per run (one aggregate, one row
to the driver) and the bounds enter every later plan as literals, so all
filters of a run agree and no plan repeats the scan that finds the maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.times import days_before
from basketcast.operators.joins import never_broadcast


@dataclass(frozen=True)
class PeriodBounds:
    """Scalar columns for the three time bounds of one prediction horizon."""

    max_date: Column
    window_start: Column
    cutoff: Column


def bounds_of(valid_orders: DataFrame, prediction_days: int) -> PeriodBounds:
    """Bounds for a window of ``prediction_days`` days ending at the latest order.

    The maximum travels as ISO text and is cast back to ``TIMESTAMP_NTZ``, so
    no time zone touches it.
    """
    latest = valid_orders.agg(F.max("purchase_ts").cast("string").alias("m")).first()["m"]
    max_date = F.lit(latest).cast("timestamp_ntz")
    return PeriodBounds(
        max_date=max_date,
        window_start=days_before(max_date, prediction_days - 1),
        cutoff=days_before(max_date, prediction_days),
    )


def period_bounds(valid_orders: DataFrame, prediction_days: int) -> DataFrame:
    """One row: ``max_date``, ``window_start`` and ``cutoff``."""
    return valid_orders.agg(F.max("purchase_ts").alias("max_date")).select(
        "max_date",
        days_before(F.col("max_date"), prediction_days - 1).alias("window_start"),
        days_before(F.col("max_date"), prediction_days).alias("cutoff"),
    )


def prediction_orders(valid_orders: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """Valid orders at or after the window start, whatever their status."""
    return valid_orders.where(F.col("purchase_ts") >= bounds.window_start)


def order_period_counts(orders_with_ts: DataFrame, bounds: PeriodBounds) -> DataFrame:
    """One row counting history, gap, window and invalid orders in a single scan."""
    ts = F.col("purchase_ts")
    return orders_with_ts.agg(
        F.count_if(ts <= bounds.cutoff).alias("history_orders"),
        F.count_if((ts > bounds.cutoff) & (ts < bounds.window_start)).alias("gap_orders"),
        F.count_if(ts >= bounds.window_start).alias("window_orders"),
        F.count_if(ts.isNull()).alias("invalid_orders"),
    )


def target_items(enriched_items: DataFrame, window_orders: DataFrame, category: str) -> DataFrame:
    """Order lines of window orders whose English category is exactly ``category``."""
    return enriched_items.where(F.col("category_english") == F.lit(category)).join(
        window_orders.select("order_id"), "order_id", "left_semi"
    )


def purchase_label(persons: DataFrame, buyers: DataFrame) -> DataFrame:
    """``label`` 1 for persons among ``buyers``, else 0; one row per person.

    Written as a left join to a marker column, so no per-row membership test
    runs in Python.
    """
    marked = buyers.select("customer_unique_id", F.lit(1).alias("_buyer"))
    return persons.join(never_broadcast(marked), "customer_unique_id", "left").select(
        *persons.columns, F.coalesce(F.col("_buyer"), F.lit(0)).cast("int").alias("label")
    )


def label_summary(labels: DataFrame) -> DataFrame:
    """One row: ``persons``, ``buyers`` and ``positive_rate``."""
    return labels.agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("label").cast("bigint").alias("buyers"),
    ).select(
        "persons",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.try_divide(F.col("buyers").cast("double"), F.col("persons")).alias("positive_rate"),
    )


def category_buyer_pairs(enriched_items: DataFrame, orders: DataFrame, id_map: DataFrame) -> DataFrame:
    """Distinct ``(customer_unique_id, category_english)`` over the given orders.

    Lines are first reduced to distinct ``(order_id, category)`` pairs, so a
    person's many lines of one category shuffle as one row per order.
    """
    order_cats = (
        enriched_items.where(F.col("category_english").isNotNull())
        .select("order_id", "category_english")
        .distinct()
    )
    return (
        orders.select("order_id", "customer_id")
        .join(order_cats, "order_id")
        .join(id_map, "customer_id")
        .select("customer_unique_id", "category_english")
        .distinct()
    )
