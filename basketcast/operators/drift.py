"""Profiles of a per-person table and the change between two of them.

A profile holds, per column, the mean and the share of persons at the
column's default (the value filled in when a person has no fact of that
kind); per state, the state's share of persons with history and the share of
its persons without.  Each profile is one aggregation over the table plus one
grouped count per state, both partial-aggregated map-side, so comparing two
tables costs two scans of each and shuffles only per-state counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.operators.encoding import STATE_PREFIX


def column_profile(table: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """``(feature, persons, mean, default_share)`` for every column named in ``defaults``."""
    names = list(defaults)
    aggs = [F.count(F.lit(1)).alias("_persons")]
    for i, name in enumerate(names):
        aggs.append(F.avg(F.col(name).cast("double")).alias(f"_mean{i}"))
        aggs.append(F.avg(defaults[name].cast("double")).alias(f"_default{i}"))
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("feature"),
                    F.col(f"_mean{i}").alias("mean"),
                    F.col(f"_default{i}").alias("default_share"),
                )
                for i, name in enumerate(names)
            ]
        )
    )
    row = table.agg(*aggs)
    return row.select(F.col("_persons").cast("bigint").alias("persons"), entries.alias("e")).select(
        "e.feature", "persons", "e.mean", "e.default_share"
    )


def state_profile(table: DataFrame, active: Column, state: str = "customer_state") -> DataFrame:
    """Per state: persons, share of all active persons, share of its persons not active.

    Features are named like the model's indicators (``customer_state_SP``);
    persons without a state form one row of their own.
    """
    total_active = table.agg(F.count_if(active).alias("a")).scalar()
    per_state = table.groupBy(state).agg(
        F.count(F.lit(1)).alias("_persons"),
        F.count_if(active).alias("_active"),
    )
    name = F.when(F.col(state).isNull(), F.lit("customer_state is null")).otherwise(
        F.concat(F.lit(STATE_PREFIX), F.col(state))
    )
    return per_state.select(
        name.alias("feature"),
        F.col("_persons").cast("bigint").alias("persons"),
        F.try_divide(F.col("_active").cast("double"), total_active.cast("double")).alias("mean"),
        (1.0 - F.col("_active").cast("double") / F.col("_persons")).alias("default_share"),
    )


def drift_report(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Both profiles side by side by feature, with the change of the mean.

    A feature present in only one profile keeps its row, with nulls for the
    other side.
    """
    e = earlier.select(
        "feature",
        F.col("persons").alias("earlier_persons"),
        F.col("mean").alias("earlier_mean"),
        F.col("default_share").alias("earlier_default_share"),
    )
    c = current.select(
        "feature",
        F.col("persons").alias("current_persons"),
        F.col("mean").alias("current_mean"),
        F.col("default_share").alias("current_default_share"),
    )
    joined = e.join(c, "feature", "full_outer")
    return joined.select(
        "feature",
        "earlier_persons",
        "current_persons",
        "earlier_mean",
        "current_mean",
        (F.col("current_mean") - F.col("earlier_mean")).alias("mean_change"),
        "earlier_default_share",
        "current_default_share",
        (F.col("current_default_share") - F.col("earlier_default_share")).alias("default_share_change"),
    )
