"""Joins that stay within memory: size-checked broadcasts, and shuffles for tables that grow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables that are fixed by nature (category names, one-row scalars,
# small lookup tables) are broadcast only when a bounded count confirms they
# stay below this many rows; above it the join is left to the planner, which
# shuffles both sides (and AQE may still broadcast from runtime sizes).
SMALL_DIMENSION_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table turns out to be.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles and sorts both sides, whatever the planner thinks of their size.

    The planner goes by the size of files, which for well compressed tables is a small
    part of what their rows take in the driver's memory and in every executor's.
    """
    return df.hint("merge")
