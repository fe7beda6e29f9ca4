"""State vocabulary, one-hot indicators and the model's feature list.

Every distinct non-null state value becomes a level, kept as exact text (a
lower-case or padded value is a level of its own) and ordered by bytes.  A
null state has all indicators 0.  Only naming the model's columns brings the
vocabulary to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STATE_PREFIX = "customer_state_"


def state_levels(person_states: DataFrame) -> list[str]:
    """Distinct non-null states in byte order, to name model columns."""
    levels = person_states.where(F.col("customer_state").isNotNull()).select("customer_state").distinct()
    return [r[0] for r in levels.orderBy("customer_state").collect()]


def indicator_columns(levels: list[str], state: str = "customer_state") -> list[Column]:
    """One 0/1 column per level, in level order (names are positional, see ``feature_names``)."""
    return [F.col(state).eqNullSafe(F.lit(level)).cast("int") for level in levels]


def indicator_array(levels: list[str], state: str = "customer_state") -> Column:
    """The indicators of ``indicator_columns`` as one array of doubles."""
    known = F.array(*[F.lit(level) for level in levels]).cast("array<string>")
    return F.transform(known, lambda level: F.col(state).eqNullSafe(level).cast("double"))


def one_hot_long(person_states: DataFrame) -> DataFrame:
    """One row per (person, level) with the 0/1 indicator, every level kept.

    The vocabulary reaches the person rows as one array, so each row is
    expanded where it lies.
    """
    levels = person_states.agg(F.array_sort(F.collect_set("customer_state")).alias("levels")).scalar()
    exploded = person_states.withColumn("_levels", levels).select(
        "customer_unique_id", "customer_state", F.explode("_levels").alias("level")
    )
    return exploded.select(
        "customer_unique_id",
        "level",
        F.col("customer_state").eqNullSafe(F.col("level")).cast("int").alias("indicator"),
    )


def feature_names(history_features: tuple[str, ...] | list[str], levels: list[str]) -> list[str]:
    """Model feature names in order: history features, then one indicator per level."""
    return list(history_features) + [STATE_PREFIX + v for v in levels]


def model_matrix_table(history_features: tuple[str, ...], person_states: DataFrame) -> DataFrame:
    """``(position, feature)`` for every model feature, computed from the data.

    History features take positions 0..15; state levels follow in byte order.
    The level ranking is a window over the distinct states only.
    """
    spark = person_states.sparkSession
    base = spark.createDataFrame(
        [(i, name) for i, name in enumerate(history_features)], "position INT, feature STRING"
    )
    levels = person_states.where(F.col("customer_state").isNotNull()).select("customer_state").distinct()
    ranked = levels.select(
        (F.lit(len(history_features)) - 1 + F.row_number().over(Window.orderBy("customer_state"))).cast("int").alias("position"),
        F.concat(F.lit(STATE_PREFIX), F.col("customer_state")).alias("feature"),
    )
    return base.unionByName(ranked)
