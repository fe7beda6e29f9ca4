"""Class counts by score, with running totals that scale.

ROC area and the precision-recall curve need, for every distinct score, how
many positives and negatives lie below it.  A window over all scores in one
order would run in a single task.  Here the distinct scores are cut into
contiguous ranges at approximate quantiles (so each range holds about the
same number of distinct scores, even when scores pile up at the extremes);
range totals give each range's offset, and the running sum is a window within
each range, in parallel.  Identical scores always fall into one range, so
ties stay one step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketcast.operators.joins import broadcast_if_small
from basketcast.session import new_run_dir

DEFAULT_RANGES = 256


def checked_score(score: Column) -> Column:
    """The score, failing the job on a null or NaN value (``NaN >= t`` is true in Spark)."""
    return F.when(
        score.isNull() | F.isnan(score), F.raise_error(F.lit("score is null or NaN"))
    ).otherwise(score.cast("double"))


def score_counts(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, score, pos, neg)``: rows of each class at each distinct score.

    A grouped aggregation with partial aggregation, so a score shared by a
    large share of rows is counted map-side before any shuffle.
    """
    return (
        scored.select(*by, checked_score(F.col(score)).alias("score"), F.col(label).alias("_label"))
        .groupBy(*by, "score")
        .agg(
            F.count_if(F.col("_label") == 1).alias("pos"),
            F.count_if(F.col("_label") == 0).alias("neg"),
        )
    )


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def with_counts_below(counts: DataFrame, by: Sequence[str] = (), ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``pos_below``/``neg_below`` (strictly lower scores) and group totals ``P``/``N``.

    The range boundaries are approximate quantiles of the distinct scores,
    collected as at most ``ranges - 1`` numbers.
    """
    # Read three times below: written once, so that scores aren't computed again.
    path = f"{new_run_dir(counts.sparkSession, 'score-counts')}/counts"
    counts.write.parquet(path)
    counts = counts.sparkSession.read.parquet(path)
    qs = [i / ranges for i in range(1, ranges)]
    row = counts.agg(F.percentile_approx("score", qs, 20 * ranges).alias("q")).first()
    cuts = sorted({float(x) for x in (row["q"] or []) if x is not None and not math.isnan(x)})
    splits = [-math.inf] + (cuts or [0.0]) + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="_range", handleInvalid="error").transform(counts)

    totals = bucketed.groupBy(*by, "_range").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_range",
        F.coalesce(F.sum("_rp").over(earlier), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_rn").over(earlier), F.lit(0)).alias("_neg_off"),
        F.sum("_rp").over(whole).alias("P"),
        F.sum("_rn").over(whole).alias("N"),
    )
    o = broadcast_if_small(offsets).alias("o")
    b = bucketed.alias("b")
    joined = b.join(o, _null_safe_on(b, o, [*by, "_range"])).select(
        *[F.col(f"b.{c}").alias(c) for c in (*by, "_range", "score", "pos", "neg")],
        "o._pos_off",
        "o._neg_off",
        "o.P",
        "o.N",
    )
    inside = Window.partitionBy(*by, "_range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *by,
        "score",
        "pos",
        "neg",
        (F.col("_pos_off") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("_neg_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
        "P",
        "N",
    )
