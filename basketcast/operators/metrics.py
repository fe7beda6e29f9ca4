"""Classification metrics over any table of ``(label, score)``.

Everything is one grouped aggregation or a scan of per-score counts; nothing
is collected.  Undefined ratios are 0 (``try_divide`` keeps ANSI mode from
failing on a zero denominator), except ROC area, which is null when a class
is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketcast.operators.ordered import DEFAULT_RANGES, checked_score, score_counts, with_counts_below


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def predict_class(scored: DataFrame, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Add ``predicted``: 1 only for scores strictly above ``threshold`` (exactly 0.5 gives 0)."""
    return scored.withColumn("predicted", (checked_score(F.col(score)) > F.lit(threshold)).cast("int"))


def confusion_matrix(scored: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5) -> DataFrame:
    """One row ``tn, fp, fn, tp`` (actual by predicted) at ``score > threshold``."""
    pred = checked_score(F.col(score)) > F.lit(threshold)
    y = F.col(label) == 1
    return scored.agg(
        F.count_if(~y & ~pred).cast("bigint").alias("tn"),
        F.count_if(~y & pred).cast("bigint").alias("fp"),
        F.count_if(y & ~pred).cast("bigint").alias("fn"),
        F.count_if(y & pred).cast("bigint").alias("tp"),
    )


def rates(matrix: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from a confusion-matrix row."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return matrix.select(
        "*",
        _ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(
    scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = (), ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Exact ROC area per group, ties counted half; null when a class is absent.

    ``sum over distinct s of pos(s) * (negatives below s + neg(s) / 2) / (P * N)``.
    Also returns the group's row, positive and negative counts.
    """
    c = with_counts_below(score_counts(scored, label, score, by), by, ranges)
    agg = c.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_area"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return agg.select(
        *by,
        (F.col("P") + F.col("N")).cast("bigint").alias("rows"),
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_area") / (F.col("P").cast("double") * F.col("N"))).alias(
            "roc_auc"
        ),
    )


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score", ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Precision and recall with each distinct score as threshold (``score >= t``).

    No artificial end point is added.  Recall is null when there are no positives.
    """
    c = with_counts_below(score_counts(scored, label, score), (), ranges)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    return c.select(
        F.col("score").alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        (tp / (tp + fp)).cast("double").alias("precision"),
        F.try_divide(tp.cast("double"), F.col("P").cast("double")).alias("recall"),
    )


def threshold_sweep(
    scored: DataFrame,
    thresholds: Sequence[str],
    default: str,
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Precision, recall and F1 at each threshold, predicting 1 when ``score >= t``.

    Rows are first reduced to counts per distinct score; the thresholds are
    then exploded over those counts, so the sweep costs one scan of the scores
    however many thresholds there are.  Thresholds are given as decimal text
    and compared as the nearest double.
    """
    counts = score_counts(scored, label, score)
    ts = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    swept = counts.select("score", "pos", "neg", ts)
    hit = F.col("score") >= F.col("threshold")
    agg = swept.groupBy("threshold").agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(
        "threshold",
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        (F.col("threshold") == F.lit(float(default))).alias("is_default"),
    )


def calibration_bins(scored: DataFrame, bins: int = 10, label: str = "label", score: str = "score") -> DataFrame:
    """Observed positive rate against mean score in ``bins`` equal-width score bins.

    Bin ``b`` holds scores in ``[b / bins, (b + 1) / bins)``; the last bin is
    closed at 1 and scores outside ``[0, 1]`` fall into the end bins.  Every
    bin is reported, empty ones with zero rows and null means.  ``weight`` is
    the bin's share of all rows, so ``sum(weight * abs(gap))`` is the expected
    calibration error.  Rows are reduced map-side to one partial count per bin
    before the shuffle, so the result costs one scan of the scores.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    s = checked_score(F.col(score))
    clamped = F.least(F.greatest(s, F.lit(0.0)), F.lit(1.0))
    bucket = F.least(F.floor(clamped * bins).cast("int"), F.lit(bins - 1))
    per_bin = scored.groupBy(bucket.alias("bin")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.sum(s).alias("_score_sum"),
    )
    spark = scored.sparkSession
    every = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # Both sides hold at most ``bins`` rows, so the join and the total are tiny.
    joined = every.join(F.broadcast(per_bin), "bin", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    mean_score = F.try_divide(F.col("_score_sum"), F.col("_rows").cast("double"))
    observed = F.try_divide(F.col("_pos").cast("double"), F.col("_rows").cast("double"))
    total = F.sum(rows).over(Window.partitionBy())
    return joined.select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        rows.alias("rows"),
        F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint").alias("positives"),
        mean_score.alias("mean_score"),
        observed.alias("observed_rate"),
        (observed - mean_score).alias("gap"),
        F.coalesce(F.try_divide(rows.cast("double"), total.cast("double")), F.lit(0.0)).alias("weight"),
    )


def gains_table(
    scored: DataFrame, groups: int = 10, label: str = "label", score: str = "score", ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Cumulative gains and lift when persons are taken in falling score order.

    A row with ``a`` rows scoring strictly higher, out of ``n``, falls into
    group ``floor(a * groups / n) + 1``; rows with equal scores share a group,
    so under heavy ties a group may hold more than its share or nothing.
    Every group is reported.  ``captured`` is the share of all positives in
    this and higher groups, ``lift`` the group's positive rate over the
    overall rate and ``cumulative_lift`` the same for the groups so far.
    Ranks come from running class counts per distinct score, in parallel
    score ranges, so no window spans all rows.
    """
    if groups < 1:
        raise ValueError("groups must be at least 1")
    c = with_counts_below(score_counts(scored, label, score), (), ranges)
    n = F.col("P") + F.col("N")
    above = n - F.col("pos_below") - F.col("neg_below") - F.col("pos") - F.col("neg")
    group = (F.floor(above * groups / n) + 1).cast("int")
    per_group = c.groupBy(group.alias("group")).agg(
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"), F.first("P").alias("_P"), F.first("N").alias("_N")
    )
    spark = scored.sparkSession
    every = spark.range(1, groups + 1).select(F.col("id").cast("int").alias("group"))
    # Both sides hold at most ``groups`` rows.
    joined = every.join(F.broadcast(per_group), "group", "left")
    pos = F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint")
    rows = (pos + F.coalesce(F.col("_neg"), F.lit(0))).cast("bigint")
    so_far = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    total_pos = F.sum(pos).over(whole)
    total_rows = F.sum(rows).over(whole)
    cum_pos = F.sum(pos).over(so_far)
    cum_rows = F.sum(rows).over(so_far)
    overall = F.try_divide(total_pos.cast("double"), total_rows.cast("double"))
    rate = F.try_divide(pos.cast("double"), rows.cast("double"))
    cum_rate = F.try_divide(cum_pos.cast("double"), cum_rows.cast("double"))
    return joined.select(
        "group",
        rows.alias("rows"),
        pos.alias("positives"),
        rate.alias("positive_rate"),
        F.try_divide(cum_rows.cast("double"), total_rows.cast("double")).alias("cumulative_share"),
        F.try_divide(cum_pos.cast("double"), total_pos.cast("double")).alias("captured"),
        F.try_divide(rate, overall).alias("lift"),
        F.try_divide(cum_rate, overall).alias("cumulative_lift"),
    )


def top_scored(scored: DataFrame, k: int, key: str, score: str = "score") -> DataFrame:
    """The ``k`` rows with the highest scores, ties broken by ``key``, ranked from 1.

    Planned as a per-partition top ``k`` and one merge of those candidates,
    so only ``k`` rows per partition move; the rank window then runs over
    ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.desc(score), F.asc(key)]
    top = scored.select("*", checked_score(F.col(score)).alias("_s")).orderBy(F.desc("_s"), F.asc(key)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *scored.columns)
