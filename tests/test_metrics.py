"""Metric operators on a small table with tied scores, and against brute force."""

from __future__ import annotations

import math
import random

import pytest

from basketcast.operators import metrics as met

TIES = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.5), (0, 0.3), (1, 0.2), (0, 0.1)]
THRESHOLDS = ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9")


@pytest.fixture(scope="module")
def ties(spark):
    return spark.createDataFrame(TIES, "label INT, score DOUBLE")


def test_confusion_and_rates(ties):
    row = met.rates(met.confusion_matrix(ties)).first()
    assert (row.tn, row.fp, row.fn, row.tp) == (3, 1, 2, 2)
    assert row.accuracy == pytest.approx(5 / 8)
    assert row.precision == pytest.approx(2 / 3)
    assert row.recall == pytest.approx(1 / 2)
    assert row.f1 == pytest.approx(4 / 7)


def test_exactly_half_predicts_zero(spark):
    df = met.predict_class(spark.createDataFrame([(1, 0.5), (0, 0.5000001)], "label INT, score DOUBLE"))
    assert [r.predicted for r in df.orderBy("score").collect()] == [0, 1]


def test_roc_auc_with_ties(ties):
    assert met.roc_auc(ties).first().roc_auc == pytest.approx(0.6875)


@pytest.mark.parametrize("ranges", [1, 2, 3, 256])
def test_pr_curve_with_ties(ties, ranges):
    rows = met.pr_curve(ties, ranges=ranges).orderBy("threshold", ascending=False).collect()
    assert [(r.threshold, r.tp, r.fp) for r in rows] == [
        (0.9, 1, 0), (0.8, 2, 1), (0.5, 3, 2), (0.3, 3, 3), (0.2, 4, 3), (0.1, 4, 4)
    ]
    assert rows[-1].recall == 1.0


def test_threshold_sweep_uses_at_or_above(ties):
    rows = met.threshold_sweep(ties, THRESHOLDS, "0.5").orderBy("threshold").collect()
    assert [(r.tp, r.fp) for r in rows] == [(4, 4), (4, 3), (3, 3), (3, 2), (3, 2), (2, 1), (2, 1), (2, 1), (1, 0)]
    assert [r.is_default for r in rows] == [t == "0.5" for t in THRESHOLDS]


def test_no_predicted_positives_gives_zero_rates(spark):
    df = spark.createDataFrame([(1, 0.1), (0, 0.2)], "label INT, score DOUBLE")
    row = met.rates(met.confusion_matrix(df)).first()
    assert (row.precision, row.recall, row.f1) == (0.0, 0.0, 0.0)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "label INT, score DOUBLE")
    assert met.roc_auc(df).first().roc_auc is None


def test_null_score_is_rejected(spark):
    df = spark.createDataFrame([(0, None), (1, 0.2)], "label INT, score DOUBLE")
    with pytest.raises(Exception, match="null or NaN"):
        met.confusion_matrix(df).collect()


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.mark.parametrize("ranges", [1, 5, 64])
def test_grouped_auc_equals_brute_force(spark, ranges):
    rng = random.Random(7)
    rows = [(g, int(rng.random() < 0.3), round(rng.random(), 2)) for g in ("a", "b", None) for _ in range(300)]
    df = spark.createDataFrame(rows, "g STRING, label INT, score DOUBLE")
    got = {r.g: r.roc_auc for r in met.roc_auc(df, by=["g"], ranges=ranges).collect()}
    for g in ("a", "b", None):
        want = _brute_auc([(y, s) for gg, y, s in rows if gg == g])
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_auc_equals_mllib_unbinned(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    rng = random.Random(3)
    rows = [(int(rng.random() < 0.4), rng.random()) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label INT, score DOUBLE")
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    want = ev.evaluate(df.withColumn("label", F.col("label").cast("double")))
    assert met.roc_auc(df).first().roc_auc == pytest.approx(want, abs=1e-12)


def _brute_bins(rows, bins):
    out = []
    total = len(rows)
    for b in range(bins):
        inside = [(y, s) for y, s in rows if min(int(min(max(s, 0.0), 1.0) * bins // 1), bins - 1) == b]
        n = len(inside)
        mean = sum(s for _, s in inside) / n if n else None
        rate = sum(y for y, _ in inside) / n if n else None
        out.append((b, n, sum(y for y, _ in inside), mean, rate, n / total))
    return out


@pytest.mark.parametrize("bins", [1, 4, 10])
def test_calibration_bins_equal_brute_force(spark, bins):
    rng = random.Random(11)
    # Odd rows on purpose: scores exactly on bin edges, at 0 and 1, and slightly outside [0, 1].
    rows = [(int(rng.random() < 0.2), round(rng.random() * 0.8, 3)) for _ in range(500)]
    rows += [(1, 0.0), (0, 1.0), (1, 0.5), (0, 0.25), (1, 1.0000001), (0, -0.0000001), (1, float("inf"))]
    df = spark.createDataFrame(rows, "label INT, score DOUBLE")
    got = met.calibration_bins(df, bins).orderBy("bin").collect()
    want = _brute_bins(rows, bins)
    assert len(got) == bins
    for r, (b, n, pos, mean, rate, weight) in zip(got, want):
        assert (r.bin, r.rows, r.positives) == (b, n, pos)
        assert r.lower == pytest.approx(b / bins) and r.upper == pytest.approx((b + 1) / bins)
        assert r.weight == pytest.approx(weight)
        if n:
            assert r.mean_score == pytest.approx(mean) and r.observed_rate == pytest.approx(rate)
            if math.isfinite(mean):
                assert r.gap == pytest.approx(rate - mean)
        else:
            assert r.mean_score is None and r.observed_rate is None and r.gap is None


def test_calibration_bins_of_no_rows_are_empty(spark):
    df = spark.createDataFrame([], "label INT, score DOUBLE")
    rows = met.calibration_bins(df, 3).orderBy("bin").collect()
    assert [(r.bin, r.rows, r.weight) for r in rows] == [(0, 0, 0.0), (1, 0, 0.0), (2, 0, 0.0)]


def _brute_gains(rows, groups):
    n = len(rows)
    total_pos = sum(y for y, _ in rows)
    members = {g: [] for g in range(1, groups + 1)}
    for y, s in rows:
        above = sum(1 for _, t in rows if t > s)
        members[above * groups // n + 1].append(y)
    out, cum_rows, cum_pos = [], 0, 0
    for g in range(1, groups + 1):
        ys = members[g]
        cum_rows += len(ys)
        cum_pos += sum(ys)
        out.append((g, len(ys), sum(ys), cum_rows / n, cum_pos / total_pos))
    return out


@pytest.mark.parametrize("groups,ranges", [(10, 1), (10, 7), (4, 256), (1, 3)])
def test_gains_table_equals_brute_force(spark, groups, ranges):
    rng = random.Random(5)
    # Coarse scores make many ties, including one score shared by a large block of rows.
    rows = [(int(rng.random() < 0.25), round(rng.random(), 1)) for _ in range(400)] + [(0, 0.35)] * 120
    df = spark.createDataFrame(rows, "label INT, score DOUBLE")
    got = met.gains_table(df, groups, ranges=ranges).orderBy("group").collect()
    want = _brute_gains(rows, groups)
    overall = sum(y for y, _ in rows) / len(rows)
    assert len(got) == groups
    for r, (g, n, pos, share, captured) in zip(got, want):
        assert (r.group, r.rows, r.positives) == (g, n, pos)
        assert r.cumulative_share == pytest.approx(share)
        assert r.captured == pytest.approx(captured)
        if n:
            assert r.lift == pytest.approx(pos / n / overall)
        else:
            assert r.positive_rate is None and r.lift is None
    assert got[-1].captured == pytest.approx(1.0) and got[-1].cumulative_lift == pytest.approx(1.0)


def test_gains_table_without_positives_has_no_lift(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.7)], "label INT, score DOUBLE")
    rows = met.gains_table(df, 2).orderBy("group").collect()
    assert [(r.rows, r.positives, r.captured, r.lift) for r in rows] == [(1, 0, None, None), (1, 0, None, None)]


@pytest.mark.parametrize("k", [1, 7, 50, 1000])
def test_top_scored_equals_sorting_everything(spark, k):
    rng = random.Random(3)
    # Coarse scores, so ties are common and broken by key.
    rows = [(f"p{i:04d}", round(rng.random(), 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "person STRING, score DOUBLE").repartition(5)
    got = [(r.rank, r.person, r.score) for r in met.top_scored(df, k, "person").orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:k]
    assert got == [(i + 1, p, s) for i, (p, s) in enumerate(want)]


def test_scores_are_computed_once(spark):
    """Counting the rows that pass through a function shows how often the input is evaluated."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(i % 2, i / 100) for i in range(100)], "label INT, score DOUBLE")
    for job in (met.roc_auc, met.pr_curve, met.gains_table):
        before = seen.value
        job(rows.mapInArrow(counted, rows.schema)).collect()
        assert seen.value - before == 100
