"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketcast.plans import history, labelling
from basketcast.plans.common import open_run


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_category_buyer_estimates_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    run = open_run(spark, data_dir)
    exact = {
        r.category_english: r.n
        for r in run.enriched_items.where(F.col("category_english").isNotNull())
        .join(run.person_orders, "order_id")
        .groupBy("category_english")
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    }
    approx = {r.category_english: r.approx_buyers for r in labelling.approx_category_buyers(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for cat, n in exact.items():
        assert abs(approx[cat] - n) <= 0.05 * n, cat


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approximate_fill_value_rank_is_near_the_median(spark, request, which):
    data_dir = request.getfixturevalue(which)
    means = sorted(r[0] for r in open_run(spark, data_dir).review_block.select("review_score_mean").collect() if r[0] is not None)
    value = history.approx_review_fill_value(spark, data_dir).first().fill_value
    n = len(means)
    ranks = [k for k, m in enumerate(means, start=1) if m == value]
    assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1
