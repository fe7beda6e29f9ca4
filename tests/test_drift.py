"""The run one horizon earlier and the drift report between two feature tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketcast.operators import features as feat
from basketcast.plans import history
from basketcast.plans.common import open_run
from basketcast.plans.propensity import PropensityRun
from basketcast.sources.tables import Sources
from tests.test_features_fixture import CONFIG, _sources


def test_earlier_run_equals_run_over_orders_up_to_the_cutoff(spark):
    src = _sources(spark)
    earlier = PropensityRun(src, CONFIG).earlier().feature_table
    # Cutoff of the fixture run: 2018-04-01 12:00; the unparseable order is invalid either way.
    ts = F.try_to_timestamp(F.regexp_replace("order_purchase_timestamp", "T", " "))
    cut = src.purchase_orders.where(ts <= F.lit("2018-04-01 12:00:00").cast("timestamp"))
    truncated = Sources(
        src.customers, cut, src.order_items, src.products, src.category_translation,
        src.order_payments, src.order_reviews,
    )
    expected = PropensityRun(truncated, CONFIG).feature_table
    assert sorted(earlier.collect()) == sorted(expected.collect())


def test_earlier_run_moves_bounds_back(spark):
    run = PropensityRun(_sources(spark), CONFIG)
    bounds = run.earlier().bounds
    row = run.earlier().valid_orders.select(
        bounds.max_date.cast("string").alias("m"), bounds.cutoff.cast("string").alias("c")
    ).first()
    assert (row.m, row.c) == ("2018-04-01 12:00:00", "2018-01-01 12:00:00")


def _default_mask(df, name):
    if name == "label":
        return df["label"] == 0
    if name in feat.PAYMENT_COLUMNS:
        return df["payment_types_count"] == 0
    if name == "review_count":
        return df["review_count"] == 0
    if name in feat.REVIEW_COLUMNS:
        return ~df["customer_unique_id"].isin(df.attrs["scored"])
    if name.startswith("target_") or name == "has_purchased_target_before":
        return df["target_purchase_count"] == 0
    return df["frequency"] == 0


def _brute_profile(df, names):
    out = {n: (len(df), float(df[n].astype(float).mean()), float(_default_mask(df, n).mean())) for n in names}
    active = df["frequency"] > 0
    for state, group in df.groupby(df["customer_state"].fillna("\0"), dropna=False):
        key = "customer_state is null" if state == "\0" else "customer_state_" + state
        g_active = group["frequency"] > 0
        out[key] = (len(group), g_active.sum() / active.sum(), 1.0 - g_active.mean())
    return out


def test_drift_report_matches_brute_force(spark, small_dir):
    run = open_run(spark, small_dir)
    names = ["label", *run.feature_names]

    def profile(one):
        df = one.feature_table.toPandas()
        reviews = one.history_reviews.toPandas()
        df.attrs["scored"] = set(reviews[reviews["review_score"].notna()]["customer_unique_id"])
        return _brute_profile(df, names)

    cur, ear = profile(run), profile(run.earlier())
    rows = {r.feature: r for r in history.feature_drift_report(spark, small_dir).collect()}
    assert set(rows) == set(cur) | set(ear)
    for name, r in rows.items():
        for side, profile in (("earlier", ear), ("current", cur)):
            persons, mean, default = profile[name]
            assert getattr(r, f"{side}_persons") == persons, name
            assert getattr(r, f"{side}_mean") == pytest.approx(mean), name
            assert getattr(r, f"{side}_default_share") == pytest.approx(default), name
        assert r.mean_change == pytest.approx(cur[name][1] - ear[name][1])


def test_drift_report_joins_orders_with_their_facts_once(spark, small_dir, monkeypatch):
    """The earlier run reads the written joins: it plans no join of orders with accounts, lines, payments or reviews."""
    built = []
    monkeypatch.setattr(PropensityRun, "earlier", lambda run, made=PropensityRun.earlier: built.append(made(run)) or built[-1])
    history.feature_drift_report(spark, small_dir)
    read = {path.split("/")[-2] for path in built[0].feature_table.inputFiles()}
    assert read == {"person_states", "history_spend", "history_target", "history_payments", "history_reviews"}
