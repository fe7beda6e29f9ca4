"""Split, early stopping and boosted trees on small built tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.config import JobConfig
from basketcast.operators import encoding as enc
from basketcast.operators import metrics as met
from basketcast.operators import model as mdl
from basketcast.operators.sampling import SplitError, split_quotas, stratified_split
from basketcast.plans import modelling
from basketcast.plans.common import open_run


def test_split_quotas_largest_remainder():
    assert split_quotas({0: 355, 1: 4}, 0.2) == {0: 71, 1: 1}
    assert split_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    # 0.2 * 9 = 1.8 -> 2 test rows, shares 2/3 and 4/3: the larger remainder is label 0's.
    assert split_quotas({0: 3, 1: 6}, 0.2) == {0: 1, 1: 1}
    # 0.3 * 10 = 3 test rows, shares 1.5 and 1.5: a tie goes to label 0.
    assert split_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1}
    assert split_quotas({0: 1, 1: 2}, 0.5) == {0: 1, 1: 1}


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_split_is_exact_and_ignores_partitioning(spark, parts):
    rows = [(f"p{i:05d}", int(i % 11 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "key STRING, label INT").repartition(parts)
    out = stratified_split(df, "key", "label", 0.2, 42)
    got = {r.key: r.split for r in out.collect()}
    assert len(got) == 2000
    test = [k for k, s in got.items() if s == "test"]
    assert len(test) == math.ceil(0.2 * 2000)
    quotas = split_quotas({0: 1818, 1: 182}, 0.2)
    assert sum(1 for k in test if int(k[1:]) % 11 == 0) == quotas[1]
    again = {r.key: r.split for r in stratified_split(df.repartition(3), "key", "label", 0.2, 42).collect()}
    assert again == got


def test_split_rejects_tiny_class(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0)], "key STRING, label INT")
    with pytest.raises(SplitError):
        stratified_split(df, "key", "label", 0.2, 42)


def test_dealing_features_as_one_array_keeps_partition_and_order(spark):
    rows = [(f"p{i}", i % 2, i % 7 / 2, float(i % 3), "train") for i in range(500)]
    df = spark.createDataFrame(rows, "key STRING, label INT, x0 DOUBLE, x1 DOUBLE, split STRING")
    single = df.repartition(5, *df.columns).sortWithinPartitions(*df.columns)
    whole = df.select("key", "label", F.array("x0", "x1").alias("features"), "split")
    expected = [tuple(r) for r in single.select("key", F.spark_partition_id()).collect()]
    for given in (df, whole):
        dealt = mdl.dealt_rows(given, 2, 5)
        assert dealt.columns == ["key", "label", "features", "split"]
        assert [tuple(r) for r in dealt.select("key", F.spark_partition_id()).collect()] == expected


def test_indicator_array_equals_indicator_columns(spark):
    df = spark.createDataFrame([("SP",), ("sp",), (" SP",), (None,), ("RJ",)], "customer_state STRING")
    levels = [" SP", "SP", "sp"]
    both = df.select(enc.indicator_array(levels).alias("one"), F.array(*enc.indicator_columns(levels)).cast("array<double>").alias("single"))
    assert all(r.one == r.single for r in both.collect())
    assert df.select(F.size(enc.indicator_array([]))).first()[0] == 0


def test_encoded_rows_are_moved_without_a_column_for_each_state(spark, small_dir, tmp_path):
    run = open_run(spark, small_dir)
    split, names, levels = modelling.encoded_split(run, spark, str(tmp_path))
    assert split.columns == [modelling.PERSON, "label", *[mdl.feature_column(i) for i in range(len(names))], "split"]
    for table in ("features", "model_frame"):
        assert len(spark.read.parquet(f"{tmp_path}/{table}").columns) < 3 + len(names) - len(levels) + 1


def test_patience_rule():
    aucs = list(enumerate([0.6, 0.7, 0.7, 0.65, 0.9], start=1))
    assert mdl.choose_round(aucs, 2) == (2, 4)
    assert mdl.choose_round(aucs, 3)[0] == 5


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows for the test: label depends on feature a only.
    rng = random.Random(11)
    rows = []
    for i in range(2000):
        a, b, c = rng.random(), rng.random(), rng.random()
        rows.append((f"k{i}", int(a + 0.6 * rng.random() > 1.15), a, b, c))
    df = spark.createDataFrame(rows, "key STRING, label INT, a DOUBLE, b DOUBLE, c DOUBLE")
    frame = mdl.model_frame(df, [F.col("a"), F.col("b"), F.col("c")], keep=["key", "label"])
    return stratified_split(frame, "key", "label", 0.2, 42).cache()


def test_planted_signal_is_recovered(spark, planted, tmp_path_factory):
    cfg = JobConfig(max_rounds=30)
    train = planted.where(F.col("split") == "train")
    w = mdl.class_weight(train).first().positive_weight
    model = mdl.fit_boosted_trees(train, 3, cfg, w)
    path = str(tmp_path_factory.mktemp("model") / "gbt")
    model.write().save(path)
    nodes = mdl.tree_nodes(spark, path)
    trees = mdl.load_trees(nodes, len(model.trees))
    test = planted.where(F.col("split") == "test")
    scored = mdl.margin_at(test, 3, trees, model.treeWeights, ["key", "label"]).select(
        "label", mdl.probability(F.col("margin")).alias("score")
    )
    assert met.roc_auc(scored).first().roc_auc > 0.85

    names = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "position INT, feature STRING")
    imp = {r.feature: r.importance for r in mdl.split_counts(nodes, names, len(trees)).collect()}
    assert max(imp, key=imp.get) == "a"
    internal = nodes.where(F.col("left") >= 0).count()
    assert sum(imp.values()) == internal

    gains = {r.feature: r for r in mdl.split_gains(nodes, names, len(trees)).collect()}
    assert max(gains, key=lambda f: gains[f].gain) == "a"
    mllib = model.featureImportances.toArray()
    for i, f in enumerate("abc"):
        assert gains[f].gain_share == pytest.approx(float(mllib[i]), abs=1e-9)
    early = {r.feature: r.gain for r in mdl.split_gains(nodes, names, 3).collect()}
    assert sum(early.values()) < sum(g.gain for g in gains.values())

    # All trees: our margin gives MLlib's own probability.
    ours = {r.key: r.margin for r in mdl.margin_at(test, 3, trees, model.treeWeights, ["key"]).collect()}
    theirs = model.transform(mdl.with_vector(test, 3)).select("key", "probability").collect()
    for r in theirs:
        assert 1 / (1 + math.exp(-2 * ours[r.key])) == pytest.approx(float(r.probability[1]), abs=1e-12)


def test_staged_margins_end_in_truncated_margin(spark, planted, tmp_path_factory):
    cfg = JobConfig(max_rounds=8)
    train = planted.where(F.col("split") == "train")
    model = mdl.fit_boosted_trees(train, 3, cfg, 5.0)
    path = str(tmp_path_factory.mktemp("model") / "gbt")
    model.write().save(path)
    trees = mdl.load_trees(mdl.tree_nodes(spark, path), 8)
    test = planted.where(F.col("split") == "test")
    staged = {r.key: r.margins for r in mdl.staged_margins(test, 3, trees, model.treeWeights, ["key"]).collect()}
    at5 = {r.key: r.margin for r in mdl.margin_at(test, 3, trees[:5], model.treeWeights, ["key"]).collect()}
    assert all(staged[k][4] == at5[k] for k in at5)


def test_one_class_data_is_an_error(spark):
    df = spark.createDataFrame([(f"k{i}", 0) for i in range(10)], "key STRING, label INT")
    with pytest.raises(SplitError):
        stratified_split(df, "key", "label", 0.2, 42)


def test_trees_depend_on_the_rows_alone(spark, tmp_path_factory, monkeypatch):
    monkeypatch.setattr(mdl, "ROWS_PER_PARTITION", 500)
    rng = random.Random(12)
    rows = [(f"k{i}", int(rng.random() < 0.3), rng.random(), rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "key STRING, label INT, x0 DOUBLE, x1 DOUBLE")
    found = []
    for parts in (2, 7):
        path = str(tmp_path_factory.mktemp("model") / "gbt")
        mdl.fit_boosted_trees(df.repartition(parts), 2, JobConfig(max_rounds=3), 2.0).write().save(path)
        found.append(sorted(map(tuple, mdl.tree_nodes(spark, path).select("tree", "node", "left", "feature", "threshold").collect()), key=repr))
    assert found[0] == found[1]


def test_whole_job_for_another_category_and_horizon(spark, small_dir):
    """A short training on a second setting: counts, order of features and scored persons."""
    cfg = JobConfig(target_category="pet_supplies", prediction_days=100, max_rounds=3)
    run = open_run(spark, small_dir, cfg)
    buyers = run.buyers.count()
    row = modelling.propensity_end_to_end(spark, small_dir, cfg).first()
    assert (row.persons, row.positives) == (run.person_states.count(), buyers)
    names = [r.feature for r in modelling.feature_importance(spark, small_dir, cfg).collect()]
    wanted = modelling.model_matrix(spark, small_dir).orderBy("position").collect()
    assert names == [r.feature for r in wanted]
    scored = {r[0] for r in modelling.score_next_window(spark, small_dir, cfg).select("customer_unique_id").collect()}
    ordered = run.person_orders.select("customer_unique_id").distinct()
    assert scored == {r[0] for r in ordered.collect()}
    assert len(scored) < row.persons


def test_split_reports_equal_counts_over_the_split(spark, medium_dir):
    rows = modelling.stratified_split(spark, medium_dir).collect()
    for report in modelling.split_summary(spark, medium_dir).collect():
        own = [r["label"] for r in rows if r["split"] == report["split"]]
        assert (report["rows"], report["positives"]) == (len(own), sum(own))
        assert report["positive_rate"] == pytest.approx(sum(own) / len(own))
        assert report["features"] == modelling.model_matrix(spark, medium_dir).count()
    train = [r["label"] for r in rows if r["split"] == "train"]
    weight = modelling.class_weight(spark, medium_dir).first()
    assert tuple(weight)[:2] == (train.count(0), train.count(1))
    assert weight["positive_weight"] == pytest.approx(train.count(0) / train.count(1))


def test_top_features_are_the_most_used_ones(spark):
    counts = [("b", 5), ("a", 5), ("c", 9), ("d", 0)]
    top = modelling._top(spark.createDataFrame(counts, "feature string, importance long"), 3)
    assert sorted(map(tuple, top.collect())) == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


def test_rounds_are_evaluated_until_patience_runs_out(spark):
    """Made-up margins that rank best after round 7 of 40."""
    rng = random.Random(2)

    def margin(label, after):
        return (label - 0.5) * (1 / (1 + abs(after - 7))) + rng.uniform(-0.5, 0.5)

    rows = [(i % 2, [margin(i % 2, r) for r in range(1, 41)]) for i in range(2000)]
    margins = spark.createDataFrame(rows, "label int, margins array<double>")
    table, best, last = modelling.stop_early(margins, 40, patience=5)
    assert (best, last) == (7, 12)
    assert [r for r, _ in table] == list(range(1, 21))
    whole, *choice = modelling.stop_early(margins, 40, patience=5, block=40)
    assert dict(whole[:20]) == pytest.approx(dict(table)) and choice == [best, last]


def test_no_more_trees_are_fitted_once_patience_has_run_out(spark, planted, tmp_path, monkeypatch):
    """One label is told by a single split, so no round beats the first; the other takes more rounds."""
    monkeypatch.setattr(modelling, "FIRST_ROUNDS", 6)
    cfg = JobConfig(max_rounds=12, patience=4)
    rows = planted.withColumnRenamed("key", modelling.PERSON)
    plain = rows.withColumn("label", (F.col("x0") > 0.5).cast("int"))

    def fitted(table, name, settings=cfg):
        train, test = (table.where(F.col("split") == side) for side in ("train", "test"))
        return modelling.fit_and_stop(train, test, 3, settings, 2.0, f"{tmp_path}/{name}")

    _, weights, _, best, last = fitted(plain, "plain")
    assert (len(weights), best, last) == (6, 1, 5)
    _, weights, table, *_ = fitted(rows, "more", JobConfig(max_rounds=12, patience=12))
    assert len(weights) == len(table) == 12
    _, _, first, *_ = fitted(rows, "first", JobConfig(max_rounds=6, patience=12))
    assert table[:6] == first


def test_partitions_grow_more_slowly_than_rows(spark, monkeypatch):
    """Partitions exchange blocks with each other at every level of a tree, so four times the rows get twice as many."""
    monkeypatch.setattr(mdl, "ROWS_PER_PARTITION", 100)
    dealt = []
    monkeypatch.setattr(mdl.GBTClassifier, "fit", lambda self, data: dealt.append(data.rdd.getNumPartitions()))
    for rows in (50, 2_500, 10_000):
        df = spark.range(rows).select((F.col("id") % 2).cast("int").alias("label"), F.col("id").cast("double").alias("x0"))
        mdl.fit_boosted_trees(df, 1, JobConfig(), 1.0)
    assert dealt == [1, 10, 20]


def test_features_in_one_array_score_like_features_in_columns(spark):
    table = spark.createDataFrame([("a", 0.0, 3.0), ("b", 2.0, 1.0)], "key STRING, x0 DOUBLE, x1 DOUBLE")
    array = table.select("key", F.array("x0", "x1").alias("features"))
    # One split: left when x1 <= 2.
    tree = (np.array([1, -1, -1]), np.array([2.0, 0, 0]), np.array([1, -1, -1]), np.array([2, -1, -1]), np.array([0, 5.0, 7.0]), 0)
    for frame in (table, array):
        assert sorted(map(tuple, mdl.margin_at(frame, 2, [tree], [0.5], ["key"]).collect())) == [("a", 3.5), ("b", 2.5)]
        staged = mdl.staged_margins(frame, 2, [tree, tree], [0.5, 1.0], ["key"]).collect()
        assert sorted(map(tuple, staged)) == [("a", [3.5, 10.5]), ("b", [2.5, 7.5])]
