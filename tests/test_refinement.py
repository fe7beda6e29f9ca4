"""Made rows, intervals and purchase rates against plain versions, on rows made up here."""

from __future__ import annotations

import numpy as np
import pytest

from basketcast.operators import affinity, interactions
from basketcast.operators.intervals import metric_table


def plain_auc(labels, scores):
    low = scores[labels == 0][:, None]
    high = scores[labels == 1]
    return ((high > low) + (high == low) / 2).mean()


def test_intervals_equal_those_of_resampled_rows(spark):
    rng = np.random.default_rng(9)
    labels = (rng.random(800) < 0.06).astype(int)
    scores = np.round(np.clip(rng.normal(0.4 + 0.2 * labels, 0.15), 0, 1), 2)
    rows = list(zip(labels.tolist(), scores.tolist()))
    found = {r["metric"]: r for r in metric_table(spark.createDataFrame(rows, "label int, score double"), 42).collect()}
    drawn = {"roc_auc": [], "precision": [], "recall": []}
    for _ in range(3000):
        at = rng.integers(0, 800, 800)
        y, s = labels[at], scores[at]
        drawn["roc_auc"].append(plain_auc(y, s))
        drawn["precision"].append(y[s > 0.5].mean())
        drawn["recall"].append((s[y == 1] > 0.5).mean())
    assert found["roc_auc"]["value"] == pytest.approx(plain_auc(labels, scores))
    for metric, values in drawn.items():
        assert np.quantile(values, 0.01) <= found[metric]["low"] <= np.quantile(values, 0.04)
        assert np.quantile(values, 0.96) <= found[metric]["high"] <= np.quantile(values, 0.99)


def test_planted_interaction_is_found_whatever_the_scale(spark):
    rng = np.random.default_rng(6)
    a, b, c = rng.random((3, 3000))
    c = np.round(c * 3)
    labels = np.where(rng.random(3000) < 0.9, (a > 0.5) ^ (b > 0.5), rng.random(3000) < 0.5).astype(int)
    names = ["a", "b", "c"]
    found = []
    for scale in (lambda x: x, np.exp):
        rows = np.column_stack([scale(a), b, scale(c)]).tolist()
        df = spark.createDataFrame([(int(y), *x) for y, x in zip(labels, rows)], "label int, a double, b double, c double").cache()
        starts = interactions.band_starts(df, names)
        found.append(interactions.judge_pairs(df, names, starts))
    assert [p[:5] for p in found[0]] == [p[:5] for p in found[1]]
    assert [(p.a, p.b) for p in found[0] if p.selected] == [("a", "b")]
    bands = {n: np.floor(4 * (x[None, :] < x[:, None]).sum(axis=1) / 3000).astype(int) for n, x in zip(names, (a, b, c))}

    def information(cells):
        total = 0.0
        for cell in set(cells):
            for y in (0, 1):
                both = np.mean([k == cell and z == y for k, z in zip(cells, labels)])
                if both:
                    total += both * np.log2(both / np.mean([k == cell for k in cells]) / np.mean(labels == y))
        return total

    single = {n: information(x.tolist()) for n, x in bands.items()}
    for p in found[0]:
        both = information((4 * bands[p.a] + bands[p.b]).tolist())
        assert p.information == pytest.approx(both)
        assert p.interaction == pytest.approx(both - single[p.a] - single[p.b])


def test_unbought_categories_of_a_persons_group_come_first(spark):
    """Made-up buyers who each buy three categories of one of two groups."""
    rng = np.random.default_rng(7)
    groups = [["a1", "a2", "a3", "a4", "a5"], ["b1", "b2", "b3", "b4", "b5"]]
    lines = [(f"p{i}", f"o{i}-{c}", c) for i in range(300) for c in rng.choice(groups[i % 2], 3, replace=False).tolist()]
    lines += [lines[0], ("p0", "again", lines[0][2]), ("p0", "none", None)]
    people = affinity.baskets(spark.createDataFrame(lines, "person string, order_id string, category_english string"), "person").cache()
    names, buyers, chances = affinity.learn(people)
    assert names == sorted(groups[0] + groups[1]) and buyers.sum() == 900
    ranked = affinity.rank_categories(people, "person", names, chances).collect()
    assert len(ranked) == 3000
    assert {r["orders"] for r in ranked if (r["person"], r["category_english"]) == ("p0", lines[0][2])} == {2}
    new = [r for r in ranked if r["orders"] == 0]
    own = [r["position"] for r in new if r["category_english"][0] == "ab"[int(r["person"][1:]) % 2]]
    other = [r["position"] for r in new if r["category_english"][0] != "ab"[int(r["person"][1:]) % 2]]
    assert max(own) < min(other)
