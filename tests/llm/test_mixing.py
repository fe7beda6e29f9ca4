"""Mixing: budgets down a tree, and token prefixes of seeded epochs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketcast.llm import mixing
from basketcast.llm.mixing import OTHER, Branch, deal_out

TREE = {"web": Branch(1, {"en": Branch(3), "de": Branch(1), OTHER: Branch(1)}), "books": Branch(1, {"en": Branch(1), OTHER: Branch(1)}), OTHER: Branch(1, {OTHER: Branch(1)})}


def test_shortages_go_to_siblings_before_ancestors():
    most = {("web", "en"): 10.0, ("web", "de"): 1000.0, ("web", OTHER): 0.0, ("books", "en"): 1000.0, ("books", OTHER): 1000.0, (OTHER, OTHER): 1000.0}
    dealt = deal_out(TREE, 300, most)
    assert dealt == pytest.approx({("web", "en"): 10, ("web", "de"): 90, ("web", OTHER): 0, ("books", "en"): 50, ("books", OTHER): 50, (OTHER, OTHER): 100})
    dealt = deal_out(TREE, 300, most | {("web", "de"): 20.0})
    assert dealt == pytest.approx({("web", "en"): 10, ("web", "de"): 20, ("web", OTHER): 0, ("books", "en"): 67.5, ("books", OTHER): 67.5, (OTHER, OTHER): 135})
    assert sum(deal_out(TREE, 10**6, most).values()) == pytest.approx(sum(most.values()))


def test_without_a_budget_siblings_fill_up_before_other_domains(spark):
    sizes = {("a", "small"): 100, ("a", "large"): 500, ("b", "one"): 1500}
    rows = [(i, "t", *leaf) for leaf, n in sizes.items() for i in range(n)]
    tree = {"a": Branch(1, {"small": Branch(1), "large": Branch(1), OTHER: Branch(1)}), "b": Branch(1, {"one": Branch(1), OTHER: Branch(1)}), OTHER: Branch(1, {OTHER: Branch(1)})}
    docs = spark.createDataFrame(rows, "doc_id long, text string, _whole string, _stop string")
    out = mixing.mix(docs, tree, [F.col("_whole"), F.col("_stop")], F.length("text"))
    assert out.columns == [*docs.columns, "epoch"]
    drawn = {(r[0], r[1]): r["count"] for r in out.groupBy("_whole", "_stop").count().collect()}
    assert drawn == {("a", "small"): 200, ("a", "large"): 1000, ("b", "one"): 1500}


def test_parts_keep_to_their_bounds():
    rng = random.Random(7)
    for _ in range(300):
        names = "abcd"[: rng.randint(1, 4)]
        weights = {n: rng.choice([0, 1, 2.5, 7]) for n in names}
        least = {n: rng.choice([0, 10, 50]) for n in names}
        most = {n: least[n] + rng.choice([0, 20, 100]) for n in names}
        total = rng.uniform(0, 600)
        parts = mixing.within(total, weights, least, most)
        assert all(least[n] - 1e-9 <= parts[n] <= most[n] + 1e-9 for n in names)
        room = sum(most[n] if weights[n] else least[n] for n in names)
        assert sum(parts.values()) == pytest.approx(min(max(total, sum(least.values())), room))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, "t" * rng.randint(0, 50), rng.choice(["web"] * 5 + ["books", None, "new"]), rng.choice(["en", "en", "de", None])) for i in range(3000)]
    rows += [rows[5], rows[5], (None, "tt", "web", "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, leaf string")


@pytest.mark.parametrize("part", [0, 0.4, 1, 1.7, 5])
def test_draws_whole_epochs_and_the_first_tokens_of_one_more(docs, part):
    own = docs.where("domain = 'web'")
    ordered = own.select("doc_id", F.length("text").alias("size"), *[mixing._order(F.lit(e)).alias(f"at{e}") for e in (0, 1)]).collect()
    held = sum(r["size"] for r in ordered)
    budget = round(part * held)
    out = mixing.mix(own, {"web": Branch(1)}, [F.col("domain")], F.length("text"), budget, epochs=2)
    assert out.columns == [*docs.columns, "epoch"]
    whole, rest = (2, 0) if part > 2 else divmod(budget, held)
    expected = Counter([r["doc_id"] for r in ordered] * whole)
    if whole < 2:
        at = {r[f"at{whole}"] for r in ordered}
        sums, running = {}, 0
        for place in sorted(at):
            running += sum(r["size"] for r in ordered if r[f"at{whole}"] == place)
            sums[place] = running
        expected += Counter(r["doc_id"] for r in ordered if all(sums[p] <= rest for p in at if p <= r[f"at{whole}"]))
    assert Counter(r["doc_id"] for r in out.collect()) == expected


def test_every_document_stays_without_a_budget(docs):
    tree = {"web": Branch(1), "books": Branch(3), OTHER: Branch(1)}
    out = mixing.mix(docs, tree, [F.col("domain")], F.length("text"))
    assert out.where("epoch = 0").count() == docs.count()
    assert out.where("epoch = 1").count() > 0
    assert out.where("epoch > 1").count() == 0


def test_a_leaf_far_over_its_weight_is_not_repeated_without_a_budget(spark):
    sizes = {"web": 5000, "books": 4000, "news": 1000}
    rows = [(f"{name}{i}", "t" * 10, name) for name, size in sizes.items() for i in range(size // 10)]
    tree = {"web": Branch(1), "books": Branch(9), "news": Branch(10), OTHER: Branch(5)}
    out = mixing.mix(spark.createDataFrame(rows, "doc_id string, text string, domain string"), tree, [F.col("domain")], F.length("text"))
    drawn = {r["domain"]: r["n"] for r in out.groupBy("domain").agg(F.sum(F.length("text")).alias("n")).collect()}
    # News reach two epochs; books have 9 of 20 parts of the whole.
    assert drawn["web"] == 5000
    assert drawn["news"] == 2000
    assert drawn["books"] / sum(drawn.values()) == pytest.approx(9 / 20, abs=0.001)


def test_shares_are_reached_without_a_budget_where_epochs_allow():
    held = {("a",): 400, ("b",): 600, ("c",): 0}
    assert mixing.fill_up({("a",): 0.45, ("b",): 0.45, ("c",): 0.1}, held, 2) == pytest.approx({("a",): 600, ("b",): 600, ("c",): 0})
    assert mixing.fill_up({("a",): 0.4, ("b",): 0.6, ("c",): 0}, held, 2) == pytest.approx({("a",): 400, ("b",): 600, ("c",): 0})
    held = {("a",): 5000, ("b",): 4000, ("c",): 1000}
    dealt = mixing.fill_up({("a",): 0.05, ("b",): 0.475, ("c",): 0.475}, held, 2)
    assert dealt == pytest.approx({("a",): 5000, ("b",): 0.475 * 7000 / 0.525, ("c",): 2000})


def test_empty_table(docs):
    assert mixing.mix(docs.limit(0), TREE, [F.col("domain"), F.lit("en")], F.length("text")).collect() == []
