"""Groups of texts with similar word pairs against comparing all pairs."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest

from basketcast.llm import chosen_paths


def pairs_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def brute_force(rows):
    sets = [pairs_of(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), least[g], doc_id == least[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def corpus(seed=2):
    """Texts with copies from equal to unlike, in families of one to 150."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for copies in [0] * 60 + [3] * 30 + [40, 150]:
        text = draw.choices(words, k=draw.randint(3, 120))
        texts.append(text)
        for _ in range(copies):
            edits = draw.choice([0, 0.01, 0.04, 0.08, 0.2])
            texts.append([draw.choice(words) if draw.random() < edits else w for w in text])
    rows = [" ".join(t) for t in texts] + [None, "", " \n", "one", "ONE", "one ", "two", "a b", "A\tb", "a b a b a b", "w1 " * 30_000]
    draw.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("leaf", "part"), [(200, 2_000_000), (4, 3_000)])
def test_groups_equal_comparing_all_pairs(spark, leaf, part):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = chosen_paths.near_groups(docs, leaf=leaf, part=part).collect()
    assert sorted((*r, r[0] == r[2]) for r in map(tuple, got)) == brute_force(rows)


def test_links_are_found_through_any_document():
    draw = np.random.default_rng(4)
    base = draw.integers(0, 2**60, 100).astype(np.uint64)
    # Each set is near the next one only.
    chain = [np.unique(np.concatenate((base[8 * i :], base[: 8 * i] + np.uint64(1)))) for i in range(12)]
    for asks in (np.ones(12, bool), np.arange(12) % 2 == 0):
        assert len(chosen_paths.link_sets(chain, np.arange(12), asks)) == 11
    assert chosen_paths.link_sets(chain, np.zeros(12, int), np.ones(12, bool)) == []


def test_large_nodes_are_tied_like_small_ones():
    draw = np.random.default_rng(6)
    drawn = draw.integers(0, 256, (1, 90, chosen_paths.TOKENS), dtype=np.uint8)
    drawn[0, 60:] = drawn[0, :30]
    drawn[0, 60:, : chosen_paths.NEAR] += 1
    assert chosen_paths.tie_leaves(drawn)[0].tolist() == [*range(60), *range(30)]


def test_search_keeps_no_copies_of_sketches(spark):
    """Every set is looked at on several paths; its sketch isn't written for each."""
    draw = np.random.default_rng(5)
    tokens = draw.integers(0, 2**16, (3_000, chosen_paths.TOKENS), dtype=np.uint16)
    sets = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(tokens)], "node long, tokens binary")
    folder = Path(spark.conf.get("spark.checkpoint.dir")) / "basketcast"
    before = set(folder.glob("paths-*"))
    assert chosen_paths.families(sets, 4).count() == 0
    (own,) = set(folder.glob("paths-*")) - before
    assert sum(f.stat().st_size for f in own.rglob("*.parquet")) < tokens.nbytes


def test_trees_reach_the_wanted_recall():
    assert chosen_paths.trees_for(0.9) == 1
    assert chosen_paths.trees_for(0.9999) == 4


def test_odd_rows(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (5, "x y"), (9, None), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, chosen_paths.near_groups(docs).collect()), key=str)
    assert got == sorted([(None, 5, 5), (5, 5, 5), (5, 5, 5), (5, 1, 5), (9, 0, 9), (None, 0, None)], key=str)
    assert chosen_paths.near_groups(docs.where("false")).count() == 0
