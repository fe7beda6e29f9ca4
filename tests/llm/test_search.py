"""Search results against scoring every document in full."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from basketcast.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, top=10):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(d, c) for d, c in held if c]
    count, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in held:
            m = 100 - 75 + 75 * c.total() * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def corpus(seed=5, size=900):
    draw = random.Random(seed)
    vocabulary = ["the", "The", "of", "Éa", "éa", "x1", "don't", "a-b", *[f"w{i}" for i in range(200)]]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i * 7, " ".join(draw.choices(vocabulary, weights, k=draw.randint(0, 50)))) for i in range(size)]
    docs += [(-1, None), (-2, ""), (-3, " .,"), (-4, "the " * 5000), (10**12, docs[5][1]), (10**12 + 1, docs[5][1])]
    items = [(i, " ".join(draw.choices(vocabulary, weights, k=12))) for i in range(30)]
    return docs, items + [(100, None), (101, "nowhere"), (102, "the"), (103, docs[5][1])]


def test_best_documents_equal_a_full_scan(spark):
    docs, items = corpus()
    tables = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    assert sorted(map(tuple, search.search(*tables).collect())) == want
    assert sorted(map(tuple, search.search(*tables, block=15).collect())) == want


def test_accumulators_are_limited_without_losing_a_document():
    draw = np.random.default_rng(1)
    for _ in range(200):
        size = 300
        docs = [np.sort(draw.choice(size, n, replace=False)) for n in sorted(draw.integers(0, size, 6))]
        shares = [draw.integers(1, 1000 // (i + 1), len(at)) for i, at in enumerate(docs)]
        total = np.zeros(size, np.int64)
        for at, own in zip(docs, shares):
            total[at] += own
        at, scores = search.best_of(shares, docs, size, 10, 0)
        assert (total[at] == scores).all()
        assert set(np.flatnonzero((total >= np.sort(total)[-10]) & (total > 0))) == set(at)


def test_empty_tables_find_nothing(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs, items).count() == 0
    assert search.search(docs.union(docs), items.where("false")).count() == 0


def test_repeated_rows_and_missing_ids_rank_on_their_own(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (7, "a"), (7, "b")], "item_id long, text string")
    rows = search.search(docs, items).collect()
    assert len(rows) == 9
    assert [r["doc_id"] for r in sorted((r for r in rows if r["item_id"] is None), key=lambda r: r["rank"])] == [None, 2, 2]
