"""Text counts against a plain recount, and learned rule rates against planted ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from basketcast.llm import quality_rules as qr

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def prose(rng, n):
    return " ".join(rng.choice(["the", "river", "runs", "slowly", "past", "old", "stones", "and", "trees"]) + rng.choice("abcdefghij") for _ in range(n)) + "."


def test_counts_of_odd_texts():
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a b c a b c", "x\nx\n\nx\r\n x", "ä ö\x0bü # | ##", "\n".join(prose(rng, 5) for _ in range(40))]
    texts += ["".join(rng.choice("ab# \n") for _ in range(200)) for _ in range(100)]
    for text in texts:
        assert qr.measure_text(text)[:5] == plain_counts(text)


def test_rates_of_planted_votes_are_found():
    rng = np.random.default_rng(2)
    kinds = ["x", "x", "x", "y", "y", "y"]  # fewer than three rules of a kind leave its rates open
    truth = rng.choice(3, 20_000, p=[0.8, 0.1, 0.1])
    bad = np.array([[0.03] * 6, [0.9, 0.7, 0.6] + [0.03] * 3, [0.03] * 3 + [0.8, 0.9, 0.7]])
    votes = np.where(rng.random((20_000, 6)) < bad[truth], -1, np.where(rng.random((20_000, 6)) < 0.3, 0, 1))
    seen, counts = np.unique(votes, axis=0, return_counts=True)
    model = qr.estimate(kinds, seen, counts.astype(float))
    assert np.abs(model.rates[:, :, 0] - bad).max() < 0.06
    assert ((model.posterior(votes) > 0.5) == (truth == 0)).mean() > 0.96


def test_junk_is_rated_below_prose(spark):
    rng = random.Random(3)
    good = [prose(rng, 120) for _ in range(60)]
    junk = [" ".join(w + "###" for w in prose(rng, 100).split()) for _ in range(5)] + [prose(rng, 90).upper().replace(" ", "!! ") for _ in range(5)]
    rows = [(i, t, "x") for i, t in enumerate([*good, *junk, None, "", "one"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good string").withColumnRenamed("good", "n_words")
    judged = qr.judged(qr.measured(docs))
    found = {r["doc_id"]: r["good"] for r in judged.collect()}
    assert len(found) == len(rows)
    assert min(found[i] for i in range(60)) > 0.5 > max(found[i] for i in range(60, 70))
    assert qr.judged(qr.measured(docs.limit(0))).collect() == []
