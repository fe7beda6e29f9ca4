"""Mined phrases against counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from basketcast.llm import collocations


def brute_force(rows, support, longest, top):
    """Every phrase counted in plain Python, then scored, filtered and ranked."""
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= support}
    gone = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and counts[(p[0], *p[i:j])] == a}
    out = []
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in gone:
            n = sizes[lang]
            cuts = [(1000 * a * n // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.append((lang, " ".join(words), a, counts[(lang, *words[:k])], counts[(lang, *words[k:])], n, score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranked, seen = [], Counter()
    for r in out:
        seen[r[0]] += 1
        if seen[r[0]] <= top:
            ranked.append((r[0], seen[r[0]], *r[1:]))
    return ranked


def texts(seed=3):
    draw = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "Zürich", "é", "stock", "exchange", "a", "b#"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60)))
        text += "new york stock exchange " * draw.randint(0, 2)
        rows.append((draw.choice(["en", "de", None]), text))
    return rows + [("en", None), ("en", ""), ("fr", " .,"), ("xx", "a a a a a a a a " * 20)] + rows[:20]


@pytest.mark.parametrize("shards", [1, 8])
def test_phrases_equal_a_full_count(spark, shards):
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    counts = collocations.phrase_counts(docs, support=12, shards=shards)
    got = collocations.top_phrases(collocations.score_phrases(counts), top=40).collect()
    want = brute_force(rows, 12, 5, 40)
    assert len(want) > 60
    assert sorted(map(tuple, got)) == sorted(want)


def test_counts_travel_packed():
    """A row for each phrase would take several times the space of its key and count."""
    draw = random.Random(5)
    text = " ".join(f"w{draw.randrange(10**9)}" for _ in range(200_000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text], "shard": pa.array([3], pa.int32())})
    sent = list(collocations._count_keys(iter([batch]), range(1, 2), np.zeros(1, np.uint64)))
    assert sum(b.num_rows for b in sent) <= collocations.BLOCKS
    assert sum(len(x) for b in sent for x in b["keys"].to_pylist()) == pytest.approx(4 * 200_000, rel=0.01)
    table = pa.Table.from_batches(sent + sent)
    found = [len(collocations._frequent(table.filter(pc.equal(table["block"], b)), 2)) for b in set(table["block"].to_pylist())]
    assert sum(found) == pytest.approx(200_000, rel=0.01)


def test_products_past_64_bits_are_exact(spark):
    big = 3_000_000_000_000
    rows = [("en", 0, "", big), ("en", 1, "a", big // 3), ("en", 1, "b", big // 7), ("en", 2, "a b", big // 9)]
    counts = spark.createDataFrame(rows, "lang string, size int, phrase string, count long")
    row = collocations.score_phrases(counts).first()
    assert row["score"] == 1000 * (big // 9) * big // ((big // 3) * (big // 7))


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.top_phrases(collocations.score_phrases(collocations.phrase_counts(docs))).count() == 0


def test_other_columns_may_have_any_names(spark):
    docs = spark.createDataFrame([("en", "a b " * 200, 1, 2)], "lang string, text string, shard int, phrase int")
    found = collocations.phrase_counts(docs).where("size = 2").orderBy(F.desc("count"))
    assert [(r["phrase"], r["count"]) for r in found.collect()] == [("a b", 200), ("b a", 199)]
