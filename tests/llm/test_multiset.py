"""Paragraph-sum fingerprints: order, insertion, deletion and likeness."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketcast.llm import multiset as ms


def made_text(rng, n):
    return "".join(f"{rng.getrandbits(60):x} ä {i}{rng.choice('.!|')} " for i in range(n)) + "end"


def test_paragraphs_join_to_the_text():
    for text in (None, "", "\n", "a", "a.b\n\n\nc!? d", "..", made_text(random.Random(1), 50)):
        assert b"".join(ms.paragraphs(text)).decode() == (text or "")


def test_sum_is_free_of_order_and_can_be_edited():
    parts = ms.paragraphs(made_text(random.Random(2), 3000)) * 2
    whole = ms.total(parts).tobytes()
    assert ms.total(reversed(parts)).tobytes() == whole
    start = ms.total(parts[:700]).tobytes()
    assert ms.inserted(start, parts[700:]) == whole
    assert ms.deleted(whole, parts[700:]) == start
    assert ms.deleted(whole, parts[:1]) != whole


def test_repeated_paragraphs_never_cancel_out():
    empty, a, b = ms.total([]).tobytes(), ms.total([b"a."] * (1 << 16)).tobytes(), ms.total([b"b."] * (1 << 16)).tobytes()
    assert len({empty, a, b}) == 3
    assert ms.total([b"a."] * (1 << 15)).tobytes() != ms.total([b"b."] * (1 << 15)).tobytes()


def test_likeness_is_the_shared_part(spark):
    rng = random.Random(3)
    text = made_text(rng, 200)
    texts = [made_text(rng, 200) for _ in range(30)]
    halves = [(f"half {i}", t, t[: len(t) // 2] + made_text(rng, 100)) for i, t in enumerate(texts)]
    rows = [*halves, ("same", text, text), ("other", text, made_text(rng, 200)), ("empty", "", None), ("one empty", "", text)]
    df = spark.createDataFrame(rows, "name string, a string, b string")
    prints = df.select("name", ms.fingerprint("a").alias("a"), ms.fingerprint(F.col("b")).alias("b"))
    found = {r["name"]: r["near"] for r in prints.select("name", ms.likeness("a", "b").alias("near")).collect()}
    assert found["same"] == 1 and found["empty"] == 1
    assert sum(v for k, v in found.items() if k.startswith("half")) / 30 == pytest.approx(0.5, abs=0.06)
    assert found["other"] < 0.3 and found["one empty"] == 0
    assert df.limit(0).select(ms.fingerprint("a")).collect() == []
