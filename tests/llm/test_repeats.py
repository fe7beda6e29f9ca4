"""Repeated strings against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from basketcast.llm import repeats


def plain_ranges(texts, length):
    """Byte ranges covered by a string that starts in more than one place."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        covered = np.zeros(len(r) + 2, int)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                covered[i + 1 : i + 1 + length] = 1
        turns = np.flatnonzero(np.diff(covered)).tolist()
        out.append(list(zip(turns[::2], turns[1::2])))
    return out


def made_texts(rng, n):
    """Texts with shared passages, near copies, periods and copies."""
    words = [f"{rng.getrandbits(30):x}ä"[: rng.randint(1, 9)] for _ in range(300)]

    def prose(k):
        return " ".join(rng.choice(words) for _ in range(k))

    passages = [prose(rng.randint(30, 90)) for _ in range(4)]
    texts = [None, "", "short", "a" * 500, "ab" * 300, "a" * 199, "a" * 200]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.3 and texts[-1]:
            cut = rng.randrange(len(texts[-1]))
            texts.append(texts[-1][:cut] + "X" + texts[-1][cut + 1 :])
        elif kind < 0.6:
            texts.append(prose(rng.randint(0, 60)) + rng.choice(passages) + prose(rng.randint(0, 60)))
        else:
            texts.append(prose(rng.randint(1, 200)))
    return [*texts, texts[-1]]


@pytest.mark.parametrize("shard", [repeats.SHARD, 3])
def test_ranges_equal_those_of_a_plain_count(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    texts = made_texts(random.Random(shard), 150)
    docs = spark.createDataFrame([(i if i % 7 else None, i, t) for i, t in enumerate(texts)], "doc_id long, row long, text string")
    found = repeats.find_repeats(docs)
    assert found.columns == [*docs.columns, "repeats"]
    got = {r["row"]: [tuple(x) for x in r["repeats"]] for r in found.collect()}
    expected = plain_ranges(texts, repeats.LENGTH)
    assert [got[i] for i in range(len(texts))] == expected
    assert sum(map(len, expected)) > 50
    kept = {r["row"]: r["kept"] for r in found.select("row", repeats.cut_repeats("text", "repeats").alias("kept")).collect()}
    for i, (text, spans) in enumerate(zip(texts, expected)):
        assert kept[i] == bytes(b for at, b in enumerate((text or "").encode()) if not any(s <= at < e for s, e in spans))


def test_long_texts_are_sampled_in_parts():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 123, 5000).astype(np.uint8)
    whole = repeats.sampled(data)
    assert whole["first"][0] == 0 and whole["last"][-1] == len(data) - repeats.LENGTH
    assert (whole["first"][1:] == whole["last"][:-1] + 1).all()
    later = repeats.sampled(data[1000:])
    assert set(later["gram"][2:].tolist()) <= set(whole["gram"].tolist())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.find_repeats(docs).collect() == []


def test_one_sample_in_many_surroundings_is_split_until_strings_are_whole(spark, monkeypatch):
    """Made-up passages around one phrase: cut short, shared to the left, to the right, and on both sides."""
    monkeypatch.setattr(repeats, "SHARD", 2)
    rng = random.Random(8)

    def noise(n):
        return "".join(rng.choice("abcdefgh") for _ in range(n))

    left, right = noise(90), noise(90)
    texts = [noise(rng.randint(0, 40)) + left[rng.randint(0, 90) :] + "A PHRASE THAT MANY MADE-UP TEXTS SHARE" + right[: rng.randint(0, 90)] + noise(rng.randint(0, 40)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(x) for x in r["repeats"]] for r in repeats.find_repeats(docs, 100).collect()}
    assert [got[i] for i in range(len(texts))] == plain_ranges(texts, 100)


def test_texts_over_a_mebibyte_and_a_column_of_the_same_name(spark):
    """Made-up letters with one passage on both sides of the place where the long text is cut."""
    rng = np.random.default_rng(5)
    long = rng.integers(97, 123, repeats.PART + 9_000).astype(np.uint8).tobytes().decode()
    passage = long[repeats.PART - 150 : repeats.PART + 250]
    docs = spark.createDataFrame([(1, long, 7), (2, f"{passage}!", 8)], "doc_id long, text string, repeats int")
    found = repeats.find_repeats(docs)
    assert found.columns == ["doc_id", "text", "repeats"]
    got = {r["doc_id"]: [tuple(x) for x in r["repeats"]] for r in found.collect()}
    assert got == {1: [(repeats.PART - 150, repeats.PART + 250)], 2: [(0, 400)]}
