"""Packing: a gapless, near-minimal layout and ids equal to the tokenizer's own."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketcast.llm import packing
from basketcast.llm.tokens import read_ranks, token_ids

ODD_TEXTS = [None, "", " ", "  two  blanks \n\n end ", "it's don't WE'LL", "<|endoftext|> x", "a <|endoftext|> b", "<|endoftext|><|endoftext",  "naïve ß 漢字 🙂 1234567", "a b   c\x1cd", "tail  \t"]


def own_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizer_file(tokenizer):
    ranks = read_ranks()
    for text in ODD_TEXTS:
        assert token_ids(ranks, text).tolist() == own_ids(tokenizer, text)


def check_layout(rows, length):
    """Every sequence is filled from 0 without gap or overlap."""
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in by_sequence.values():
        at = 0
        for offset, size in sorted(spans):
            assert offset == at
            at += size
        assert at <= length
    return len(by_sequence)


def test_plan_fills_sequences_like_best_fit_over_single_pieces():
    rng = random.Random(5)
    for _ in range(30):
        length = rng.choice([7, 20, 64])
        sizes = [min(length, int(rng.expovariate(3 / length)) + 1) for _ in range(rng.randint(0, 300))]
        counts = {s: sizes.count(s) for s in set(sizes)}
        plan = packing.plan_slots(counts, length)
        rows = []
        for s in plan:
            for i in range(s.count):
                rows.append({"sequence_id": s.sequence + i // s.each, "offset": s.at + i % s.each * s.size, "length": s.size})
        assert sorted(r["length"] for r in rows) == sorted(sizes)
        free = []
        for size in sorted(sizes, reverse=True):
            fitting = [i for i, f in enumerate(free) if f >= size]
            if fitting:
                free[min(fitting, key=free.__getitem__)] -= size
            else:
                free.append(length - size)
        assert check_layout(rows, length) == len(free)


def test_packs_odd_and_repeated_rows(spark, tokenizer):
    long_text = "many words in one text " * 40
    texts = [*ODD_TEXTS, long_text, "short", "short"]
    data = [(i, t, "x") for i, t in enumerate(texts)] + [(1, "", "x"), (None, "no id", None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, length string").repartition(5)
    rows = packing.pack_texts(docs, read_ranks(), 64, with_ids=True).collect()
    check_layout(rows, 64)
    assert sum(r["length"] for r in rows) == sum(len(own_ids(tokenizer, t)) + 1 for _, t, _ in data)
    whole = own_ids(tokenizer, long_text) + [0]
    own = sorted((r for r in rows if r["doc_id"] == texts.index(long_text)), key=lambda r: r["piece"])
    assert [i for r in own for i in r["ids"]] == whole
    assert [r["length"] for r in own[1:]] == [64] * (len(own) - 1)
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)


def test_packs_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_texts(docs, read_ranks()).collect() == []
