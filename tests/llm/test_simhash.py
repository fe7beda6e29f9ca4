"""SimHash groups against all pairs, and fingerprints against a bit-by-bit count."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from basketcast.llm import simhash
from basketcast.llm.components import components


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=4):
    """The smallest index that links lead to, by a walk over all pairs."""
    out = {}
    for start in range(len(prints)):
        if start in out:
            continue
        todo = [start]
        while todo:
            i = todo.pop()
            if i in out:
                continue
            out[i] = start
            todo += [j for j in range(len(prints)) if j not in out and (prints[i] ^ prints[j]).bit_count() <= distance]
    return [out[i] for i in range(len(prints))]


def near_prints(rng, n):
    """Random fingerprints, a third of them a few bits from an earlier one."""
    out = []
    for _ in range(n):
        if out and rng.random() < 0.6:
            value = rng.choice(out)
            for _ in range(rng.randint(0, 6)):
                value ^= 1 << rng.randrange(64)
        else:
            value = rng.getrandbits(64)
        out.append(value)
    return out


def test_fingerprint_counts_bits():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "One", "one TWO three", "Ä ä  b c d E f", " ".join(rng.choice("abcdefg") for _ in range(1500))]
    for text in texts:
        assert simhash.fingerprint_of(text) == plain_fingerprint(text)


def test_masks_leave_no_pair_within_the_distance_apart():
    rng = random.Random(2)
    for count in (10, 10**7, 10**10):
        masks = simhash.agreeing_bits(count)
        for _ in range(200):
            changed = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not changed & m for m in masks)


def test_tree_search_finds_the_groups_of_each_shard(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 50)
    rng = random.Random(3)
    for _ in range(20):
        shards = [list(dict.fromkeys(near_prints(rng, rng.randint(1, 60)))) for _ in range(5)]
        prints = np.array([p for s in shards for p in s], np.uint64)
        roots = simhash.link_shards(prints, np.repeat(np.arange(5), [len(s) for s in shards]))
        at = 0
        for s in shards:
            assert [r - at for r in roots[at : at + len(s)]] == plain_groups(s)
            at += len(s)


def test_groups_equal_those_over_all_pairs(spark):
    prints = near_prints(random.Random(4), 400) + [0, 0, 1]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    marks = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_groups(marks).collect()}
    assert [found[i] for i in range(len(prints))] == plain_groups(prints)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(100, 160)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (None, 3)], "left long, right long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in [*range(101, 160), 1000]}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(3, text, "x"), (1, text.upper(), "y"), (2, text + " more", None), (7, None, "a"), (8, "", "b"), (9, "other words here", "c"), (None, "no id at all", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 7, 9, None}
    assert simhash.keep_one(docs.limit(0)).collect() == []
