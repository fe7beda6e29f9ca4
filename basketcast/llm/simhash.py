"""Near-duplicates by SimHash fingerprints and BK-trees.

A fingerprint bit is set if it is set in more than half of the hashes of the
text's word shingles. Two texts are linked if their fingerprints differ in a
few bits at most; groups are the connected components of all such links.

Fingerprints are searched once however many texts share them. They are dealt
out to shards that agree in some of their bits, in every way in which two
fingerprints within the distance must agree, so no link is lost. Each shard is
a BK-tree: a node's children are keyed by their Hamming distance to it, and a
search follows the edges within the radius alone. The trees are searched where
their shard lies and aren't broadcast, as they grow with the data. Only what
ties a shard's members together leaves it, not its pairs.

Edge cases: a text without words, null included, has fingerprint zero and is
linked like any other; fewer words than a shingle make one shingle; rows with a
null id get a fingerprint and their group's component; repeated rows share
theirs; columns other than ``doc_id`` and ``text`` are kept by ``keep_one`` and
may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.components import components
from basketcast.session import new_run_dir

SHINGLE = 4
DISTANCE = 4
SEED = 42
BITS = 64
#: Fingerprints that a shard should hold on average, at most.
SHARD = 500
#: Pairs of a fingerprint and a tree node looked at together.
FRONTIER = 1 << 17
_EVERY_8TH = np.uint64(0x0101010101010101)


def fingerprint_of(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's shingles, ASCII capitals folded, blanks made single."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)]
    ends = (ends - 1)[min(shingle, len(words)) - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist())], np.uint64)
    # Bits k, k + 8, ... are summed as the bytes of one word, 255 hashes at a time.
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    sums = np.empty((8, 8), np.int64)
    for k in range(8):
        parts = ((padded >> np.uint64(k)) & _EVERY_8TH).reshape(-1, 255).sum(axis=1)
        sums[:, k] = parts.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int.from_bytes(np.packbits(2 * sums.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) of every whole text, the fingerprint as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def agreeing_bits(count: int, distance: int = DISTANCE) -> list[int]:
    """Bit masks so that fingerprints within the distance agree in all bits of at least one.

    The bits are cut into more blocks the more fingerprints there are, so that
    a shard keeps its size; ``distance`` blocks at most can differ.
    """
    blocks = distance + 1
    while count / 2 ** (BITS * (blocks - distance) / blocks) > SHARD and comb(blocks + 1, distance) <= 500:
        blocks += 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - distance)]


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; a set's root is its first member."""
    while True:
        a, b = roots[a], roots[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def link_shards(prints: np.ndarray, shard: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For different fingerprints sorted by shard: the first member of each one's group in its shard."""
    n = len(prints)
    group, left = shard.copy(), np.arange(n)
    parent, edge = np.full(n, -1), np.zeros(n, np.int64)
    # Level by level, the first member of each group is a node; the others go on by distance to it.
    while len(left):
        first = np.concatenate(([True], group[1:] != group[:-1]))
        node = left[first][np.cumsum(first) - 1]
        rest = ~first
        left, node = left[rest], node[rest]
        apart = np.bitwise_count(prints[left] ^ prints[node]).astype(np.int64)
        parent[left], edge[left] = node, apart
        order = np.argsort(node * 128 + apart, kind="stable")
        left, group = left[order], (node * 128 + apart)[order]
    top = np.searchsorted(shard, shard)
    child = np.flatnonzero(parent >= 0)
    key = parent[child] * 128 + edge[child]
    order = np.argsort(key)
    child, key = child[order], key[order]
    roots = np.arange(n)
    todo = [(np.arange(i, min(i + FRONTIER, n)), top[i : i + FRONTIER]) for i in range(0, n, FRONTIER)]
    while todo:
        query, node = todo.pop()
        if len(query) > FRONTIER:
            half = len(query) // 2
            todo += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        apart = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        near = apart <= distance
        _merge(roots, query[near], node[near])
        low = np.searchsorted(key, node * 128 + np.maximum(apart - distance, 0))
        count = np.searchsorted(key, node * 128 + apart + distance, side="right") - low
        if count.any():
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            todo.append((np.repeat(query, count), child[np.repeat(low, count) + at]))
    return roots


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that tie together each shard's groups; rows come sorted by shard."""
    kept: list[pa.RecordBatch] = []

    def linked(table: pa.Table) -> pa.RecordBatch:
        keys = [table[c].to_numpy() for c in ("way", "bits")]
        new = np.concatenate(([0], np.cumsum((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]))))
        roots = link_shards(table["fingerprint"].to_numpy().view(np.uint64), new, distance)
        ids = table["node"].to_numpy()
        tied = roots != np.arange(len(roots))
        return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[roots[tied]])], ["a", "b"])

    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        table = pa.Table.from_batches(kept)
        last = (table["way"].to_numpy() == batch["way"][-1].as_py()) & (table["bits"].to_numpy() == batch["bits"][-1].as_py())
        whole = int(np.argmax(last))
        if whole:
            yield linked(table.slice(0, whole))
            kept = table.slice(whole).to_batches()
    if kept:
        yield linked(pa.Table.from_batches(kept))


def near_groups(marks: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Add ``component_id``, the smallest doc_id that links lead to, to (doc_id, fingerprint).

    ``marks`` is read several times, so it should be a written table.
    """
    nodes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    ways = agreeing_bits(nodes.count(), distance)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in ways]
    keys = F.posexplode(F.transform(F.array(*map(F.lit, signed)), lambda m: m.bitwiseAND(F.col("fingerprint")))).alias("way", "bits")
    shards = nodes.where("node IS NOT NULL").select("fingerprint", "node", keys)
    dealt = shards.repartition("way", "bits").sortWithinPartitions("way", "bits", "node")
    links = dealt.mapInArrow(lambda batches: _links(batches, distance), "a bigint, b bigint")
    found = components(links)
    groups = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    # A written table on each side lets Spark split the documents of a common fingerprint.
    path = new_run_dir(marks.sparkSession, "fingerprint-groups")
    groups.write.parquet(path)
    return marks.join(marks.sparkSession.read.parquet(path), "fingerprint").select(*marks.columns, "component_id")


def written_marks(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """All fingerprints, written to the shared folder, so that texts are read once."""
    path = new_run_dir(docs.sparkSession, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def keep_one(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group, the one with the smallest id; all columns are kept.

    Rows without an id stay, and so does every row of an id that stays.
    """
    groups = near_groups(written_marks(docs, shingle), distance)
    gone = groups.where("doc_id > component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    groups = near_groups(written_marks(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
