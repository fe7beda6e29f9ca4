"""Near-duplicates by word pairs: a set similarity join along chosen paths.

Two texts are linked if their sets of word pairs overlap by a share of their
union (Jaccard similarity). The join branches the documents like trees. At each
node every document draws a few of its minwise tokens, by a hash of the path so
far, and goes on under each of them, so two documents share a branch as often as
their sets overlap. Nodes with few documents are compared exhaustively. Each tree
finds a link with a known chance, and there are as many independent trees as the
wanted recall takes.

Minwise tokens are 64 numbers for each set. Two sketches differ in about as many
as the sets differ, and the differences obey the triangle inequality. That settles
large nodes without comparing all pairs: one document is drawn, all that are alike
are tied to it, and the closest leave, as whatever could be linked with one of them
is alike enough to be tied as well. A node whose documents are all tied together
already isn't looked at any more.

What sketches tie together is only a family in which links may lie. Each family's
full sets then meet once, and links are confirmed on them exactly; documents that
are linked already, by whatever way, needn't be compared. A family too large for
one task is cut into parts that share a few documents. Most of it then hangs
together, and the documents that don't are compared with all other parts.

Equal sets are looked at once, however many documents have them. Edge cases: a
text without words, null included, is linked with nothing; a single word is a set
of its own; rows with a null id take part and get their group's smallest id; rows
repeated in full, or sharing an id, are documents of their own; an empty table
gives an empty result; columns other than ``doc_id`` and ``text`` aren't read.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from basketcast.llm.components import components
from basketcast.llm.words import SOLID_BYTES, find_words, hash_words, mix, slices
from basketcast.operators.joins import broadcast_if_small
from basketcast.session import new_run_dir

SHINGLE = 2
#: Least similarity of linked sets, in percent.
SIMILARITY = 80
#: Chance that a link of just that similarity is found by some tree.
RECALL = 0.9999
TOKENS = 64
#: Tokens that each document draws at a node.
BRANCHES = 2
#: Documents of a node that are compared exhaustively, at most.
LEAF = 2_000
#: Different tokens of two sketches: at most NEAR if the sets may be linked; a large node is left within CLOSE of its first document.
NEAR = 26
CLOSE = 13
#: Word pairs whose sets are compared in one task, and documents that the parts of a family share.
PART = 2_000_000
SHARED = 8
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_DRAWS = np.random.default_rng(17).integers(0, 2**63, (TOKENS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def trees_for(recall: float, similarity: float = SIMILARITY / 100, branches: int = BRANCHES) -> int:
    """Trees that find a link of the given similarity with the given chance.

    Two documents meet in a node's subtree if they share one of its branches and
    meet below it; however deep the tree is, the chance is above the fixed point.
    """
    chance = 1.0
    for _ in range(200):
        chance = 1 - (1 - similarity * chance) ** branches
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - chance)))


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> list[np.ndarray]:
    """The sorted hashes of each text's different shingles; fewer words make one."""
    words = find_words(texts, SOLID_BYTES)
    own = hash_words(words)[0]
    joined = own
    for i in range(1, shingle):
        joined = mix(joined[: len(own) - i] * _NEXT + own[i:]) if len(own) > i else joined[:0]
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= shingle:
            out.append(np.unique(joined[a : b - shingle + 1]))
        else:
            whole = hashlib.blake2b(own[a:b].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(whole, np.uint64)[: b - a])
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The minwise tokens of non-empty sets, 16 bits each, [set, token]."""
    out = np.empty((len(sets), TOKENS), np.uint16)
    if sets:
        starts = np.cumsum([0, *map(len, sets[:-1])])
        hashes = np.concatenate(sets)
        for j, (flip, factor) in enumerate(_DRAWS):
            out[:, j] = mix(np.minimum.reduceat((hashes ^ flip) * factor, starts)) >> np.uint64(48)
    return out


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row's name the size of the document's set, the set's 64-bit name, and its sketch."""
    for batch in batches:
        start = 0
        for texts in slices(batch["text"]):
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            # The lower bytes of all tokens come first: they are enough to compare sketches.
            drawn = dict(zip(full, sketches([sets[i] for i in full]).view(np.uint8).reshape(-1, TOKENS, 2).transpose(0, 2, 1)))
            names = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64())]
            tokens = pa.array([drawn[i].tobytes() if i in drawn else None for i in range(len(sets))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c].slice(start, len(texts)) for c in ("doc_id", "row")), *columns, tokens], ["doc_id", "row", "n", "node", "tokens"])
            start += len(texts)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows with equal keys, several at a time; rows come sorted by the keys."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        table = pa.Table.from_batches(kept)
        whole = int(np.argmax(np.logical_and.reduce([table[k].to_numpy() == batch[k][-1].as_py() for k in keys])))
        if whole:
            yield table.slice(0, whole)
            kept = table.slice(whole).to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def tie_leaves(drawn: np.ndarray) -> np.ndarray:
    """For nodes of equal size, sketches [node, document, token]: the first document that each is tied to."""
    size = drawn.shape[1]
    if size < 32:
        apart = (drawn[:, :, None] != drawn[:, None]).sum(axis=3, dtype=np.uint8)
    else:
        apart = np.zeros((len(drawn), size, size), np.uint8)
        for token in np.moveaxis(drawn, 2, 0).copy():
            apart += token[:, :, None] != token[:, None]
    near = apart <= NEAR
    first = np.broadcast_to(np.arange(size, dtype=np.int32), drawn.shape[:2])
    while True:
        moved = np.where(near, first[:, None], np.int32(size)).min(axis=2)
        if (moved == first).all():
            return first
        first = moved


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ties the documents of small nodes together, unless all are tied already."""
    for table in _groups(batches, ["path"]):
        path, node, tied = (table[c].to_numpy() for c in ("path", "node", "tied"))
        drawn = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        starts = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])))
        sizes = np.diff(np.append(starts, len(path)))
        open_ = np.minimum.reduceat(tied, starts) != np.maximum.reduceat(tied, starts)
        for size in np.unique(sizes[open_]).tolist():
            own = starts[open_ & (sizes == size)]
            step = max(1, (1 << 22) // (size * size * TOKENS))
            for i in range(0, len(own), step):
                at = own[i : i + step, None] + np.arange(size)
                first = tie_leaves(drawn[at])
                new = first != np.arange(size)
                ends = np.take_along_axis(at, first, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(node[at[new]]), pa.array(node[ends[new]])], ["a", "b"])


@F.arrow_udf(IntegerType())
def _apart(first: pa.Array, second: pa.Array) -> pa.Array:
    """In how many tokens two sketches differ."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, TOKENS) for x in (first, second))
    return pa.array((a != b).sum(axis=1).astype(np.int32))


def _branch(rows: DataFrame) -> DataFrame:
    """Each document's rows one level down, under the tokens that it draws at its path."""
    draw = F.transform(F.sequence(F.lit(0), F.lit(BRANCHES - 1)), lambda i: F.pmod(F.xxhash64("path") + i * 29, F.lit(TOKENS)).cast("int"))
    drawn = rows.select("path", "node", "tokens", "tied", F.explode(draw).alias("i"))
    return drawn.select(F.xxhash64("path", "i", F.expr("substring(tokens, i + 1, 1)"), F.expr(f"substring(tokens, i + {TOKENS + 1}, 1)")).alias("path"), "node", "tokens", "tied")


def families(sets: DataFrame, trees: int, leaf: int = LEAF) -> DataFrame:
    """(node, component) of all sets that may be linked with others, from (node, tokens), a written table."""
    spark = sets.sparkSession
    folder = new_run_dir(spark, "paths")
    rows = _branch(sets.select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(trees).cast("long"))).alias("path"), "node", "tokens", F.col("node").alias("tied")))
    lower = F.substring("tokens", 1, TOKENS)

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}-{level}")
        return spark.read.parquet(f"{folder}/{name}-{level}")

    level, ties = 0, []
    while True:
        # Paths are counted first, so that sketches move once, and only to where they are compared.
        large = written(rows.groupBy("path").agg(F.count("*").alias("size")).where(F.col("size") > leaf).select("path"), "large")
        small = rows.join(large, "path", "left_anti").select("path", "node", "tied", lower.alias("tokens"))
        ties.append(written(small.repartition("path").sortWithinPartitions("path").mapInArrow(_tie, "a bigint, b bigint"), "ties"))
        first = F.min_by(F.struct("node", "tied", lower.alias("tokens")), F.xxhash64("path", "node")).alias("first")
        # Where all are tied together already, there is nothing left to find.
        centers = rows.join(large, "path").groupBy("path").agg(first, (F.min("tied") != F.max("tied")).alias("open")).where("open")
        # Written, so that Spark can split the rows of a node that holds a large part of them.
        centers = written(centers.select("path", "first"), "centers")
        if centers.isEmpty():
            break
        apart = rows.join(centers, "path").withColumn("apart", _apart(lower, "first.tokens"))
        apart = written(apart.withColumn("first", F.struct("first.node", "first.tied")), "apart")
        near = F.col("apart") <= NEAR + CLOSE
        ties.append(apart.where(near).where("node != first.node").select(F.col("node").alias("a"), F.col("first.node").alias("b")))
        rest = apart.where(F.col("apart") > CLOSE).withColumn("tied", F.when(near, F.col("first.tied")).otherwise(F.col("tied")))
        rows = _branch(rest)
        level += 1
    found = components(reduce(DataFrame.union, ties))
    return found.union(found.select("component", "component").distinct())


def link_sets(sets: list[np.ndarray], group: np.ndarray, asks: np.ndarray, similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links that join the sets' groups wherever two sets are similar and one of them asks.

    ``group`` numbers what is joined already. Each link joins two groups.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    group, links = group.copy(), []
    held = np.zeros(len(ids), bool)
    for i in np.flatnonzero(asks).tolist():
        # Sets that ask were compared with this one in their own turn.
        fit = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i]))
        fit[:i] &= ~asks[:i]
        others = np.flatnonzero(fit)
        if not len(others):
            continue
        own = ids[starts[i] : starts[i] + sizes[i]]
        held[own] = True
        if len(others) * 4 > len(sets):
            common = np.add.reduceat(held[ids], starts, dtype=np.int64)[others]
        else:
            common = np.array([np.count_nonzero(held[ids[starts[j] : starts[j] + sizes[j]]]) for j in others.tolist()])
        held[own] = False
        for j in others[100 * common >= similarity * (sizes[i] + sizes[others] - common)].tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within each part of each family; rows come sorted by family and part."""
    for table in _groups(batches, ["family", "part"]):
        table = table.combine_chunks()
        keys = [table[k].to_numpy() for k in ("family", "part")]
        starts = np.flatnonzero(np.concatenate(([True], (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]))))
        node, group, asks = table["node"].to_numpy(), table["group"].to_numpy(), table["asks"].to_numpy()
        texts = table["text"]
        out: list[tuple[int, int]] = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(table)]):
            sets = shingle_sets(texts.slice(a, b - a).combine_chunks())
            out += [(int(node[a + i]), int(node[a + j])) for i, j in link_sets(sets, group[a:b], asks[a:b])]
        a, b = zip(*out) if out else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def confirmed(texts: DataFrame, members: DataFrame, part: int = PART) -> DataFrame:
    """All links that join the sets of each family, confirmed on the whole texts.

    ``members`` has node, n and component; ``texts`` one text for each node.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "families")
    load = members.groupBy("component").agg((F.floor(F.sum(F.col("n") + 100) / part) + 1).cast("int").alias("parts"))
    load.write.parquet(f"{folder}/load")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = members.join(spark.read.parquet(f"{folder}/load"), "component").select("node", F.col("component").alias("family"), "parts", own.alias("part"))
    large = dealt.where("parts > 1")
    rank = F.row_number().over(W.partitionBy("family").orderBy(F.xxhash64("node"), "node"))
    shared = large.withColumn("rank", rank).where(F.col("rank") <= SHARED)
    copies = shared.select("node", "family", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt.union(copies).distinct().write.parquet(f"{folder}/dealt")
    dealt = spark.read.parquet(f"{folder}/dealt")

    def compared(rows: DataFrame, to: str) -> DataFrame:
        whole = texts.join(rows, "node").repartition("family", "part").sortWithinPartitions("family", "part", "node")
        whole.select("family", "part", "node", "group", "asks", "text").mapInArrow(_confirm, "a bigint, b bigint").write.parquet(f"{folder}/{to}")
        return spark.read.parquet(f"{folder}/{to}")

    links = compared(dealt.select("family", "part", "node", F.col("node").alias("group"), F.lit(True).alias("asks")), "links")
    large = dealt.where("parts > 1").select("family", "parts", "node", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")).distinct()
    if large.isEmpty():
        return links
    # Whoever isn't in a family's largest group asks all parts of it.
    grouped = large.join(components(links), "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    grouped.write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    most = grouped.groupBy("family", "group").count().groupBy("family").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    most.write.parquet(f"{folder}/most")
    marked = grouped.join(spark.read.parquet(f"{folder}/most"), "family").withColumn("asks", F.col("group") != F.col("main"))
    blocks = marked.where("asks").groupBy("family", "parts", "part").count().select("family", F.col("part").alias("block"), F.col("parts").alias("of"))
    blocks.write.parquet(f"{folder}/blocks")
    # Every part meets every block of documents that ask.
    met = marked.join(spark.read.parquet(f"{folder}/blocks"), "family")
    theirs = met.select("family", (F.col("part") * F.col("of") + F.col("block")).alias("part"), "node", "group", F.lit(False).alias("asks"))
    asking = marked.where("asks").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asking = asking.select("family", (F.col("other") * F.col("parts") + F.col("part")).alias("part"), "node", "group", "asks")
    return links.union(compared(theirs.union(asking), "more-links"))


def near_groups(docs: DataFrame, recall: float = RECALL, leaf: int = LEAF, part: int = PART) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's set size and the smallest doc_id that links lead to."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "word-pairs")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    marks = written(texts.mapInArrow(_marks, "doc_id bigint, row bigint, n bigint, node bigint, tokens binary"), "marks")
    # One document stands for all with the same set.
    one = F.min_by(F.struct("row", "n", "tokens"), "row").alias("one")
    sets = written(marks.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"), one).select("node", "least", "one.*"), "sets")
    members = written(sets.join(families(sets, trees_for(recall), leaf), "node").select("node", "row", "n", "component"), "members")
    # Most texts are in no family: while the others' names are few, no text moves to be left out.
    standing = texts.join(broadcast_if_small(members.select("node", "row")), "row").select("node", "text")
    groups = components(confirmed(standing, members, part))
    ids = written(sets.join(groups, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component")), "ids")
    least = written(ids.groupBy("component").agg(F.min("least").alias("component_id")), "least")
    named = written(ids.join(least, "component").select("node", "component_id"), "groups")
    grouped = marks.join(named, "node").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return grouped.union(marks.where("node IS NULL").select("doc_id", "n", "doc_id"))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the one with the smallest id of each group is kept."""
    groups = near_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
