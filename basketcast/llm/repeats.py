"""Byte strings of a fixed length that start in more than one place of a corpus.

Equal suffix beginnings are found by induced sorting, from few suffixes to all:

1. In every text some places are sampled by their own next bytes alone, so that
   equal strings have equal samples. A sample stands for the strings around it.
2. Samples whose next bytes occur once can't lie in a repeat and are dropped.
   If everything around the equal samples is equal too, all of it repeats.
3. What stays open is sorted: the surroundings of equal samples lie together in
   a shard, ordered by the suffix that starts at the sample. The order of the
   suffixes one byte further left follows from it and that byte, and so do their
   common prefixes with their neighbours, step by step to the left end. A string
   repeats if the common prefix reaches its length.

Spark's own sort, which spills to disk and merges by priority queues, brings the
shards in order, so a table of shards may be larger than memory. Where one sample has
more different surroundings than a task should hold, the same is done again for
halves of their strings, which have more bytes in common than the sample.

Edge cases: a null text is empty; shorter texts have no repeats; rows repeated in
full repeat each other; ids may be null or repeated; an empty table gives an empty
one; further columns are kept, but one named like the added column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.words import _STEP, _STEP_INVERSE, _powers, mix, text_bytes
from basketcast.session import new_run_dir

LENGTH = 200
#: Bytes that decide whether a place is sampled.
SAMPLE = 32
#: Different surroundings of one sample that are sorted together.
SHARD = 20_000
#: Bytes looked at together; longer texts are cut into overlapping parts.
PART = 1 << 20
_PLACE = np.uint64(PART - 1)
_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers_of: dict[int, np.ndarray] = {}


def _hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each pair, read off one running sum."""
    if not _powers_of:
        _powers_of.update({step: _powers(step) for step in (_STEP, _STEP_INVERSE)})
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers_of[_STEP][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of[_STEP_INVERSE][: len(data) + 1][starts])


def sampled(data: np.ndarray, length: int = LENGTH) -> dict[str, np.ndarray]:
    """For one text of PART bytes at most: runs of string starts that share a sample.

    The sample of a string is the place in it whose next bytes have the lowest
    hash. Returns the first and last start of each run, the sample's place, the
    hash of its bytes, and a hash of all that the run's strings cover.
    """
    count = len(data) - length + 1
    width = length - SAMPLE + 1
    if count < 1:
        empty = np.zeros(0, np.int64)
        return dict.fromkeys(("first", "last", "at", "gram", "name"), empty)
    grams = _hashes(data, slice(0, len(data) - SAMPLE + 1), slice(SAMPLE, None))
    keys = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
    keys[: len(grams)] = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    # The lowest of each window is that of the end of one block and the start of the next.
    blocks = keys.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + count]
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    at = (np.minimum(before, after) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.append(first[1:], count) - 1
    at = at[first]
    shape = ((at - first) * PART + last - first).astype(np.uint64)
    name = mix(_hashes(data, first, last + length) + shape)
    return {"first": first, "last": last, "at": at, "gram": grams[at].view(np.int64), "name": name.view(np.int64)}


def _samples(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        found: list[tuple[int, int, dict[str, np.ndarray]]] = []
        for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            for part in range(start, max(end - length + 1, start), PART - length + 1):
                found.append((i, part - start, sampled(data[part : min(end, part + PART)], length)))
        if found:
            rows = np.repeat([i for i, _, _ in found], [len(s["first"]) for _, _, s in found])
            columns = [pa.array(np.concatenate([s[c] + offset for _, offset, s in found])) for c in ("first", "last", "at")]
            columns += [pa.array(np.concatenate([s[c] for _, _, s in found])) for c in ("gram", "name")]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], ["row", "first", "last", "at", "gram", "name"])


def repeated_starts(group: np.ndarray, texts: list[bytes], at: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the string that starts d bytes left of each text's sample repeats in its group, [text, d].

    The texts come sorted by group and by the suffix that starts at the sample.
    """
    n, widest = len(texts), int(at.max()) + 1
    sizes = np.array([len(t) for t in texts])
    # Left parts end, and right parts start, in the same column.
    left = np.full((n, widest - 1), -1, np.int16)
    right = np.full((n, length), -1, np.int16)
    for i, text in enumerate(texts):
        codes = np.frombuffer(text, np.uint8)
        left[i, widest - 1 - at[i] :] = codes[: at[i]]
        right[i, : min(length, sizes[i] - at[i])] = codes[at[i] : at[i] + length]
    differ = (right[1:] != right[:-1]) | (right[1:] < 0)
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    common = np.concatenate(([0], np.where(group[1:] == group[:-1], common, 0)))
    order = np.arange(n)
    out = np.zeros((n, widest), bool)
    for d in range(widest):
        reach = common >= length
        out[order[reach], d] = True
        out[order[np.flatnonzero(reach) - 1], d] = True
        if d + 1 < widest:
            byte = left[order, widest - 2 - d]
            to = np.argsort(group[order] * 512 + byte, kind="stable")
            # New neighbours share the byte and the least that anything between them shared.
            low, high = np.minimum(to[1:], to[:-1]), np.maximum(to[1:], to[:-1])
            pairs = np.stack([low + 1, high + 1], axis=1).ravel()
            least = np.minimum.reduceat(np.append(common, 0), pairs)[::2]
            byte, order = byte[to], order[to]
            same = (byte[1:] == byte[:-1]) & (byte[1:] >= 0) & (group[order[1:]] == group[order[:-1]])
            common = np.concatenate(([0], np.where(same, least + 1, 0)))
    return out


def _settle(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The runs of repeated starts of each group; rows come sorted by group and suffix."""
    kept: list[pa.RecordBatch] = []

    def solved(table: pa.Table) -> pa.RecordBatch:
        keys = table["key"].to_numpy()
        group = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))
        texts, at = table["text"].to_pylist(), table["at"].to_numpy()
        repeats = repeated_starts(group, texts, at, length)
        item, first, last = [], [], []
        for i, text in enumerate(texts):
            own = np.concatenate(([False], repeats[i, at[i] - np.arange(len(text) - length + 1)], [False]))
            turns = np.flatnonzero(own[1:] != own[:-1]).tolist()
            item += [i] * (len(turns) // 2)
            first += turns[::2]
            last += turns[1::2]
        start = table["first"].to_numpy()[np.array(item, int)]
        columns = [table["row"].to_numpy()[np.array(item, int)], start + np.array(first, int), start + np.array(last, int) - 1]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "first", "last"])

    for batch in batches:
        if len(batch):
            kept.append(batch)
            table = pa.Table.from_batches(kept)
            whole = int(np.argmax(table["key"].to_numpy() == batch["key"][-1].as_py()))
            if whole:
                yield solved(table.slice(0, whole))
                kept = table.slice(whole).to_batches()
    if kept:
        yield solved(pa.Table.from_batches(kept))


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes that the open runs of each text cover."""
    for batch in batches:
        for i, runs in enumerate(batch["runs"].to_pylist()):
            data = batch["text"][i].as_py().encode("utf-8", "surrogatepass")
            out = [(batch["row"][i].as_py(), r["first"], r["at"] - r["first"], r["gram"], data[r["first"] : r["last"] + length]) for r in runs]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["row", "first", "at", "key", "text"])


def _halves(items: DataFrame, length: int) -> DataFrame:
    """Each item as two at most: its strings that start near the sample, and those that start further left.

    ``low`` and ``high`` bound how far left of the sample an item's strings start.
    The closer they are, the more bytes all such strings share; these are the key.
    """
    bounds = F.expr("array(struct(low, (low + high) DIV 2 AS high), struct((low + high) DIV 2 + 1 AS low, high))")
    halves = items.select("row", "first", "at", "text", F.inline(bounds))
    near, far = f"greatest(low, at + {length} - octet_length(text))", "least(high, at)"
    return halves.where(f"{near} <= {far}").selectExpr(
        "row",
        f"first + at - {far} AS first",
        f"{far} AS at",
        f"concat(CAST(lpad(low, 9, '0') AS binary), substring(text, int(at - low + 1), int({length} + low - high))) AS key",
        f"substring(text, int(at - {far} + 1), int({far} - {near} + {length})) AS text",
        "low",
        "high",
    )


def _sort_open(items: DataFrame, length: int, folder: str) -> DataFrame:
    """Runs of repeated starts among (row, first, at, key, text), a written table.

    Items with the same key are sorted together. Where they are too many, their
    strings are halved by their distance to the sample and told apart by all bytes
    that they share, again and again; in the end a key is a whole string.
    """
    spark = items.sparkSession
    items = items.selectExpr("*", "0L AS low", f"{length - SAMPLE}L AS high")
    found: list[DataFrame] = []
    while True:
        turn = f"{folder}/turn-{len(found)}"
        items.groupBy("key").count().where("count > 1").write.parquet(f"{turn}/sizes")
        sizes = spark.read.parquet(f"{turn}/sizes")
        few = items.join(sizes.where(F.col("count") <= SHARD), "key").select("row", "first", "at", "key", "text")
        sharded = few.repartition("key").sortWithinPartitions("key", F.expr("substring(text, int(at + 1))"))
        found.append(sharded.mapInArrow(lambda b: _settle(b, length), "row bigint, first bigint, last bigint"))
        many = sizes.where(F.col("count") > SHARD)
        if many.isEmpty():
            return reduce(DataFrame.union, found)
        _halves(items.join(many, "key"), length).write.parquet(f"{turn}/halves")
        halves = spark.read.parquet(f"{turn}/halves")
        # Items that are equal as a whole repeat; one of them is enough to sort the others against.
        same = ["key", "at", "text", "low", "high"]
        halves.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("one")).write.parquet(f"{turn}/different")
        different = spark.read.parquet(f"{turn}/different")
        whole = halves.join(different.where("n > 1"), same, "left_semi")
        found.append(whole.selectExpr("row", "first", f"first + octet_length(text) - {length} AS last"))
        items = different.select("one.*", *same)


def find_repeats(docs: DataFrame, length: int = LENGTH, into: str = "repeats") -> DataFrame:
    """Add the byte ranges (start, end) that are covered by repeated strings, in order and apart."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")
    row = F.xxhash64("doc_id", "text")
    texts = docs.select(row.alias("row"), "text").where(F.octet_length("text") >= length)
    samples = texts.mapInArrow(lambda b: _samples(b, length), "row bigint, first bigint, last bigint, at bigint, gram bigint, name bigint")
    grams = samples.groupBy("gram").agg(F.count("*").alias("n"), (F.min("name") != F.max("name")).alias("open")).where("n > 1")
    # A written table on each side lets Spark split a join's hot keys.
    grams.drop("n").write.parquet(f"{folder}/grams")
    samples.join(spark.read.parquet(f"{folder}/grams"), "gram").write.parquet(f"{folder}/samples")
    shared = spark.read.parquet(f"{folder}/samples")
    # Of equal surroundings one is enough to sort the others against.
    unsure = shared.where("open")
    names = unsure.groupBy("gram", "name").agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("one"))
    names.write.parquet(f"{folder}/names")
    unsure = unsure.join(spark.read.parquet(f"{folder}/names"), ["gram", "name"])
    runs = unsure.where((F.col("n") == 1) | (F.col("one") == F.struct("row", "first")))
    by_row = runs.groupBy("row").agg(F.collect_list(F.struct("first", "last", "at", "gram")).alias("runs"))
    items = texts.join(by_row, "row").mapInArrow(lambda b: _surroundings(b, length), "row bigint, first bigint, at bigint, key bigint, text binary")
    items.write.parquet(f"{folder}/open")
    found = _sort_open(spark.read.parquet(f"{folder}/open"), length, folder)
    whole = shared.where("NOT open").union(unsure.where("n > 1").select(*shared.columns)).select("row", "first", "last")
    ranges = whole.union(found).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def merged(ranges: pa.Array) -> pa.Array:
        out = []
        for own in ranges.to_pylist():
            apart: list[dict[str, int]] = []
            for r in sorted(own or [], key=lambda r: r["first"]):
                if apart and r["first"] <= apart[-1]["end"]:
                    apart[-1]["end"] = max(apart[-1]["end"], r["last"] + length)
                else:
                    apart.append({"start": r["first"], "end": r["last"] + length})
            out.append(apart)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    key = "row_" + "_".join(docs.columns)
    joined = docs.withColumn(key, row).join(ranges.select(F.col("row").alias(key), F.col("runs").alias(f"{key}_runs")), key, "left")
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    return joined.select(*kept, merged(f"{key}_runs").alias(into))


def cut_repeats(text: Column | str, ranges: Column | str) -> Column:
    """The bytes of a text outside the given ranges, joined."""

    @F.arrow_udf("binary")
    def kept(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, ranges.to_pylist()):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            ends = [0, *[r["end"] for r in own or []]]
            out.append(b"".join(data[a:b] for a, b in zip(ends, [*[r["start"] for r in own or []], len(data)])))
        return pa.array(out, pa.binary())

    return kept(text, ranges)


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that the corpus repeats."""
    docs = find_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(cut_repeats("text", "repeats"), 256).alias("kept_sha256"),
    )
