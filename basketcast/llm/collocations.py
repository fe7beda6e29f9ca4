"""Phrases whose words belong together, mined shard by shard and then counted exactly.

A phrase that occurs ``support`` times in a corpus dealt into shards occurs at
least ``support / shards`` times in one of them. So every shard is mined
completely at that lower support, from words to pairs to longer phrases, and a
phrase is looked at only if the pairs in it are frequent in some shard. What any
shard finds frequent is a candidate, and one more pass counts the candidates, and
them alone, over the whole corpus by their text.

A shard is a share of the documents and no task's load: each task counts what it
reads, and the counts are added up block by block, so shards may be of any size.
Counts travel packed, with 40 bits of each phrase's hash. Tasks know the frequent
phrases from a table of 2^27 bits, whatever their number. Where two phrases share
these bits, one more may be counted, and none is lost.

Edge cases: a null text is empty; a null language is ``und``; rows repeated in
full count each time; an empty table has no phrases; columns other than ``lang``
and ``text`` aren't read, and no document needs an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketcast.llm.words import Words, byte_table, find_words, hash_words, mix, slices
from basketcast.operators.joins import broadcast_if_small
from basketcast.session import new_run_dir

SUPPORT = 100
LONGEST = 5
TOP = 2000
SHARDS = 8
#: Bits of the table that marks frequent phrases, as a power of two.
MARK_BITS = 27
UNKNOWN = "und"
#: Words end at blanks and tabs, and no phrase crosses a mark or the end of a line.
BREAKS = byte_table(b".,;:!?\n\v\f\r")
WORD_BYTES = ~(BREAKS | byte_table(b" \t"))
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_SLOT = np.uint64((1 << MARK_BITS) - 1)
#: A shard's keys are dealt into so many blocks by their upper half; in a block, the lower half tells them apart.
BLOCKS = 256
_LOW = np.uint64(32)
_LOW_HALF = np.uint64((1 << 32) - 1)


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & _SLOT
    return (marks[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def phrase_keys(words: np.ndarray, piece: np.ndarray, known: int, marks: np.ndarray | None, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, first words' places, keys) of the phrases of each length that may be frequent.

    ``words`` are hashes; ``piece`` numbers the pieces that no phrase crosses.
    Phrases of up to ``known`` words must be marked, longer ones be made of such.
    """
    keys, alive = words, np.ones(len(words), bool)
    for n in range(1, longest + 1):
        if n > 1:
            at = np.flatnonzero(alive[:-1] & alive[1:] & (piece[: len(piece) - n + 1] == piece[n - 1 :])) if len(alive) > 1 else np.zeros(0, int)
            longer, alive = np.zeros(max(len(alive) - 1, 0), np.uint64), np.zeros(max(len(alive) - 1, 0), bool)
            longer[at] = mix(keys[at] * _NEXT + words[at + n - 1])
            alive[at], keys = True, longer
        if n <= known:
            alive &= _marked(marks, keys)
        at = np.flatnonzero(alive)
        yield n, at, keys[at]


def _read(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """Parts of a batch: rows' languages, row of each word, the words, their hashes and pieces."""
    start = 0
    for texts in slices(batch["text"]):
        langs = batch["lang"].slice(start, len(texts))
        found = find_words(texts, WORD_BYTES)
        row = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
        coded = langs.dictionary_encode()
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]
        # A break between two words, or between two texts, starts a new piece.
        piece = np.cumsum(BREAKS[found.data])[found.start] + row if len(row) else row
        yield langs, row + start, found, mix(hash_words(found)[0] + seeds[row]), piece
        start += len(texts)


def _count_keys(batches: Iterator[pa.RecordBatch], lengths: range, marks: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """How often each phrase of the given lengths occurs in a part of each shard: for each block of keys their low halves and counts."""
    for batch in batches:
        shard = batch["shard"].to_numpy().astype(np.uint64)
        for _, row, _, words, piece in _read(batch):
            for n, at, keys in phrase_keys(words, piece, lengths[0] - 1, marks, lengths[-1]):
                if n in lengths and len(at):
                    blocks = shard[row[at]] * np.uint64(BLOCKS) + (keys >> _LOW) % np.uint64(BLOCKS)
                    own, count = np.unique(blocks << _LOW | keys & _LOW_HALF, return_counts=True)
                    block = (own >> _LOW).astype(np.int32)
                    starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
                    ends = pa.py_buffer((np.append(starts, len(own)) * 4).astype(np.int32))
                    packed = [pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(x.astype(np.uint32))]) for x in (own, count)]
                    yield pa.RecordBatch.from_arrays([pa.array(block[starts]), *packed], ["block", "keys", "counts"])


def _frequent(block: pa.Table, least: int) -> pa.Table:
    """The keys of one block that occur ``least`` times in all its parts together."""
    keys, counts = (np.frombuffer(b"".join(block[c].to_pylist()), np.uint32) for c in ("keys", "counts"))
    own, at = np.unique(keys, return_inverse=True)
    return pa.table({"key": own[np.bincount(at, counts) >= least].astype(np.int64)})


def _count_texts(batches: Iterator[pa.RecordBatch], longest: int, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each candidate occurs, with its text, and under length 0 how many words each language has."""
    for batch in batches:
        for langs, _, found, words, piece in _read(batch):
            data = found.data.tobytes().lower()
            names = langs.to_pylist()
            out = [(name, 0, b"", size) for name, size in zip(names, np.diff(found.bounds).tolist()) if size]
            for n, at, keys in phrase_keys(words, piece, longest, marks, longest):
                _, one, count = np.unique(keys, return_index=True, return_counts=True)
                one = at[one]
                of = np.searchsorted(found.bounds, one, side="right") - 1
                spans = zip(of.tolist(), found.start[one].tolist(), found.end[one + n - 1].tolist(), count.tolist())
                out += [(names[i], n, b" ".join(data[a:b].split()) if n > 1 else data[a:b], c) for i, a, b, c in spans]
            columns = list(zip(*out)) or [()] * 4
            types = (pa.string(), pa.int32(), pa.binary(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*arrays[:2], arrays[2].cast(pa.string()), arrays[3]], ["lang", "size", "phrase", "count"])


def _add_marks(marks: np.ndarray, frequent: DataFrame) -> np.ndarray:
    """The table of marks with those of more keys; at most 2^21 words of 64 bits reach the driver."""
    slot = F.col("key").bitwiseAND(F.lit(int(_SLOT)))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = frequent.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    more = marks.copy()
    more[found["at"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return more


def phrase_counts(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """(lang, size, phrase, count) of every phrase of 1 to ``longest`` words that occurs ``support`` times.

    Size 0 gives the number of words of a language. The result is a written table.
    """
    spark = docs.sparkSession
    shard = F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard")
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text", shard).where("text IS NOT NULL")
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if lengths:
            sent = spark.sparkContext.broadcast(marks)
            counted = texts.mapInArrow(lambda b, n=lengths, m=sent: _count_keys(b, n, m.value), "block int, keys binary, counts binary")
            # Some shard has at least its share of a phrase that is frequent in all of them.
            frequent = counted.groupBy("block").applyInArrow(lambda t: _frequent(t, -(-support // shards)), "key bigint")
            marks = _add_marks(marks, frequent)
    sent = spark.sparkContext.broadcast(marks)
    counted = texts.select("lang", "text").mapInArrow(lambda b: _count_texts(b, longest, sent.value), "lang string, size int, phrase string, count bigint")
    total = counted.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
    path = new_run_dir(spark, "phrases")
    total.where((F.col("size") == 0) | (F.col("count") >= support)).write.parquet(path)
    return spark.read.parquet(path)


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score phrases of two words or more by how much more often they occur than their parts would by chance.

    Each is cut where that makes its score lowest. A phrase that only occurs
    inside a longer one is left out. Returns lang, phrase, a, l, r, n and score.
    """
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("count").alias("a"))
    words = F.split("phrase", " ")

    def part(start: Column | int, size: Column) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    # Counts never rise from a phrase to a longer one, so one word more on either side is enough.
    shorter = F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1)))
    inside = phrases.where("size > 2").select("lang", shorter.alias("phrase"), "a").distinct()
    left = phrases.join(inside, ["lang", "phrase", "a"], "left_anti")
    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": part(1, F.col("k")), "rest": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    parts = counts.where("size > 0")
    firsts, rests = (parts.select("lang", F.col("phrase").alias(name), F.col("count").alias(short)) for name, short in (("first", "l"), ("rest", "r")))
    sizes = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    joined = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(broadcast_if_small(sizes), "lang")
    whole = "CAST({} AS DECIMAL(19, 0))"
    score = F.expr(f"({whole.format('a')} * {whole.format('1000 * n')}) DIV ({whole.format('l')} * {whole.format('r')})")
    lowest = joined.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(scored: DataFrame, top: int = TOP) -> DataFrame:
    """Each language's best phrases with their rank; equal scores by count, then by bytes."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of 64 parts first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("_part", part).withColumn("_own", F.row_number().over(W.partitionBy("lang", "_part").orderBy(*order)))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("long")
    ranked = best.where(F.col("_own") <= top).withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language among all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text")
    return top_phrases(score_phrases(phrase_counts(docs)))
