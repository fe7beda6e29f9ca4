"""Best-fit packing of documents into sequences of a fixed number of tokens.

Only how many pieces there are of each length is planned: best fit, longest
first, over counts, never over documents. The plan is a short list of runs of
slots (at most a few for each pair of lengths, whatever the number of
documents); every piece then takes the slot that its rank within its length
points to, by a join. Tasks number their pieces of each length as they cut them,
so a rank takes no sorting, only the counts of the tasks before.

Edge cases: a null or empty text is one separator token; rows repeated in full
are packed as often as they occur; an empty table gives an empty result;
columns other than ``doc_id`` and ``text`` aren't read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketcast.llm.tokens import read_ranks, token_ids
from basketcast.session import new_run_dir

LENGTH = 2048
SEPARATOR = 0
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, draw bigint, task int, nth bigint"


class Slots(NamedTuple):
    """Room for ``count`` pieces of a length from rank ``first`` on, ``each`` in a row per sequence."""

    size: int
    first: int
    count: int
    sequence: int
    each: int
    at: int


def plan_slots(counts: dict[int, int], length: int = LENGTH) -> list[Slots]:
    """Best fit over counts: each piece goes to the open sequence with the least room that holds it."""
    room: dict[int, list[tuple[int, int]]] = {r: [] for r in range(length + 1)}
    plan: list[Slots] = []
    sequences = 0
    for size in sorted(counts, reverse=True):
        rank, left, free = 0, counts[size], size
        while left:
            while free < length and not room[free]:
                free += 1
            if not room[free]:
                new = -(-left // (length // size))
                room[length].append((sequences, new))
                sequences += new
            sequence, open_now = room[free].pop()
            most = free // size
            # Whole sequences take as many pieces as fit; the last one may take fewer.
            full = min(open_now, left // most)
            for number, each in ((full, most), (int(full < open_now and left > full * most), left - full * most)):
                if number:
                    plan.append(Slots(size, rank, number * each, sequence, each, length - free))
                    room[free - each * size].append((sequence, number))
                    rank, left, sequence, open_now = rank + number * each, left - number * each, sequence + number, open_now - number
            if open_now:
                room[free].append((sequence, open_now))
            free = size
    return plan


def token_pieces(docs: DataFrame, ranks: bytes, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """The token pieces of every document: its ids, a separator, cut only where longer than ``length``.

    A cut document's first piece takes what isn't a multiple of ``length``.
    Returns doc_id, piece, start, length, ids_crc32, the number ``draw`` that the
    pieces of one row share, the task and the piece's place among the task's
    pieces of its length, and, if asked for, the ids. Write the pieces before use,
    so that the numbers stay as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        draw, seen = task << 33, [0] * (length + 1)
        for batch in batches:
            rows: list[tuple] = []
            texts = batch.column(1)
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                ids = np.append(token_ids(ranks, texts[i].as_py()), np.uint32(SEPARATOR)).astype("<u4")
                ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                start = 0
                for piece, end in enumerate(ends):
                    own = ids[start:end]
                    size = end - start
                    rows.append((doc_id, piece, start, size, zlib.crc32(own.tobytes()), draw, task, seen[size], own.astype(np.int32) if with_ids else None))
                    seen[size] += 1
                    start = end
                draw += 1
            names = [column.split()[0] for column in PIECES.split(", ")] + ["ids"] * with_ids
            types = (pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.int32(), pa.int64(), pa.list_(pa.int32()))
            columns = list(zip(*rows)) or [()] * 9
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t, _ in zip(columns, types, names)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Give every piece of ``token_pieces`` a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` must be a written table. The driver sees one count for each
    length, at most ``length`` rows.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = plan_slots(counts, length)
    columns = [pa.array(x, pa.int64()) for x in zip(*plan)] or [pa.array([], pa.int64())] * 6
    slots = spark.createDataFrame(pa.table(columns, names=[f"_{x}" for x in Slots._fields]))
    before = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "task").count()
    offsets = sizes.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    path = new_run_dir(spark, "piece-ranks")
    offsets.write.parquet(path)
    ranked = pieces.join(spark.read.parquet(path), ["length", "task"]).withColumn("_rank", F.col("nth") + F.col("_before"))
    fits = (F.col("length") == F.col("_size")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_count"))
    place = F.col("_rank") - F.col("_first")
    placed = ranked.join(F.broadcast(slots), fits)
    return placed.select(
        *[c for c in pieces.columns if c not in ("task", "nth")],
        (F.col("_sequence") + F.floor(place / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_at") + place % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_texts(docs: DataFrame, ranks: bytes, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack all documents; the pieces are written to the shared folder once."""
    path = new_run_dir(docs.sparkSession, "token-pieces")
    token_pieces(docs, ranks, length, with_ids).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), length)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with checksum and place in sequences of 2048 tokens."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks())
