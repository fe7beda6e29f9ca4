"""Ranked search of all documents for the terms of a set of queries.

Documents are scored term at a time. Each document that a term occurs in has an
accumulator for its score so far, and a query's rarest terms come first. Every
term's highest possible share of a score is known, so at some point all terms
that are left can't lift a new document to the k-th best score so far: from then
on no accumulators are added, and those there are go on to their exact scores.

First, every text is reduced to the query terms that it holds, a table written
once. Tasks then search their parts of it and return their best documents for
each query; the best found so far carry over from part to part. Queries are taken
in blocks, so neither the driver nor a task holds more than a block of them.

A term is a run of ASCII letters and digits and of characters beyond ASCII, with
A to Z as small letters. Scores are integers, so they don't depend on the order
of the additions.

Edge cases: documents and queries without terms, null ones included, aren't
found and find nothing; equal scores rank by id, rows without one first; rows
repeated in full, and queries that share an id, each count as their own; further
columns aren't read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketcast.llm.words import find_words, hash_words, slices
from basketcast.session import new_run_dir

TOP = 10
#: Queries searched together.
BLOCK = 2000
#: How much a document's length counts, in percent.
LENGTH_SHARE = 75
_LEAST = np.iinfo(np.int64).min

#: For each query its terms, the rarest first, and how often each occurs in it.
Queries = list[tuple[np.ndarray, np.ndarray]]


def _held_terms(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document its number of terms, the query terms that it holds, and how often."""
    for batch in batches:
        start = 0
        for texts in slices(batch.column(1)):
            found = find_words(texts)
            hashes = hash_words(found)[0]
            at = np.searchsorted(terms, hashes)
            known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == hashes) if len(terms) else np.zeros(0, int)
            row = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
            pairs, tf = np.unique(row[known] * len(terms) + at[known], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % max(len(terms), 1), tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(np.diff(found.bounds)), *lists], ["doc_id", "n", "terms", "tf"])
            start += len(texts)


def best_of(shares: list[np.ndarray], docs: list[np.ndarray], size: int, top: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) that may be among the ``top`` of ``size`` documents, by term at a time.

    For each term, the rarest first: the documents that hold it, ascending, and
    its share of their scores. ``bar`` is a score that ``top`` others reach already.
    """
    most = np.array([x.max() if len(x) else 0 for x in shares], np.int64)
    # What all terms from each one on can add to a score.
    rest = np.cumsum(most[::-1])[::-1]
    score = np.zeros(size, np.int64)
    has = np.zeros(size, bool)
    held: np.ndarray | None = None
    for own, at, left in zip(shares, docs, rest):
        if held is None:
            partial = score[has]
            kth = int(np.partition(partial, -top)[-top]) if len(partial) >= top else 0
            if left < max(kth, bar):
                held = np.flatnonzero(has)
        if held is None:
            score[at] += own
            has[at] = True
        elif len(held) and len(at):
            place = np.minimum(np.searchsorted(at, held), len(at) - 1)
            both = at[place] == held
            score[held[both]] += own[place[both]]
    held = np.flatnonzero(has) if held is None else held
    final = score[held]
    least = max(bar, int(np.partition(final, -top)[-top]) if len(final) > top else 0, 1)
    return held[final >= least], final[final >= least]


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, docs: int, length: int, top: int) -> Iterator[pa.RecordBatch]:
    """A task's best documents for each query, by score and then by id."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))] * len(queries)
    for batch in batches:
        ids = batch["doc_id"]
        missing = ids.is_null().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(_LEAST).to_numpy()
        lists = batch["terms"]
        term, tf = lists.flatten().to_numpy(), batch["tf"].flatten().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * batch["n"].to_numpy() * docs // length
        share = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[row]))
        order = np.argsort(term, kind="stable")
        row, share = row[order], share[order]
        bounds = np.searchsorted(term[order], np.arange(len(weights) + 1))
        for q, (terms, times) in enumerate(queries):
            old_ids, old_scores, old_missing = best[q]
            bar = int(old_scores[-1]) if len(old_scores) == top else 0
            own = [slice(bounds[t], bounds[t + 1]) for t in terms]
            at, scores = best_of([share[s] * n for s, n in zip(own, times)], [row[s] for s in own], len(batch), top, bar)
            if len(at):
                both = np.concatenate((old_ids, ids[at])), np.concatenate((old_scores, scores)), np.concatenate((old_missing, missing[at]))
                first = np.lexsort((both[0], ~both[2], -both[1]))[:top]
                best[q] = tuple(x[first] for x in both)
    for q, (ids, scores, missing) in enumerate(best):
        if len(ids):
            columns = [pa.array(np.full(len(ids), q, np.int32)), pa.array(ids, mask=missing), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])


def _search_block(docs: DataFrame, block: pa.Table, top: int) -> DataFrame:
    """Search for one block of queries, a table of item_id and text."""
    spark = docs.sparkSession
    found = find_words(block["text"].combine_chunks())
    hashes = hash_words(found)[0]
    terms = np.unique(hashes)
    path = new_run_dir(spark, "query-terms")
    sent = spark.sparkContext.broadcast(terms)
    docs.select("doc_id", "text").mapInArrow(lambda b: _held_terms(b, sent.value), "doc_id bigint, n bigint, terms array<int>, tf array<int>").write.parquet(path)
    index = spark.read.parquet(path).where("n > 0")
    count, length = index.agg(F.count("*"), F.sum("n")).first()
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(terms), np.int64)
    df[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    queries: Queries = []
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        own, times = np.unique(np.searchsorted(terms, hashes[a:b]), return_counts=True)
        rarest = np.argsort(df[own], kind="stable")
        queries.append((own[rarest], times[rarest]))
    plan = spark.sparkContext.broadcast((queries, weights))
    best = index.mapInArrow(lambda b: _search(b, *plan.value, count, length or 1, top), "query int, doc_id bigint, score bigint")
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))).alias("rank")
    ranked = best.select("*", rank).where(F.col("rank") <= top)
    items = block.select(["item_id"]).append_column("query", pa.array(np.arange(len(block), dtype=np.int32)))
    named = ranked.join(F.broadcast(spark.createDataFrame(items)), "query")  # at most BLOCK rows
    return named.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block: int = BLOCK) -> DataFrame:
    """(item_id, rank, doc_id, score) of the best documents for the text of each item.

    Documents that score 0 aren't returned, so there may be fewer than ``top``.
    """
    # Blocks by hash; one of them may come out a little larger than ``block``.
    blocks = items.count() // block + 1
    numbered = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("_block"))
    parts = [numbered.where(F.col("_block") == i).select("item_id", "text").toArrow() for i in range(blocks)]
    return reduce(DataFrame.unionByName, [_search_block(docs, part, top) for part in parts])


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
