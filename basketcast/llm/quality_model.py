"""Quality scores from a logistic regression over hashed word n-grams.

A text's features are its words, its pairs of neighbouring words, its runs of
punctuation and pairs of those, each hashed into one weight table; a pair of
equal neighbours is one feature whatever the word, so that stuttering text is
seen in any language. The weights are trained with follow-the-regularised-leader
updates on a bounded sample of labelled documents; a score is the sparse dot
product of a whole text's feature shares with the weights.

Edge cases: a null or empty text has no features and gets the score of the
intercept; repeated rows get equal scores; further columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.samples import fetch_sample, id_remainder, labelled_sample
from basketcast.llm.words import SOLID_BYTES, WORD_BYTES, find_words, hash_words, mix, slices

BUCKETS = 1 << 20
SAMPLE = 8_000
EPOCHS = 3
SEED = 31
GOOD = 0.7
#: Learning rate and its smoothing, and the weights of the absolute and the squared penalty.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
MARK_BYTES = SOLID_BYTES & ~WORD_BYTES


class QualityModel(NamedTuple):
    weights: np.ndarray
    intercept: float


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs, marks and mark pairs: the buckets and each text's bounds in them."""
    out = []
    for salt, kind in enumerate((WORD_BYTES, MARK_BYTES)):
        words = find_words(texts, kind)
        (hashes,) = hash_words(words)
        pairs = np.where(hashes[1:] == hashes[:-1], np.uint64(1), hashes[1:] * np.uint64(3) + hashes[:-1])
        last = words.bounds[1:-1] - 1
        last = last[(last >= 0) & (last < len(pairs))]
        for part, values in enumerate((hashes, mix(pairs + np.uint64(salt)))):
            out.append(((values + np.uint64(2 * salt + part)) % np.uint64(BUCKETS), words.bounds, last if part else last[:0]))
    return [_inner(*x) for x in out]


def _inner(buckets: np.ndarray, bounds: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leave out the pairs that span two texts."""
    if not len(across) and bounds[-1] == len(buckets):
        return buckets.astype(np.int64), bounds
    keep = np.ones(len(buckets), bool)
    keep[across] = False
    before = np.concatenate(([0], np.cumsum(keep)))
    return buckets[keep].astype(np.int64), before[np.minimum(bounds, len(buckets))]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _logits(model: QualityModel, texts: pa.Array) -> np.ndarray:
    parts = [np.zeros(0)]
    for part in slices(texts):
        total = np.full(len(part), model.intercept)
        for buckets, bounds in _features(part):
            total += _sums(model.weights[buckets], bounds) / np.maximum(np.diff(bounds), 1)
        parts.append(total)
    return np.concatenate(parts)


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Train one document at a time; each feature counts with its share of its kind in the text."""
    shares = []
    for part in slices(texts):
        kinds = _features(part)
        for i in range(len(part)):
            own = [buckets[bounds[i] : bounds[i + 1]] for buckets, bounds in kinds]
            used = [np.unique(x, return_counts=True) for x in own]
            shares.append((np.concatenate([u for u, _ in used] + [[BUCKETS]]).astype(np.int64), np.concatenate([c / len(x) for (_, c), x in zip(used, own) if len(x)] + [[1.0]])))
    lead, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    rng = np.random.default_rng(SEED)
    share = float(np.clip(np.mean(labels), 0.01, 0.99)) if len(labels) else 0.5
    for _ in range(max(EPOCHS, min(30, 6_000 // max(len(labels), 1)))):
        for i in rng.permutation(len(labels)):
            at, amount = shares[i]
            now = weights(at)
            error = (_logistic(now @ amount) - labels[i]) * (0.5 / share if labels[i] else 0.5 / (1 - share))
            grad = error * amount
            lead[at] += grad - (np.sqrt(squares[at] + grad**2) - np.sqrt(squares[at])) / ALPHA * now
            squares[at] += grad**2
    final = weights(slice(None))
    return QualityModel(final[:BUCKETS].astype(np.float32), float(final[BUCKETS]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents; ``labels`` has (doc_id, quality)."""
    rows = fetch_sample(labelled_sample(docs, labels, "quality", sample, SEED), SEED)
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy())


def score(docs: DataFrame, model: QualityModel, into: str = "quality") -> DataFrame:
    """Add the quality of every whole text, from 0 to 1; all columns and rows are kept."""

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_logistic(_logits(model, texts)), pa.float64())

    return docs.withColumn(into, quality(F.col("text")))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; labels with crc32(id) mod 4 = 2 are held out of training.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.7).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score(docs.select("doc_id", "text"), train(docs, labels), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
