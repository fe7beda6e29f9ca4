"""Toxicity scores from a small convolutional text classifier.

Words are hashed into an embedding table, once whole and once by their first
letters, so that inflected forms share a part of their vector. Filters of
several widths slide over the words; each keeps its largest response in the
text, and a logistic layer turns those into a score. Training is plain numpy
over a bounded sample of labelled documents; scoring runs inside Spark over
whole texts.

Edge cases: a null or empty text has no words, its filters respond with zero,
and it still gets a score; further columns, whatever their names, are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.samples import fetch_sample, id_remainder, labelled_sample
from basketcast.llm.words import find_words, hash_words, slices

BUCKETS = 1 << 15
DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
STEM_BYTES = 5
SAMPLE = 8_000
EPOCHS = 6
BATCH = 64
RATE = 0.05
SPREAD = 0.02
SEED = 20


class ToxicityModel(NamedTuple):
    """Trained weights; ``taps`` holds each bucket's share in every filter position."""

    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: float
    thresholds: dict[str, float]


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's whole and stem bucket, and the texts' bounds in them; read in parts to save memory."""
    half = np.uint64(BUCKETS // 2)
    whole, stem, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for part in slices(texts):
        words = find_words(part)
        full, start = hash_words(words, STEM_BYTES)
        whole.append((full % half).astype(np.int32))
        stem.append((start % half + half).astype(np.int32))
        sizes.append(np.diff(words.bounds))
    return np.concatenate(whole), np.concatenate(stem), np.cumsum(np.concatenate(sizes))


def _responses(taps: np.ndarray, whole: np.ndarray, stem: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest response per text, and the word where it starts (-1: text too short)."""
    shares = taps[whole] + taps[stem]
    n, texts = len(whole), len(bounds) - 1
    most = np.zeros((texts, len(WIDTHS) * FILTERS), np.float32)
    where = np.full(most.shape, -1, np.int64)
    column = 0
    for k, width in enumerate(WIDTHS):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        size = n - width + 1
        full = np.flatnonzero(np.diff(bounds) >= width)
        if size > 0 and len(full):
            sums = shares[:size, column : column + FILTERS].copy()
            for j in range(1, width):
                sums += shares[j : j + size, column + j * FILTERS : column + (j + 1) * FILTERS]
            # A window over the end of a text reads the next one, so it must not win.
            for j in range(1, width):
                ends = bounds[1:] - j
                ends = ends[(ends >= 0) & (ends < size)]
                sums[ends] = -np.inf
            most[full, own] = np.maximum.reduceat(sums, bounds[full], axis=0)
            if texts <= BATCH:
                for i in full:
                    where[i, own] = bounds[i] + sums[bounds[i] : bounds[i + 1]].argmax(axis=0)
        column += width * FILTERS
    return most, where


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(weights: dict, moments: dict, name: str, rows: slice | np.ndarray, grad: np.ndarray) -> None:
    """One step against the gradient, shorter where past gradients were large."""
    moments[name][rows] += grad**2
    weights[name][rows] -= RATE * grad / np.sqrt(moments[name][rows])


def _logits(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    parts = [np.zeros(0, np.float32)]
    for part in slices(texts, 1 << 20):
        most, _ = _responses(model.taps, *_buckets(part))
        parts.append(np.maximum(most + model.bias, 0) @ model.out + model.offset)
    return np.concatenate(parts)


def fit(texts: pa.Array, labels: np.ndarray, langs: list[str | None] | None = None) -> ToxicityModel:
    """Train on labelled texts by adaptive gradient steps over small batches, then calibrate.

    The logistic layer's offset is set so that 0.5 is the cut that separates the
    training classes best; ``thresholds`` holds the best cut for each language,
    kept within 0.2 and 0.8 where a language has few labelled texts.
    """
    rng = np.random.default_rng(SEED)
    width_sum, filters = sum(WIDTHS), len(WIDTHS) * FILTERS
    weights = {
        "embed": rng.normal(0, SPREAD, (BUCKETS, DIMENSIONS)),
        "conv": rng.normal(0, 0.3, (DIMENSIONS, width_sum * FILTERS)),
        "bias": np.zeros(filters),
        "out": rng.normal(0, 0.3, filters),
        "offset": np.zeros(1),
    }
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    moments = {k: np.full_like(v, 1e-6) for k, v in weights.items()}
    whole, stem, bounds = _buckets(texts)
    labels = labels.astype(np.float32)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    # Column of the first tap of each filter, and its number of taps.
    first = np.concatenate([np.arange(FILTERS) + FILTERS * sum(WIDTHS[:k]) for k in range(len(WIDTHS))])
    taps_of = np.repeat(WIDTHS, FILTERS)
    epochs = max(EPOCHS, min(60, 20_000 // max(len(labels), 1)))
    for _ in range(epochs if len(labels) else 0):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            docs = order[at : at + BATCH]
            words = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in docs])
            own = np.concatenate(([0], np.cumsum(bounds[docs + 1] - bounds[docs])))
            taps = weights["embed"] @ weights["conv"]
            most, where = _responses(taps, whole[words], stem[words], own)
            hidden = np.maximum(most + weights["bias"], 0)
            score = _logistic(hidden @ weights["out"] + weights["offset"][0])
            wrong = (score - labels[docs]) * np.where(labels[docs] > 0, 0.5 / share, 0.5 / (1 - share)) / len(docs)
            back = wrong[:, None] * weights["out"] * (hidden > 0)
            # The gradient of each used bucket's share in each tap, then of what makes up that share.
            places = []
            for j in range(max(WIDTHS)):
                i, f = np.nonzero((where >= 0) & (taps_of > j) & (back != 0))
                word = words[where[i, f] + j]
                places += [(table[word], first[f] + j * FILTERS, back[i, f]) for table in (whole, stem)]
            bucket, column, amount = (np.concatenate(x) for x in zip(*places))
            used, at_row = np.unique(bucket, return_inverse=True)
            shares = np.bincount(at_row * taps.shape[1] + column, amount, len(used) * taps.shape[1])
            shares = shares.reshape(-1, taps.shape[1]).astype(np.float32)
            _descend(weights, moments, "out", slice(None), hidden.T @ wrong)
            _descend(weights, moments, "offset", slice(None), wrong.sum())
            _descend(weights, moments, "bias", slice(None), back.sum(axis=0))
            of_embed = shares @ weights["conv"].T
            _descend(weights, moments, "conv", slice(None), weights["embed"][used].T @ shares)
            _descend(weights, moments, "embed", used, of_embed)
    model = ToxicityModel(weights["embed"] @ weights["conv"], weights["bias"], weights["out"], float(weights["offset"][0]), {})
    logits = _logits(model, texts)
    cut = _best_cut(logits, labels, 3.0)
    model = model._replace(offset=model.offset - cut)
    by_lang: dict[str, list[int]] = {}
    for i, lang in enumerate(langs or []):
        by_lang.setdefault(lang or "", []).append(i)
    cuts = {lang: _best_cut(logits[own] - cut, labels[own], 1.4) for lang, own in by_lang.items()}
    return model._replace(thresholds={lang: float(_logistic(np.float64(x))) for lang, x in cuts.items()})


def _best_cut(logits: np.ndarray, labels: np.ndarray, most: float) -> float:
    """The middle of the widest gap with the fewest errors, within ``most`` of zero."""
    if not 0 < labels.sum() < len(labels):
        return 0.0
    order = np.argsort(logits, kind="stable")
    values = np.concatenate(([-most], np.clip(logits[order], -most, most), [most]))
    errors = np.concatenate(([0], np.cumsum(labels[order]))) + (labels == 0).sum() - np.concatenate(([0], np.cumsum(labels[order] == 0)))
    gaps = np.diff(values)
    best = np.flatnonzero((errors == errors[gaps > 0].min()) & (gaps > 0)) if (gaps > 0).any() else [0]
    at = max(best, key=lambda i: gaps[i])
    return float((values[at] + values[at + 1]) / 2)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents; ``labels`` has (doc_id, toxic).

    A ``lang`` column of the documents, if there is one, serves the thresholds alone.
    """
    with_lang = docs.withColumn("lang", F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string"))
    rows = fetch_sample(labelled_sample(with_lang, labels, "toxic", sample, SEED, "lang"), SEED)
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy(), rows["lang"].to_pylist())


def score(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; all columns and rows are kept."""

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_logistic(_logits(model, texts).astype(np.float64)), pa.float64())

    return docs.withColumn(into, toxicity(F.col("text")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents below their language's threshold (0.5 for a language without one)."""
    cuts = F.create_map([F.lit(x) for pair in model.thresholds.items() for x in pair]) if model.thresholds else None
    lang = F.coalesce(F.col("lang"), F.lit("")) if "lang" in docs.columns else F.lit("")
    cut = F.lit(0.5) if cuts is None else F.coalesce(F.try_element_at(cuts, lang), F.lit(0.5))
    into = "toxicity_" + "_".join(docs.columns)
    return score(docs, model, into).where(F.col(into) < cut).drop(into)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels with crc32(id) mod 5 = 0 are held out of training.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score(docs.select("doc_id", "text"), train(docs, labels), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
