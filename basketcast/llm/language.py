"""Language identification that asks whole words first and letters only for unknown ones.

The model holds log frequencies per language of words and of character n-grams.
A word that any language knows is scored by its word frequencies. Any other
word is scored by the mean frequency of its n-grams (blanks mark its ends), of
the greatest length at which at least one of them is known. A text's score for
a language is the sum over its words, and the highest sum wins.

Edge cases: a null text and one without a letter are undetermined (``und``,
score 0); equal sums go to the language first in name order; documents without
a language teach nothing; further columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.samples import fetch_sample, id_remainder
from basketcast.llm.words import mix, slices

SAMPLE = 8_000
GRAMS = (5, 4, 3, 2, 1)
SEED = 57
UNDETERMINED = "und"
#: Log frequency of what a language never showed, below that of a single sighting in the one with most text.
UNSEEN_PENALTY = 2.0
_TURN = np.uint64(0x9E3779B97F4A7C15)


class Frequencies(NamedTuple):
    """Sorted hashes and, for each, its log frequency in every language."""

    keys: np.ndarray
    logs: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, -1 where it is unknown."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


class LanguageModel(NamedTuple):
    langs: list[str]
    words: Frequencies
    grams: dict[int, Frequencies]


_letters: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0][codes]


class _Words(NamedTuple):
    """The distinct words of some texts: code points, places, and which word each occurrence is."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    which: np.ndarray
    bounds: np.ndarray


def _words(texts: pa.Array) -> _Words:
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _is_letter(codes)
    codes = np.where(inside, codes, 32).astype(np.uint64)
    start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    bounds = np.searchsorted(start, np.cumsum([1] + [len(t) + 1 for t in lowered]))
    # A word's hash: the sum of its letters' hashes, each mixed with its place in the word.
    length = end - start
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    letters = mix(codes[np.repeat(start, length) + place] + place.astype(np.uint64) * _TURN)
    hashes = np.add.reduceat(letters, np.cumsum(length) - length) if len(start) else np.zeros(0, np.uint64)
    hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return _Words(codes, start[first], end[first], hashes, which, bounds)


def _grams(words: _Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen words' n-grams, blanks at their ends included, and each one's word."""
    count = np.maximum(words.end[chosen] - words.start[chosen] + 3 - size, 0)
    owner = np.repeat(np.arange(len(chosen)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + words.start[chosen][owner] - 1
    hashes = np.zeros(len(at), np.uint64)
    for j in range(size):
        hashes = hashes * _TURN + words.codes[at + j]
    return mix(hashes), owner


def _score_words(model: LanguageModel, words: _Words) -> np.ndarray:
    """The log frequency of each distinct word in every language, by the longest known parts."""
    row = model.words.find(words.hashes)
    scores = np.zeros((len(row), len(model.langs)))
    scores[row >= 0] = model.words.logs[row[row >= 0]]
    left = np.flatnonzero(row < 0)
    for size in GRAMS:
        hashes, owner = _grams(words, left, size)
        row = model.grams[size].find(hashes)
        owner, row = owner[row >= 0], row[row >= 0]
        known = np.bincount(owner, minlength=len(left))
        for k in range(len(model.langs)):
            total = np.bincount(owner, model.grams[size].logs[row, k], len(left))
            scores[left, k] = total / np.maximum(known, 1)
        left = left[known == 0]
    return scores


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The most likely language of each text and its share of the likelihood."""
    langs: list[str] = []
    shares = [np.zeros(0)]
    for part in slices(texts):
        words = _words(part)
        scores = _score_words(model, words)
        sums = np.zeros((len(part), len(model.langs)))
        for k in range(len(model.langs)):
            total = np.concatenate(([0.0], np.cumsum(scores[words.which, k])))
            sums[:, k] = total[words.bounds[1:]] - total[words.bounds[:-1]]
        known = (np.diff(words.bounds) > 0) & bool(model.langs)
        if model.langs:
            best = sums.argmax(axis=1)
            share = 1 / np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -700)).sum(axis=1)
        else:
            best, share = np.zeros(len(part), int), np.zeros(len(part))
        langs += [model.langs[b] if k else UNDETERMINED for b, k in zip(best, known)]
        shares.append(np.where(known, share, 0.0))
    return langs, np.concatenate(shares)


def fit(texts: pa.Array, langs: list[str]) -> LanguageModel:
    """Count the words and n-grams of labelled texts per language."""
    names = sorted(set(langs))
    which_lang = np.array([names.index(x) for x in langs], int)
    counts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {size: [] for size in (0, *GRAMS)}
    for k in range(len(names)):
        own = texts.filter(pa.array(which_lang == k))
        for part in slices(own):
            words = _words(part)
            times = np.bincount(words.which, minlength=len(words.hashes))
            counts[0].append((words.hashes, _column(times, k, len(names))))
            for size in GRAMS:
                hashes, owner = _grams(words, np.arange(len(words.hashes)), size)
                found, at = np.unique(hashes, return_inverse=True)
                counts[size].append((found, _column(np.bincount(at, times[owner], len(found)), k, len(names))))
    tables = {size: _frequencies(parts, len(names)) for size, parts in counts.items()}
    return LanguageModel(names, tables.pop(0), tables)


def _column(values: np.ndarray, k: int, width: int) -> np.ndarray:
    table = np.zeros((len(values), width))
    table[:, k] = values
    return table


def _frequencies(parts: list[tuple[np.ndarray, np.ndarray]], width: int) -> Frequencies:
    if not parts:
        return Frequencies(np.zeros(0, np.uint64), np.zeros((0, width), np.float32))
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    counts = np.stack([np.bincount(at, np.concatenate([c[:, k] for _, c in parts]), len(keys)) for k in range(width)], axis=1)
    often = counts.sum(axis=1) > 1  # a single sighting says too little to keep
    total = np.maximum(counts.sum(axis=0), 1)
    logs = np.where(counts > 0, np.log(np.maximum(counts, 1) / total), -np.log(total.max(initial=1)) - UNSEEN_PENALTY)
    return Frequencies(keys[often], logs[often].astype(np.float32))


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on at most ``sample`` documents that have a language, as many of each as of any other where there are enough.

    The seeded hash of an id, as a part of its range, times the number of its
    language's documents is about the place that it has among them. The first
    places of all languages are drawn, so a rare language is learned too. Only
    the drawn ids are broadcast, so no text is shuffled.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 1) * F.col("size").cast("double")
    ids = known.select("doc_id", "lang").join(F.broadcast(sizes), "lang").orderBy(place, "doc_id").select("doc_id").limit(sample).distinct()
    rows = fetch_sample(known.select("doc_id", "text", "lang").join(F.broadcast(ids), "doc_id"), SEED)
    return fit(rows["text"].combine_chunks(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """Add a struct of ``lang_pred`` and ``score`` for every whole text; all rows and columns are kept."""

    @F.arrow_udf("lang_pred string, score double")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, shares = predict(model, texts)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(shares, pa.float64())], ["lang_pred", "score"])

    return docs.withColumn(into, language(F.col("text")))


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; those with crc32(id) mod 5 = 0 are held out of training.

    Returns doc_id, held_out, lang_pred and score (0 to 1).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "language.*")
