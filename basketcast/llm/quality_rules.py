"""Quality filtering by rules that vote, weighed by accuracies learned without labels.

Each rule looks at a few counts of a text and votes good (1), bad (-1) or
abstains (0). Expectation-maximisation over the votes of all documents finds
how often each rule votes right on good texts and on those with each kind of
defect, and how common all these are; a document's quality is then its posterior
probability of being good, so a rule counts for as much as its votes tell. Documents with equal votes have equal posteriors, so only the number
of documents for each combination of votes is gathered: 3 to the number of
rules at most, whatever the size of the corpus.

Edge cases: a null text has no words; every rule abstains on a text without
words, which then gets the share of good texts; an empty table gives an empty
result; further columns are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.session import new_run_dir

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
BLANKS = b" \t\n\v\f\r"
KEPT_FROM = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts", "n_different", "n_symbol_runs", "n_cells")
#: For each rule, the kind of defect that it looks for, and the conditions for a good and for a bad vote.
RULES = {
    "word length": ("shape", "word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars < 2 * n_words OR word_chars > 14 * n_words"),
    "different words": ("shape", "n_words >= 50 AND 4 * n_different >= n_words", "n_words >= 50 AND 10 * n_different < n_words"),
    "symbols": ("symbols", "100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "symbol runs": ("symbols", "100 * n_symbol_runs <= n_words", "20 * n_symbol_runs > n_words"),
    "table cells": ("symbols", "50 * n_cells <= n_words", "10 * n_cells > n_words"),
    "repeated lines": ("repetition", "n_dup_lines = 0 AND n_lines > 3", "2 * n_dup_lines > n_lines"),
    "repeated phrases": ("repetition", "20 * n_repeat_words <= n_words", "5 * n_repeat_words > 2 * n_words"),
    "capitals": ("shouting", "10 * n_capitals <= word_chars", "10 * n_capitals > 3 * word_chars"),
    "exclamation marks": ("shouting", "50 * n_shouts <= n_words", "10 * n_shouts > n_words"),
}


def measure_text(text: str | None) -> tuple[int, ...]:
    """The counts of MEASURES: a word is a run without ASCII white space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def number(marks: bytes) -> int:
        return len(raw) - len(raw.translate(None, marks))

    places: dict[tuple, int] = {}
    windows = np.array([places.setdefault(w, i) for i, w in enumerate(zip(words, words[1:], words[2:]))], np.int64)
    covered = np.zeros(len(words), bool)
    if len(places) < len(windows):
        again = np.flatnonzero(np.bincount(windows)[windows] > 1)
        for i in range(3):
            covered[again + i] = True
    return (
        len(words),
        len(text or "") - number(BLANKS),
        number(SYMBOLS),
        len(lines) - len(set(lines)),
        int(covered.sum()),
        len(lines),
        number(CAPITALS),
        number(b"!"),
        len(set(words)),
        sum(raw.count(bytes([s, s])) for s in SYMBOLS),
        raw.count(b" | ") + raw.count(b"\t"),
    )


def measured(docs: DataFrame) -> DataFrame:
    """Add a struct column ``measures`` with the counts of every whole text."""

    @F.arrow_udf(", ".join(f"{m} bigint" for m in MEASURES))
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([measure_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(MEASURES))

    return docs.withColumn("measures", measures("text"))


class RuleModel(NamedTuple):
    """Each rule's rates of bad votes, abstentions and good votes on good texts and on those of each kind of defect."""

    rates: np.ndarray  # class (good, then the kinds of defect) x rule x vote (-1, 0, 1)
    shares: np.ndarray  # of each class among all texts

    def classes(self, votes: np.ndarray) -> np.ndarray:
        """The probability of each class (columns) for each row of votes."""
        logs = np.log(self.rates)[:, np.arange(votes.shape[1]), votes + 1].sum(axis=2).T + np.log(self.shares)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability of good for each row of votes."""
        return self.classes(votes)[:, 0]


#: Bad votes, abstentions and good votes expected of a rule: on a text without and with the defect that it looks for.
EXPECTED = ((0.02, 0.2, 0.78), (0.6, 0.2, 0.2))
EXPECTED_GOOD = 0.85


def estimate(kinds: list[str], votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> RuleModel:
    """Expectation-maximisation over combinations of votes and their numbers of texts.

    It starts from what is expected, which also counts as much as a thousandth
    of the texts, so that no rule is ever certain and the classes can't change places.
    """
    defects = sorted(set(kinds))
    expected = np.array([[EXPECTED[kind == own] for kind in kinds] for own in (None, *defects)])
    shares = np.array([EXPECTED_GOOD, *[(1 - EXPECTED_GOOD) / len(defects)] * len(defects)])
    model = RuleModel(expected, shares)
    weight = 1 + counts.sum() / 1000
    for _ in range(steps if len(votes) else 0):
        parts = model.classes(votes).T * counts
        cast = np.stack([parts @ (votes == v) for v in (-1, 0, 1)], axis=2)
        rates = (cast + weight * expected) / (parts.sum(axis=1)[:, None, None] + weight)
        model = RuleModel(rates, (parts.sum(axis=1) + weight * shares) / (counts.sum() + weight))
    return model


def judged(docs: DataFrame, rules: dict[str, tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``good``, the posterior probability of a good text, to rows with ``measures``.

    ``docs`` is read twice, so it should be a written table.
    """
    spark = docs.sparkSession
    vote = [F.when(F.col("measures.n_words") == 0, 0).when(F.expr(_of(good)), 1).when(F.expr(_of(bad)), -1).otherwise(0) for _, good, bad in rules.values()]
    voted = docs.withColumn("_votes", F.array(*vote))
    counts = Counter({tuple(r[0]): r[1] for r in voted.groupBy("_votes").count().collect()})
    votes = np.array(list(counts), int).reshape(-1, len(rules))
    model = estimate([kind for kind, _, _ in rules.values()], votes, np.array(list(counts.values()), float))
    rows = list(zip([[int(v) for v in key] for key in counts], model.posterior(votes).tolist()))
    table = spark.createDataFrame(rows, "_votes array<int>, good double")
    return voted.join(F.broadcast(table), "_votes").drop("_votes")


def _of(condition: str) -> str:
    """The condition with its counts taken from the column ``measures``."""
    for name in MEASURES:
        condition = condition.replace(name, f"measures.{name}")
    return condition


def filter_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document.

    Very short texts and those that mostly repeat themselves fail outright;
    all others are kept if they are more likely good than bad.
    """
    path = new_run_dir(spark, "text-measures")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    measured(docs).select("doc_id", "measures").write.parquet(path)
    failed = (F.col("measures.n_words") < 50) | (100 * F.col("measures.n_repeat_words") > 50 * F.col("measures.n_words"))
    counts = [F.col(f"measures.{m}").alias(m) for m in MEASURES[:5]]
    found = judged(spark.read.parquet(path)).select("doc_id", *counts, failed.alias("base_failed"), "good")
    return found.select("doc_id", *MEASURES[:5], "base_failed", (~F.col("base_failed") & (F.col("good") >= KEPT_FROM)).alias("kept"), "good")
