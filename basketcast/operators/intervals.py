"""Intervals of classification metrics from resampled rows.

Resampling n rows with replacement changes the four confusion counts as one draw
from a multinomial distribution does, so the metrics at a threshold need no pass
over the rows. The ROC area needs the counts at every score: each row is drawn a
Poisson number of times, by a generator that is seeded with the score itself, so
the draws don't depend on where a row lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators import metrics as met
from basketcast.operators.ordered import score_counts

DRAWS = 2_000
#: Score ranges resampled in parallel; one row of sums for each comes to the driver.
RANGES = 128
QUANTILES = (0.025, 0.975)


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.where(whole > 0, part / np.maximum(whole, 1), 0.0)


def resampled_rates(tn: int, fp: int, fn: int, tp: int, draws: int, seed: int) -> dict[str, np.ndarray]:
    """Accuracy, precision, recall and F1 of each resample."""
    total = tn + fp + fn + tp
    counts = np.random.default_rng(seed).multinomial(total, np.array([tn, fp, fn, tp]) / total, draws).T
    tn_, fp_, fn_, tp_ = counts
    return {
        "accuracy": (tn_ + tp_) / total,
        "precision": _ratio(tp_, tp_ + fp_),
        "recall": _ratio(tp_, tp_ + fn_),
        "f1": _ratio(2 * tp_, 2 * tp_ + fp_ + fn_),
    }


def resampled_auc(scored: DataFrame, draws: int, seed: int, label: str = "label", score: str = "score") -> np.ndarray:
    """The ROC area of each resample that holds both classes."""

    def resampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lowest = None
        pos, neg, area = (np.zeros(draws) for _ in range(3))
        for batch in batches:
            for at, p, n in zip(batch["score"].to_numpy(), batch["pos"], batch["neg"]):
                lowest = at if lowest is None else lowest
                key = np.array([seed, np.float64(at + 0.0).view(np.uint64)], np.uint64)
                rng = np.random.Generator(np.random.Philox(key=key))
                p_, n_ = (rng.poisson(x, draws) if x else 0 for x in (p, n))
                area += p_ * (neg + n_ / 2)
                pos += p_
                neg += n_
        if lowest is not None:
            yield pd.DataFrame({"lowest": [lowest], "pos": [pos], "neg": [neg], "area": [area]})

    ordered = score_counts(scored, label, score).repartitionByRange(RANGES, "score").sortWithinPartitions("score")
    sums = "lowest double, pos array<double>, neg array<double>, area array<double>"
    parts = ordered.mapInPandas(resampled, sums).toPandas().sort_values("lowest")
    pos, neg, area = (np.zeros(draws) for _ in range(3))
    for part in parts.itertuples():
        area += part.area + part.pos * neg
        pos, neg = pos + part.pos, neg + part.neg
    both = (pos > 0) & (neg > 0)
    return area[both] / (pos[both] * neg[both])


def metric_table(scored: DataFrame, seed: int, draws: int = DRAWS) -> DataFrame:
    """(metric, value, low, high): each metric of (label, score) with its 95% interval.

    ``scored`` is read three times, so it should be a written table. Without both
    classes the ROC area and its interval are null; an empty table is an error.
    """
    row = met.rates(met.confusion_matrix(scored)).first()
    if not sum(row[c] for c in ("tn", "fp", "fn", "tp")):
        raise ValueError("no rows to measure")
    values = {m: row[m] for m in ("accuracy", "precision", "recall", "f1")} | {"roc_auc": met.roc_auc(scored).first()["roc_auc"]}
    found = resampled_rates(row["tn"], row["fp"], row["fn"], row["tp"], draws, seed)
    found["roc_auc"] = resampled_auc(scored, draws, seed) if values["roc_auc"] is not None else np.zeros(0)
    rows = [(m, v, *(map(float, np.quantile(found[m], QUANTILES)) if len(found[m]) else (None, None))) for m, v in values.items()]
    return scored.sparkSession.createDataFrame(rows, "metric STRING, value DOUBLE, low DOUBLE, high DOUBLE")
