"""Pairs of features that tell more about a label together than each does alone.

Every feature is cut into four bands by rank. The rows are reduced to counts of
their bands and labels in one aggregation; all pairs are judged from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.operators.ordered import score_counts, with_counts_below

BANDS = 4
#: Chance of selecting any pair where no two features interact.
FALSE_ALARM = 0.05
LEAST = 1e-9
#: Rows at the overall rate that are added to each cell of a cross.
PRIOR_ROWS = 20


class Pair(NamedTuple):
    """Two features with their information in bits and their rows, [band, band, label]."""

    a: str
    b: str
    information: float
    interaction: float
    selected: bool
    counts: np.ndarray


def band_starts(rows: DataFrame, features: Sequence[str], label: str = "label") -> dict[str, list[tuple[int, float]]]:
    """For each feature its bands and the lowest value of each.

    A value's band is floor(4 * lower / n), where ``lower`` of n rows have a smaller value.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("score")) for f in features]))
    counts = score_counts(rows.select(F.col(label).alias("label"), values.alias("v")).select("label", "v.*"), by=["feature"])
    below = with_counts_below(counts, by=["feature"])
    lower, total = F.col("pos_below") + F.col("neg_below"), F.col("P") + F.col("N")
    band = F.floor(BANDS * lower / total).cast("int").alias("band")
    starts: dict[str, list[tuple[int, float]]] = {f: [] for f in features}
    for feature, at, least in below.groupBy("feature", band).agg(F.min("score")).collect():
        starts[feature].append((at, least))
    return {f: sorted(s) for f, s in starts.items()}


def band_of(feature: str, starts: list[tuple[int, float]]) -> Column:
    """The band of a feature's value; values below all others are in the first."""
    band = F.lit(0)
    for at, least in starts:
        band = F.when(F.col(feature) >= least, F.lit(at)).otherwise(band)
    return band


def mutual_information(counts: np.ndarray) -> float:
    """Bits that the cells, all but the last axis, tell about the label."""
    joint = counts.reshape(-1, counts.shape[-1]) / counts.sum()
    apart = joint.sum(axis=1, keepdims=True) * joint.sum(axis=0)
    full = joint > 0
    return float((joint[full] * np.log2(joint[full] / apart[full])).sum())


def _bound(freedom: int, chance: float) -> float:
    """What a chi-square value exceeds with the given chance (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(1 - chance) * spread**0.5) ** 3


def judge_pairs(rows: DataFrame, features: Sequence[str], starts: dict[str, list[tuple[int, float]]], label: str = "label") -> list[Pair]:
    """Every pair in the order of ``features``.

    A pair is selected if its interaction, taken as a likelihood ratio, is larger
    than chance explains, given how many pairs are looked at.
    """
    bands = F.array(*[band_of(f, starts[f]) for f in features])
    cells = rows.groupBy(bands.alias("bands"), F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    places = list(combinations(range(len(features)), 2))
    pair = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in places])).alias("pair")
    split = cells.select("bands", "label", "n", pair).select("pair.*", F.get("bands", "pair.i").alias("a"), F.get("bands", "pair.j").alias("b"), "label", "n")
    counts = {p: np.zeros((BANDS, BANDS, 2)) for p in places}
    for i, j, a, b, y, n in split.groupBy("i", "j", "a", "b", "label").agg(F.sum("n")).collect():  # at most 32 rows a pair
        counts[i, j][a, b, y] = n
    out = []
    for (i, j), own in counts.items():
        both = mutual_information(own)
        more = both - mutual_information(own.sum(axis=1)) - mutual_information(own.sum(axis=0))
        freedom = (len(starts[features[i]]) - 1) * (len(starts[features[j]]) - 1)
        ratio = 2 * np.log(2) * own.sum() * more
        chosen = more > LEAST and freedom > 0 and ratio > _bound(freedom, FALSE_ALARM / len(places))
        out.append(Pair(features[i], features[j], both, more, bool(chosen), own))
    return out


def cross(pair: Pair, starts: dict[str, list[tuple[int, float]]]) -> Column:
    """The share of positives in the row's cell of a pair, among the rows that the pair was judged on."""
    overall = pair.counts[..., 1].sum() / pair.counts.sum()
    rates = (pair.counts[..., 1] + PRIOR_ROWS * overall) / (pair.counts.sum(axis=-1) + PRIOR_ROWS)
    cell = band_of(pair.a, starts[pair.a]) * BANDS + band_of(pair.b, starts[pair.b])
    return F.get(F.array(*[F.lit(float(r)) for r in rates.ravel()]), cell)
