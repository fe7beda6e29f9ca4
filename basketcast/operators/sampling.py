"""Exact, seeded, stratified train/test split.

With ``n`` rows the test side holds ``ceil(test_fraction * n)`` rows, shared
between labels in proportion to their counts by largest remainder (ties go to
the lower label).  Inside each label rows are ordered by
``md5(seed || ':' || key)`` and then by key, and the first rows up to the
label's quota form the test side.  Membership therefore depends only on the
seed and the key, never on partitioning.

Ranking all rows of a label with one window would put the whole label into a
single task.  Instead rows are placed in hash-prefix buckets (uniform by
construction), bucket sizes give each bucket's rank offset, and the window
runs within each bucket in parallel.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Hex digits of the hash used as bucket: 16 ** 4 = 65,536 buckets per label.
BUCKET_HEX_DIGITS = 4


class SplitError(ValueError):
    """The data cannot be split as asked (for example a label with under two rows)."""


def split_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per label: ``ceil(f * n)`` in total, shared by largest remainder."""
    n = sum(counts.values())
    frac = Fraction(str(test_fraction))
    test_n = math.ceil(frac * n)
    shares = {label: Fraction(test_n * c, n) for label, c in counts.items()}
    quotas = {label: math.floor(s) for label, s in shares.items()}
    left = test_n - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda label: (-(shares[label] - quotas[label]), label))
    for label in by_remainder[:left]:
        quotas[label] += 1
    return quotas


def split_hash(key: Column, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def _label_counts(df: DataFrame, label: str, least: int) -> dict[int, int]:
    """Rows per label, one small aggregate collected to the driver; each label must have ``least``."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if len(counts) < 2 or min(counts.values()) < least:
        raise SplitError(f"every label needs at least {least} rows to split, got {counts}")
    return counts


def ranked(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """``df`` with ``_rank``, each row's place from 1 in its label's hash order."""
    h = split_hash(F.col(key), seed)
    hashed = df.withColumn("_h", h).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")
    )
    sizes = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    # At most len(counts) * 16 ** BUCKET_HEX_DIGITS rows, whatever the data size.
    ranked = hashed.join(F.broadcast(offsets), [label, "_bucket"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within)
    )
    return ranked.drop("_h", "_bucket", "_offset")


def stratified_split(
    df: DataFrame, key: str, label: str, test_fraction: float, seed: int
) -> DataFrame:
    """``df`` with a ``split`` column, ``'train'`` or ``'test'``.

    Raises ``SplitError`` when a label has fewer than two rows.
    """
    quotas = split_quotas(_label_counts(df, label, 2), test_fraction)
    quota = F.lit(0)
    for value, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(value), F.lit(q)).otherwise(quota)
    return ranked(df, key, label, seed).withColumn(
        "split", F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank")


def stratified_folds(df: DataFrame, key: str, label: str, folds: int, seed: int) -> DataFrame:
    """``df`` with a ``fold`` from 0 on; each fold holds its share of every label, give or take one row.

    Raises ``SplitError`` when a label has fewer rows than there are folds.
    """
    _label_counts(df, label, folds)
    return ranked(df, key, label, seed).withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank")
