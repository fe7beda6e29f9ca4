"""Class-weighted boosted trees on Spark MLlib, with AUC-based early stopping.

Training is MLlib's distributed ``GBTClassifier``.  MLlib cannot score with
only the first ``k`` trees, which early stopping and truncated scoring need,
so the fitted trees are read back from the saved model (a few thousand nodes
at most) and evaluated by a small vectorised NumPy walker inside
``mapInArrow``: Arrow batches, one pass, every round's margin at once.  The
probability of a margin ``m`` is ``1 / (1 + exp(-2 m))``, MLlib's logistic
link, so over all trees it equals MLlib's own probability.

Split-count importances come from the same saved node table with a grouped
count, without leaving Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.config import JobConfig

PERSON = "customer_unique_id"
#: Trees are fitted in one partition up to this many rows.
ROWS_PER_PARTITION = 50_000


class TrainingError(ValueError):
    """The training data cannot produce a model (for example one class only)."""


def feature_column(i: int) -> str:
    """Positional name of the ``i``-th model feature inside model frames.

    State levels differ only by case or padding (``SP``, ``sp``, `` SP``), and
    Spark resolves column names case-insensitively, so features are carried
    under positional names and their real names are kept in a list.
    """
    return f"x{i}"


def model_frame(table: DataFrame, feature_exprs: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus one double column per feature, positionally named."""
    return table.select(*keep, *[e.cast("double").alias(feature_column(i)) for i, e in enumerate(feature_exprs)])


def spread_features(table: DataFrame, n_features: int) -> DataFrame:
    """``table`` with its array ``features`` as positional columns in the same place."""
    at = table.columns.index("features")
    columns = [F.col("features")[i].alias(feature_column(i)) for i in range(n_features)]
    return table.select(*table.columns[:at], *columns, *table.columns[at + 1 :])


def gathered_features(table: DataFrame, n_features: int) -> DataFrame:
    """``table`` with its positional columns as one array ``features`` in the same place, which may be there already."""
    if "features" in table.columns:
        return table
    columns = [feature_column(i) for i in range(n_features)]
    at = table.columns.index(columns[0])
    after = [c for c in table.columns[at:] if c not in columns]
    return table.select(*table.columns[:at], F.array(*columns).alias("features"), *after)


def with_vector(frame: DataFrame, n_features: int) -> DataFrame:
    """``frame`` with its features, an array or positional columns, as MLlib's vector ``features``."""
    return gathered_features(frame, n_features).withColumn("features", array_to_vector("features"))


def class_weight(train: DataFrame, label: str = "label") -> DataFrame:
    """One row: training negatives, positives and ``positive_weight = negatives / positives``."""
    agg = train.agg(
        F.count_if(F.col(label) == 0).cast("bigint").alias("train_negatives"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("train_positives"),
    )
    return agg.select(
        "train_negatives",
        "train_positives",
        F.try_divide(F.col("train_negatives").cast("double"), F.col("train_positives")).alias("positive_weight"),
    )


def class_weights(positive_weight: float, label: str = "label") -> Column:
    """``positive_weight`` for positives and 1 for others."""
    return F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))


def weighted_rows(rows: DataFrame, n_features: int, positive_weight: float, label: str = "label") -> DataFrame:
    """Rows with the MLlib ``features`` vector and ``_weight``, ``positive_weight`` for positives and 1 for others."""
    return with_vector(rows, n_features).withColumn("_weight", class_weights(positive_weight, label))


def partitions_of(rows: int) -> int:
    """How many partitions trees are fitted on, from the number of rows alone.

    Every level of every tree is a shuffle from each partition to each, so their
    number follows the root of the rows: its square grows as the rows do.
    """
    return math.ceil(2 * math.sqrt(rows // ROWS_PER_PARTITION + 1)) - 1


def dealt_rows(train: DataFrame, n_features: int, partitions: int) -> DataFrame:
    """Rows dealt and sorted by all they hold; positional columns become one array ``features``, which may be there already.

    Rows get the same partition and order as by the single columns.
    """
    rows = gathered_features(train, n_features)
    return rows.repartition(partitions, *rows.columns).sortWithinPartitions(*rows.columns)


def fit_boosted_trees(
    train: DataFrame, n_features: int, config: JobConfig, positive_weight: float, label: str = "label"
) -> GBTClassificationModel:
    """Fit seeded binary boosted trees, positives weighted by ``positive_weight``."""
    # MLlib samples split candidates by partition and row order, so both follow
    # from the whole rows: the same data gives the same trees on any cluster. The
    # rows' ids among them spread out persons with equal features, who may be many.
    dealt = dealt_rows(train, n_features, partitions_of(train.count()))
    gbt = GBTClassifier(
        labelCol=label,
        featuresCol="features",
        weightCol="_weight",
        lossType="logistic",
        maxIter=config.max_rounds,
        stepSize=config.learning_rate,
        maxDepth=config.max_depth,
        minInstancesPerNode=config.min_rows_per_leaf,
        maxBins=config.max_bins,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=config.seed,
    )
    data = dealt.select(label, array_to_vector("features").alias("features"), class_weights(positive_weight, label).alias("_weight"))
    return gbt.fit(data)


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Flat node table of a saved boosted-tree model.

    ``tree`` counts from 0; a node is internal when ``left >= 0``.  ``gain``
    is the split's impurity decrease per unit of weight and ``weight`` the
    weighted row count reaching the node.
    """
    data = spark.read.parquet(f"{model_path}/data")
    return data.select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("value"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        F.col("nodeData.gain").alias("gain"),
        F.try_element_at("nodeData.impurityStats", F.lit(1)).alias("weight"),
    )


# One tree as dense per-node arrays indexed by node id:
# (feature, threshold, left, right, value, root).  Plain tuples of NumPy
# arrays, so the scoring closure pickles without importing this package.
TreeArrays = tuple


def load_trees(nodes: DataFrame, rounds: int) -> list[TreeArrays]:
    """The first ``rounds`` trees as arrays (bounded: rounds x 2^(depth+1) nodes)."""
    pdf = nodes.where(F.col("tree") < rounds).toPandas()
    trees = []
    for t in range(rounds):
        part = pdf[pdf["tree"] == t]
        size = int(part["node"].max()) + 1
        feature = np.full(size, -1, dtype=np.int64)
        threshold = np.zeros(size)
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        value = np.zeros(size)
        ids = part["node"].to_numpy(dtype=np.int64)
        feature[ids] = part["feature"].to_numpy(dtype=np.int64)
        threshold[ids] = part["threshold"].fillna(0.0).to_numpy(dtype=float)
        left[ids] = part["left"].to_numpy(dtype=np.int64)
        right[ids] = part["right"].to_numpy(dtype=np.int64)
        value[ids] = part["value"].to_numpy(dtype=float)
        children = set(left[left >= 0].tolist()) | set(right[right >= 0].tolist())
        root = min(set(ids.tolist()) - children)
        trees.append((feature, threshold, left, right, value, int(root)))
    return trees


def _walker():
    """A self-contained tree walker (a nested function pickles by value)."""

    def predict(tree, x):
        # Leaf value of every row; a row goes left when x[feature] <= threshold,
        # the rule of MLlib's continuous splits.
        feature, threshold, left, right, value, root = tree
        n = x.shape[0]
        idx = np.full(n, root, dtype=np.int64)
        rows = np.arange(n)
        for _ in range(feature.shape[0]):
            f = feature[idx]
            internal = f >= 0
            if not internal.any():
                break
            goes_left = x[rows, np.where(internal, f, 0)] <= threshold[idx]
            idx = np.where(internal, np.where(goes_left, left[idx], right[idx]), idx)
        return value[idx]

    return predict


def staged_margins(
    frame: DataFrame, n_features: int, trees: list[TreeArrays], weights: Sequence[float], keep: Sequence[str]
) -> DataFrame:
    """``keep`` columns plus ``margins``: the boosting margin after each round 1..len(trees)."""
    keep = list(keep)
    w = np.asarray(list(weights)[: len(trees)], dtype=float)
    schema = T.StructType(
        [f for f in frame.select(*keep).schema.fields] + [T.StructField("margins", T.ArrayType(T.DoubleType()))]
    )
    predict = _walker()

    def score(batches):
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
            contrib = np.column_stack([predict(t, x) for t in trees]) * w
            cum = np.cumsum(contrib, axis=1)
            starts = np.arange(len(x) + 1, dtype=np.int32) * len(trees)
            margins = pa.ListArray.from_arrays(pa.array(starts), pa.array(cum.ravel()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), margins], [*keep, "margins"])

    return gathered_features(frame, n_features).select(*keep, "features").mapInArrow(score, schema)


def margin_at(
    frame: DataFrame, n_features: int, trees: list[TreeArrays], weights: Sequence[float], keep: Sequence[str]
) -> DataFrame:
    """``keep`` columns plus ``margin``: the sum over all given trees (already truncated)."""
    keep = list(keep)
    w = np.asarray(list(weights)[: len(trees)], dtype=float)
    schema = T.StructType([f for f in frame.select(*keep).schema.fields] + [T.StructField("margin", T.DoubleType())])
    predict = _walker()

    def score(batches):
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
            total = np.zeros(len(x))
            # Same order of additions as the cumulative sum in staged_margins,
            # so a truncated score equals that round's staged score exactly.
            for t, wt in zip(trees, w):
                total = total + predict(t, x) * wt
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(total)], [*keep, "margin"])

    return gathered_features(frame, n_features).select(*keep, "features").mapInArrow(score, schema)


def probability(margin: Column) -> Column:
    """Positive-class probability of a boosting margin (logistic loss)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


def choose_round(aucs: Sequence[tuple[int, float | None]], patience: int) -> tuple[int, int]:
    """``(best_round, last_evaluated_round)`` under patience-based early stopping.

    Rounds are visited in order; only a strict gain moves the best round, and
    evaluation stops once ``patience`` rounds in a row bring no gain.
    """
    best_round, best_auc, last = None, None, 0
    for rnd, auc in sorted(aucs):
        last = rnd
        value = -np.inf if auc is None else auc
        if best_round is None or value > best_auc:
            best_round, best_auc = rnd, value
        elif rnd - best_round >= patience:
            break
    if best_round is None:
        raise TrainingError("no boosting round to choose from")
    return best_round, last


def split_counts(nodes: DataFrame, feature_names: DataFrame, rounds: int) -> DataFrame:
    """Internal nodes splitting on each feature in the first ``rounds`` trees, 0 if unused.

    ``feature_names`` is ``(position, feature)``.
    """
    used = (
        nodes.where((F.col("tree") < rounds) & (F.col("left") >= 0))
        .groupBy(F.col("feature").alias("position"))
        .agg(F.count(F.lit(1)).alias("_splits"))
    )
    return feature_names.join(used, "position", "left").select(
        "position", "feature", F.coalesce("_splits", F.lit(0)).cast("bigint").alias("importance")
    )


def split_gains(nodes: DataFrame, feature_names: DataFrame, rounds: int) -> DataFrame:
    """Total gain of the splits on each feature in the first ``rounds`` trees, 0 if unused.

    A split adds its gain times the weight reaching it (the impurity it
    removes); ``gain_share`` divides by the total over all features.  Over
    all trees the shares equal MLlib's ``featureImportances``.
    """
    used = (
        nodes.where((F.col("tree") < rounds) & (F.col("left") >= 0))
        .groupBy(F.col("feature").alias("position"))
        .agg(F.sum(F.col("gain") * F.col("weight")).alias("_gain"))
    )
    total = used.agg(F.sum("_gain")).scalar()
    return feature_names.join(used, "position", "left").select(
        "position",
        "feature",
        F.coalesce("_gain", F.lit(0.0)).alias("gain"),
        F.coalesce(F.try_divide(F.col("_gain"), total), F.lit(0.0)).alias("gain_share"),
    )
