"""Jobs that encode, split, train, score and evaluate the propensity model.

Every job takes a ``JobConfig`` and the format of the source files.  A model is
trained on first use and then shared by the jobs of a session, as long as the
source files stay as they are: the fitted model, its feature names, the split,
the per-round validation AUC and a summary row are saved together in a fresh
folder below the shared root, and the scoring and evaluation jobs read them
from there.  The end-to-end jobs always train.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketcast.config import DEFAULT_CONFIG, JobConfig
from basketcast.operators import encoding as enc
from basketcast.operators import metrics as met
from basketcast.operators import model as mdl
from basketcast.operators.features import HISTORY_FEATURES
from basketcast.operators.sampling import stratified_split as split_rows
from basketcast.plans.common import open_run, output_dir, write_shared, write_table
from basketcast.plans.propensity import PropensityRun
from basketcast.session import ensure_checkpoint_dir
from basketcast.sources.tables import TABLE_NAMES

PERSON = "customer_unique_id"
#: Boosting rounds whose ROC AUC is computed together.
ROUNDS_TOGETHER = 10
#: Boosting rounds that are fitted at first; all of them only if patience hasn't run out by then.
FIRST_ROUNDS = 40
LABEL_TABLES = ["customers", "purchase_orders", "order_items", "products", "category_translation"]


# -- encoding and split ------------------------------------------------------
def one_hot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per (person, state level)."""
    run = open_run(spark, data_dir, tables=LABEL_TABLES)
    return enc.one_hot_long(run.person_states)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's features in order: sixteen history features, then one per state level."""
    run = open_run(spark, data_dir, tables=LABEL_TABLES)
    return enc.model_matrix_table(HISTORY_FEATURES, run.person_states)


def _labelled_split(run: PropensityRun) -> DataFrame:
    cfg, spark = run.config, run.sources.customers.sparkSession
    # The split reads the labels several times, so they are written once.
    labels = write_table(run.labels.select(PERSON, "label"), f"{output_dir(spark, 'split')}/labels")
    return split_rows(labels, PERSON, "label", cfg.test_fraction, cfg.seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with label and seeded 80/20 ``split``."""
    return _labelled_split(open_run(spark, data_dir, tables=LABEL_TABLES))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, positive rate and feature count on each side of the split."""
    run = open_run(spark, data_dir, tables=LABEL_TABLES)
    split = _labelled_split(run)
    n_levels = (
        run.person_states.where(F.col("customer_state").isNotNull())
        .select(F.count_distinct("customer_state"))
        .scalar()
    )
    return split.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("label").cast("bigint").alias("positives"),
        (F.sum("label") / F.count(F.lit(1))).cast("double").alias("positive_rate"),
        (F.lit(len(HISTORY_FEATURES)) + n_levels).cast("int").alias("features"),
    )


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training negatives, positives and the positive-class weight."""
    split = _labelled_split(open_run(spark, data_dir, tables=LABEL_TABLES))
    return mdl.class_weight(split.where(F.col("split") == "train"))


# -- training ----------------------------------------------------------------
@dataclass(frozen=True)
class TrainedModel:
    """A fitted model and everything saved with it."""

    model_dir: str
    model_path: str
    feature_names: tuple[str, ...]
    levels: tuple[str, ...]
    tree_weights: tuple[float, ...]
    rounds_fitted: int
    best_iteration: int
    last_evaluated: int
    best_auc: float | None
    train_rows: int
    train_positives: int
    positive_weight: float

    def frame(self, spark: SparkSession) -> DataFrame:
        """The saved model frame: person, label, the array of features and split."""
        return spark.read.parquet(f"{self.model_dir}/model_frame")


_TRAINED: dict[tuple, TrainedModel] = {}
_LOCK = threading.Lock()


def model_features(history: Sequence[str], levels: list[str]) -> Column:
    """History features and state indicators as one array, in model order."""
    return F.concat(F.array(*[F.col(n).cast("double") for n in history]), enc.indicator_array(levels))


def encoded_split(run: PropensityRun, spark: SparkSession, out: str, with_history: bool = False) -> tuple[DataFrame, list[str], list[str]]:
    """Write every person's positional features and side of the split; also their names and the state levels."""
    cfg = run.config
    levels = enc.state_levels(run.person_states)
    names = enc.feature_names(run.feature_names, levels)
    features = run.feature_table.where(F.col("frequency") > 0) if with_history else run.feature_table
    # Rows are split while they are narrow. Features are kept as one array: with a column
    # for each, Spark's generated code gets too long for the JVM to compile.
    narrow = write_table(features.select(PERSON, "label", "customer_state", *run.feature_names), f"{out}/features")
    sides = split_rows(narrow, PERSON, "label", cfg.test_fraction, cfg.seed)
    whole = model_features(run.feature_names, levels).alias("features")
    split = write_table(sides.select(PERSON, "label", whole, "split"), f"{out}/model_frame")
    spark.createDataFrame(list(enumerate(names)), "position INT, feature STRING").write.parquet(f"{out}/feature_names")
    return mdl.spread_features(split, len(names)), names, levels


def stop_early(margins: DataFrame, rounds: int, patience: int, block: int = ROUNDS_TOGETHER) -> tuple[list[tuple[int, float | None]], int, int]:
    """(round, ROC AUC) of the rounds looked at, the best round and the last one before patience ran out.

    ``margins`` holds each row's margin after every round, a written table. Rounds
    are evaluated a block at a time, and no further block than patience takes.
    """
    table: list[tuple[int, float | None]] = []
    best = last = 0
    for start in range(0, rounds, block):
        own = F.posexplode(F.slice("margins", start + 1, block)).alias("_at", "_margin")
        scores = margins.select("label", own).select(
            "label", (F.col("_at") + start + 1).cast("int").alias("round"), mdl.probability(F.col("_margin")).alias("score")
        )
        table += sorted((r["round"], r["roc_auc"]) for r in met.roc_auc(scores, by=["round"]).collect())
        best, last = mdl.choose_round(table, patience)
        if last - best >= patience:
            break
    return table, best, last


def fit_and_stop(
    train_rows: DataFrame, test: DataFrame, n_features: int, cfg: JobConfig, positive_weight: float, out: str
) -> tuple[str, tuple[float, ...], list[tuple[int, float | None]], int, int]:
    """Fit and save trees until patience runs out: the model's path, its tree weights and what ``stop_early`` returns.

    MLlib can't add trees to a fitted model. A tree doesn't depend on how many
    follow, so the choice among the first rounds is the same as among all.
    """
    spark = train_rows.sparkSession
    for rounds in sorted({min(FIRST_ROUNDS, cfg.max_rounds), cfg.max_rounds}):
        model = mdl.fit_boosted_trees(train_rows, n_features, replace(cfg, max_rounds=rounds), positive_weight)
        path = f"{out}/gbt-{rounds}"
        model.write().save(path)
        weights = tuple(float(w) for w in model.treeWeights)
        trees = mdl.load_trees(mdl.tree_nodes(spark, path), len(weights))
        margins = mdl.staged_margins(test, n_features, trees, weights, keep=[PERSON, "label"])
        table, best, last = stop_early(write_table(margins, f"{out}/test_margins-{rounds}"), len(weights), cfg.patience)
        if last - best >= cfg.patience:
            break
    return path, weights, table, best, last


def train(run: PropensityRun, spark: SparkSession, with_history: bool = False) -> TrainedModel:
    """Encode, split, fit, save and choose the round count by validation AUC.

    ``with_history`` leaves out persons without an order up to the cutoff: they
    are known only from what they did later, so a model for the future must not
    learn from them.

    Saved below a fresh folder: ``model_frame`` (features and split of every
    person), ``gbt-`` and its rounds (the MLlib model), ``feature_names``, ``auc_by_round``
    and ``summary``.
    """
    cfg = run.config
    ensure_checkpoint_dir(spark)
    out = output_dir(spark, "model")
    _, names, levels = encoded_split(run, spark, out, with_history)
    split = spark.read.parquet(f"{out}/model_frame")
    train_rows = split.where(F.col("split") == "train")
    weight_row = mdl.class_weight(train_rows).first()
    if not weight_row["train_positives"] or not weight_row["train_negatives"]:
        raise mdl.TrainingError("training data holds only one class")
    test = split.where(F.col("split") == "test")
    path, weights, table, best, last = fit_and_stop(train_rows, test, len(names), cfg, weight_row["positive_weight"], out)
    rounds = len(weights)
    spark.createDataFrame(table, "round INT, roc_auc DOUBLE").write.parquet(f"{out}/auc_by_round")
    best_auc = dict(table)[best]
    trained = TrainedModel(
        model_dir=out,
        model_path=path,
        feature_names=tuple(names),
        levels=tuple(levels),
        tree_weights=weights,
        rounds_fitted=rounds,
        best_iteration=best,
        last_evaluated=last,
        best_auc=best_auc,
        train_rows=int(weight_row["train_negatives"] + weight_row["train_positives"]),
        train_positives=int(weight_row["train_positives"]),
        positive_weight=float(weight_row["positive_weight"]),
    )
    spark.createDataFrame(
        [(rounds, best, best_auc, trained.train_rows, trained.train_positives, trained.positive_weight)],
        "rounds_fitted INT, best_iteration INT, best_auc DOUBLE, train_rows BIGINT, "
        "train_positives BIGINT, positive_weight DOUBLE",
    ).write.parquet(f"{out}/summary")
    return trained


def _source_state(spark: SparkSession, data_dir: str, fmt: str) -> tuple:
    """The number of source files and a hash of their names, sizes and times; no content is read."""
    paths = [f"{data_dir.rstrip('/')}/{name}.{fmt}" for name in TABLE_NAMES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(files.agg(F.count(F.lit(1)), state).first())


def trained_model(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet", with_history: bool = False
) -> TrainedModel:
    """The model of this session for these source files and settings, trained on first use."""
    state = _source_state(spark, data_dir, fmt)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), config, fmt, with_history, state)
    with _LOCK:
        if key not in _TRAINED:
            _TRAINED[key] = train(write_shared(open_run(spark, data_dir, config, fmt=fmt)), spark, with_history)
        return _TRAINED[key]


def _scores(spark: SparkSession, tm: TrainedModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    nodes = mdl.tree_nodes(spark, tm.model_path)
    trees = mdl.load_trees(nodes, tm.best_iteration)
    scored = mdl.margin_at(rows, len(tm.feature_names), trees, tm.tree_weights, keep)
    return scored.select(*keep, mdl.probability(F.col("margin")).alias("score"))


def held_out_scores(spark: SparkSession, tm: TrainedModel, path: str) -> DataFrame:
    """(person, label, score) of the test side, written to ``path``."""
    test = tm.frame(spark).where(F.col("split") == "test")
    return write_table(_scores(spark, tm, test, [PERSON, "label"]), path)


def _feature_table(spark: SparkSession, tm: TrainedModel) -> DataFrame:
    return spark.read.parquet(f"{tm.model_dir}/feature_names")


# -- model jobs ----------------------------------------------------------------
def train_classifier(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """One row per fitted tree: round, internal nodes and leaves."""
    tm = trained_model(spark, data_dir, config, fmt)
    nodes = mdl.tree_nodes(spark, tm.model_path)
    return nodes.groupBy("tree").agg(F.count_if(F.col("left") >= 0).alias("_internal")).select(
        (F.col("tree") + 1).cast("int").alias("tree"),
        F.col("_internal").cast("int").alias("internal_nodes"),
        (F.col("_internal") + 1).cast("int").alias("leaves"),
    )


def train_propensity_model(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Rounds fitted, chosen round, its AUC and the training-side counts and weight."""
    tm = trained_model(spark, data_dir, config, fmt)
    return spark.read.parquet(f"{tm.model_dir}/summary")


def early_stopping(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Validation AUC per evaluated round, marking the round early stopping chose."""
    tm = trained_model(spark, data_dir, config, fmt)
    aucs = spark.read.parquet(f"{tm.model_dir}/auc_by_round")
    return aucs.where(F.col("round") <= tm.last_evaluated).select(
        F.col("round").cast("int").alias("round"),
        F.col("roc_auc").alias("auc"),
        (F.col("round") == tm.best_iteration).cast("int").alias("is_best"),
    )


def predict_proba(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Positive-class probability of every held-out person, truncated at the chosen round.

    Writes the scored rows and returns them as written.
    """
    tm = trained_model(spark, data_dir, config, fmt)
    test = tm.frame(spark).where(F.col("split") == "test")
    scored = _scores(spark, tm, test, [PERSON, "label"])
    return write_table(scored, f"{output_dir(spark, 'test-scores')}/scores")


def score_all_persons(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Score and hard prediction for every person, train and test alike.

    Writes the scores as a table and returns it as written.
    """
    tm = trained_model(spark, data_dir, config, fmt)
    scored = _scores(spark, tm, tm.frame(spark), [PERSON, "split"])
    out = met.predict_class(scored).select(PERSON, "split", "score", "predicted")
    return write_table(out, f"{output_dir(spark, 'all-scores')}/scores")


def score_next_window(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Score every person with an order for the window after the data, from all history up to the latest one.

    The model learnt from persons with history at the cutoff and what they
    bought in the window that followed; here the same features are built as of
    the latest order and scored with the kept trees.  Persons who never ordered
    have nothing to be judged by and aren't scored.  State levels are the
    model's own, so a state it never saw gets all indicators 0, like a missing one.
    Writes the scores as a table and returns it as written.
    """
    tm = trained_model(spark, data_dir, config, fmt, with_history=True)
    run = write_shared(open_run(spark, data_dir, config, fmt=fmt).next_window())
    if len(run.feature_names) + len(tm.levels) != len(tm.feature_names):
        raise mdl.TrainingError("the model was trained on a different set of feature tables")
    features = model_features(run.feature_names, list(tm.levels)).alias("features")
    frame = run.feature_table.where(F.col("frequency") > 0).select(PERSON, features)
    out = met.predict_class(_scores(spark, tm, frame, [PERSON])).select(PERSON, "score", "predicted")
    return write_table(out, f"{output_dir(spark, 'next-window')}/scores")


def campaign_targets(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """The persons most likely to buy in the coming window, best first (1000 by default)."""
    scores = score_next_window(spark, data_dir, config, fmt)
    return met.top_scored(scores, config.campaign_size, PERSON)


def feature_importance(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Split count of every model feature in the kept trees, in model order."""
    tm = trained_model(spark, data_dir, config, fmt)
    nodes = mdl.tree_nodes(spark, tm.model_path)
    return mdl.split_counts(nodes, _feature_table(spark, tm), tm.best_iteration).orderBy("position").select("feature", "importance")


def gain_importance(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Total split gain of every model feature in the kept trees and its share, in model order."""
    tm = trained_model(spark, data_dir, config, fmt)
    nodes = mdl.tree_nodes(spark, tm.model_path)
    return mdl.split_gains(nodes, _feature_table(spark, tm), tm.best_iteration).orderBy("position").select("feature", "gain", "gain_share")


def _top(importance: DataFrame, k: int) -> DataFrame:
    top = importance.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "importance")


def top_features(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """The most important features by split count (20 by default)."""
    return _top(feature_importance(spark, data_dir, config, fmt), config.top_k)


def score_calibration(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Held-out persons in equal-width score bins: mean score against observed positive rate.

    The model is trained with class weights, so its probabilities are not
    meant to equal purchase rates; this report shows by how much they differ.
    """
    tm = trained_model(spark, data_dir, config, fmt)
    test = tm.frame(spark).where(F.col("split") == "test")
    return met.calibration_bins(_scores(spark, tm, test, [PERSON, "label"]), config.calibration_bins)


def cumulative_gains(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Held-out persons in score deciles: buyers captured and lift when targeting from the top."""
    tm = trained_model(spark, data_dir, config, fmt)
    test = tm.frame(spark).where(F.col("split") == "test")
    return met.gains_table(_scores(spark, tm, test, [PERSON, "label"]), config.gain_groups)


def evaluation(scored_test: DataFrame) -> DataFrame:
    """One row of confusion counts, rates and ROC AUC of (label, score)."""
    matrix = met.rates(met.confusion_matrix(scored_test))
    auc = met.roc_auc(scored_test).select("roc_auc").scalar()
    return matrix.select("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", auc.alias("roc_auc"))


def evaluate_propensity_model(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and ROC AUC on held-out persons.

    Also writes the scored test rows, the precision-recall curve, the
    threshold sweep and the top features next to each other.
    """
    tm = trained_model(spark, data_dir, config, fmt)
    out = output_dir(spark, "evaluation")
    test = tm.frame(spark).where(F.col("split") == "test")
    scored = write_table(_scores(spark, tm, test, [PERSON, "label"]), f"{out}/test_scores")
    met.pr_curve(scored).write.parquet(f"{out}/pr_curve")
    met.threshold_sweep(scored, config.thresholds, config.default_threshold).write.parquet(f"{out}/threshold_sweep")
    nodes = mdl.tree_nodes(spark, tm.model_path)
    importance = mdl.split_counts(nodes, _feature_table(spark, tm), tm.best_iteration).select("feature", "importance")
    _top(importance, config.top_k).write.parquet(f"{out}/top_features")
    return write_table(evaluation(scored), f"{out}/metrics")


def propensity_end_to_end(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """The whole job for one category and horizon, training included, every output written to one folder.

    Returns one summary row: persons, positives, rounds, chosen round and the
    held-out metrics.
    """
    tm = train(write_shared(open_run(spark, data_dir, config, fmt=fmt)), spark)
    out = output_dir(spark, "end-to-end")
    frame = tm.frame(spark)
    all_scores = met.predict_class(_scores(spark, tm, frame, [PERSON, "label", "split"]))
    all_scores = write_table(all_scores, f"{out}/scores")
    test = all_scores.where(F.col("split") == "test")
    met.pr_curve(test).write.parquet(f"{out}/pr_curve")
    met.threshold_sweep(test, config.thresholds, config.default_threshold).write.parquet(f"{out}/threshold_sweep")
    nodes = mdl.tree_nodes(spark, tm.model_path)
    importance = mdl.split_counts(nodes, _feature_table(spark, tm), tm.best_iteration).select("feature", "importance")
    importance.write.parquet(f"{out}/feature_importance")
    metrics = evaluation(test)
    counts = all_scores.agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"), F.sum("label").cast("bigint").alias("positives")
    )
    summary = counts.select(
        "persons",
        "positives",
        F.lit(tm.rounds_fitted).cast("int").alias("rounds_fitted"),
        F.lit(tm.best_iteration).cast("int").alias("best_iteration"),
        *[metrics.select(c).scalar().alias(c) for c in metrics.columns],
    )
    return write_table(summary, f"{out}/summary")


def score_sources(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG, fmt: str = "parquet"
) -> DataFrame:
    """Every person's label, state, main history features and score, from a model trained on these tables.

    The held-out metrics are written next to the scores.
    """
    run = write_shared(open_run(spark, data_dir, config, fmt=fmt))
    out = output_dir(spark, "scored-sources")
    run.feature_table = write_table(run.feature_table, f"{out}/feature_table")
    tm = train(run, spark)
    scores = write_table(_scores(spark, tm, tm.frame(spark), [PERSON, "label", "split"]), f"{out}/scores")
    evaluation(scores.where(F.col("split") == "test")).write.parquet(f"{out}/metrics")
    columns = ["label", "customer_state", "frequency", "monetary", "payment_value_sum", "review_count"]
    return run.feature_table.select(PERSON, *columns).join(scores.select(PERSON, "score"), PERSON)


#: Settings that ``propensity_by_setting`` runs side by side: target category and days ahead.
SETTINGS = (("computers_accessories", 90), ("bath_and_linen", 30))


def propensity_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job for several target categories and horizons, one summary row each."""
    rows = []
    for category, days in SETTINGS:
        run = write_shared(open_run(spark, data_dir, replace(DEFAULT_CONFIG, target_category=category, prediction_days=days)))
        out = output_dir(spark, "setting")
        run.feature_table = features = write_table(run.feature_table, f"{out}/feature_table")
        tm = train(run, spark)
        test = tm.frame(spark).where(F.col("split") == "test")
        scored = write_table(_scores(spark, tm, test, [PERSON, "label"]), f"{out}/scores")
        persons = features.agg(
            F.count(F.lit(1)).alias("persons"),
            F.sum("label").alias("buyers"),
            F.sum("has_purchased_target_before").cast("bigint").alias("prior_buyers"),
        )
        auc = met.roc_auc(scored).select(F.col("rows").alias("test_rows"), F.col("positives").alias("test_buyers"), "roc_auc")
        rows.append(
            persons.join(F.broadcast(auc)).select(  # one row each
                F.lit(category).alias("target_category"),
                F.lit(days).cast("int").alias("prediction_days"),
                "persons",
                F.col("buyers").cast("bigint").alias("buyers"),
                "prior_buyers",
                "test_rows",
                "test_buyers",
                F.lit(tm.best_iteration).cast("int").alias("best_iteration"),
                "roc_auc",
            )
        )
    return reduce(DataFrame.unionByName, rows)
