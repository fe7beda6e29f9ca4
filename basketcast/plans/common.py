"""Shared plumbing of the runnable jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from basketcast.config import DEFAULT_CONFIG, JobConfig
from basketcast.plans.propensity import PropensityRun
from basketcast.session import new_run_dir
from basketcast.sources.tables import TABLE_NAMES, read_sources


def open_run(
    spark: SparkSession,
    data_dir: str,
    config: JobConfig = DEFAULT_CONFIG,
    tables: Iterable[str] = TABLE_NAMES,
    fmt: str = "parquet",
) -> PropensityRun:
    """A lazy propensity run over the tables in ``data_dir``, Parquet or CSV with headers."""
    return PropensityRun(read_sources(spark, data_dir, fmt, tables=tables), config)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh ``path`` and return the written table.

    Reading the result back cuts the lineage: later steps start from the
    stored rows instead of recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for the outputs of one job run."""
    return new_run_dir(spark, label)


def write_shared(run: PropensityRun) -> PropensityRun:
    """Write what several features and the labels of ``run`` start from, so that each part is worked out once.

    To be called before the run's feature table is first used.
    """
    out = output_dir(run.sources.customers.sparkSession, "shared")
    run.person_states = write_table(run.person_states, f"{out}/persons")
    run.person_orders = write_table(run.person_orders, f"{out}/person_orders")
    run.target_spend = write_table(run.target_spend, f"{out}/target_spend")
    if run.review_block is not None:
        run.review_block = write_table(run.review_block, f"{out}/person_reviews")
    return run
