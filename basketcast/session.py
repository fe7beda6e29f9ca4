"""Where a job keeps what it writes.

Jobs write their typed tables, models and checkpoints below the shared folder
the cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh
sub-folder, so nothing written earlier is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, read from the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder on shared storage that every "
            "executor can read and write"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if only the conf names it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path no earlier run has used, below the shared root."""
    return f"{shared_root(spark)}/basketcast/{label}-{uuid.uuid4().hex[:12]}"
