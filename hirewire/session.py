"""Session helpers: the shared folder for checkpoints and maintained tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    SparkContext) is used when present.  Otherwise jobs work below the
    session's warehouse folder, which is shared storage on a cluster; they
    never fall back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/hirewire/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared checkpoint folder with the SparkContext so that
    ``DataFrame.checkpoint()`` writes there."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
