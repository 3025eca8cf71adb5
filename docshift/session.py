"""Session-level helpers: the shared work folder and table paths.

Jobs that write intermediate tables (staging copies, snapshots, quarantine, stream checkpoints) put them under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``. On a cluster that setting must be present; a local
session without it (tests, a laptop) gets a private folder created for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only for a local session that has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="docshift-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/docshift/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session beside ``spark`` with the same settings except ``settings``, for what Spark configures per session only."""
    other = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        if spark.conf.isModifiable(name):
            other.conf.set(name, value)
    return other
