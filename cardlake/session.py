"""Session set-up and the shared work folder that jobs write their tables to.

Jobs that store tables or checkpoints write under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, object
store, NFS) so that any executor can read what another wrote and lineage can be
cut with reliable checkpoints. Only a local-mode session with no such setting
gets a private temporary folder, created here and registered as its checkpoint
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "cardlake", master: str | None = None, **conf) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, read from the session.

    On a cluster the setting is required. A local session without it gets a new
    temporary folder, which also becomes its checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage before running these jobs"
        )
    folder = tempfile.mkdtemp(prefix="cardlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by registering the shared folder."""
    shared_dir(spark)
