"""Shared locations for job outputs and lineage cuts.

Jobs that publish tables, stream checkpoints or cut lineage write below the
session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
names a shared file system visible to every executor. Only a session that runs
on this machine alone and has no such setting gets a temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("tidewater")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    Without the setting, a local session gets a new temporary folder; on a cluster
    this raises, since executors would not see such a folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ck-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) visible to all executors"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint directory."""
    return f"{checkpoint_root(spark)}/tidewater/{job}-{uuid.uuid4().hex[:12]}"
