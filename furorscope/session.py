"""Session settings the jobs are designed for, and where they keep work files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for large runs.  Adaptive execution re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions; UTC keeps
# time buckets and text dates independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "2000",
}


def build_session(app_name: str = "furorscope", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, overridable per key."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set to a shared, fault-tolerant folder.  A local
    session without one gets a fresh temporary folder, since every task runs
    on this machine anyway.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="furorscope-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the session's checkpoint folder.

    Tables and stream checkpoints that a job makes for itself live there.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
