"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables or streaming checkpoints place them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster),
never under a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


# Settings for large clusters (hundreds of executors, tens of terabytes of ratings).
# Shuffles start wide (50,000 partitions of 256 MB hold a 12 TB shuffle; raise it
# with the largest shuffle) and adaptive execution coalesces the smaller ones, so
# one setting fits every job. Hot keys of a join are split once a partition is 5x
# the median and over 512 MB. A join side is broadcast only when its measured size
# at run time is under 64 MB. Scan splits stay at 256 MB.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "50000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Set :data:`CLUSTER_CONF` (updated with ``overrides``) on a running session."""
    for key, value in {**CLUSTER_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A ``local[cores]`` session with adaptive execution and the web UI off."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cinelake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir), else the warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return named or spark.conf.get("spark.sql.warehouse.dir")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under ``<shared dir>/cinelake``."""
    return os.path.join(shared_dir(spark), "cinelake", *parts)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job: ``<shared>/cinelake/runs/<name>-<uuid>``."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex}")
