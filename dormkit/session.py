"""Session and scratch-location helpers.

Every job that needs to cut lineage or stage intermediate tables writes below the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster names a shared file system.
A directory is only invented when the session has none and runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "dormkit", master: str | None = None, shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The session time zone is pinned to UTC so that wall-clock ``timestamp_ntz`` values and any
    conversion agree on every executor; AQE stays on so skewed joins are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Checkpoints that no plan refers to any more are removed.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared directory before running dormkit jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dormkit-ckpt-"))
        current = sc.getCheckpointDir()
    return current


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the checkpoint root for one run's staged tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/dormkit-{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint root, for jobs that read a few of its columns many times.

    Jobs that need one value of a ``partition_by`` column read the files of that value only.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
