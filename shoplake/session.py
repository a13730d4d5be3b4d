"""Session settings every job relies on, and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs need for correct results.  Event times are UTC and the
# contract's JSON rule keeps the last value of a repeated key.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that help at scale; applied only when the session leaves them unset.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on.  Call before building a plan."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in SCALE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session without a shared folder is an error, because a
    machine-local folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="shoplake-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the checkpoint root for one run's tables; writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/shoplake-work/{name}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the checkpoint folder, lineage cut.

    The rows are cached while the checkpoint is written, since saving an
    uncached plan computes it a second time.  The result survives the loss
    of executors, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
