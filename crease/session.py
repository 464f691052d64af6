"""Session construction and the shared output folder.

Jobs that persist tables, models or streaming progress write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage
(HDFS, S3, ...) on a cluster; the library never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Heap for sessions this module starts in local mode (driver and executors share it).
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str | None = None, app_name: str = "crease",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.  Raises
    when neither is set, so no job silently writes to a local temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs "
            "can write tables, models and streaming checkpoints")
    return value.rstrip("/")


def ensure_shared_root(spark: SparkSession, default: str) -> str:
    """Set the checkpoint directory to ``default`` only when the session has none."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(default)
    return shared_root(spark)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared root for one job run's output."""
    return "/".join([shared_root(spark), "crease", *parts, uuid.uuid4().hex])
