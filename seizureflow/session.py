"""Spark session settings and the shared working folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage that
every executor and the driver can reach, so lost executors do not lose
intermediate results.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job of this library relies on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "seizureflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none: a machine-local fallback would break
    as soon as an executor is lost on a cluster.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local folder only in local mode.

    A session on a cluster must name shared storage itself; only a
    single-machine session (``local`` master) gets a folder of its own.
    """
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
    path = tempfile.mkdtemp(prefix="seizureflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return checkpoint_dir(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession) -> str:
    """The folder in the session's warehouse where jobs deliver their outputs; a rerun replaces them there."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/seizureflow"
