"""Session settings and the shared working folder for written tables.

Jobs that store tables (appends, snapshots, stream checkpoints) write under the
folder the cluster names in `spark.checkpoint.dir`, which must be shared
storage visible to every executor. Only a local-mode session without the
setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC wall clock, adaptive execution with
# partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tickertape", conf: dict | None = None) -> SparkSession:
    """A SparkSession with the recommended settings (plus `conf`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    return value or None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster the setting is required. A local-mode session without one
    (a laptop or a test) gets a fresh temporary folder, set on the session so
    every job of that session shares it.
    """
    value = _configured_checkpoint_dir(spark)
    if not value and _is_local(spark):
        value = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder for them"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared working folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/tickertape/{name}-{uuid.uuid4().hex[:12]}"
