"""Session construction and the shared work folder.

Jobs that persist intermediate tables, models or streaming checkpoints write
them below the folder named by ``spark.checkpoint.dir``. On a cluster that
setting points at shared storage (HDFS, S3, ...), so every executor sees the
same files and a lost executor never takes state with it.
"""

from __future__ import annotations

import time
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


def build_session(master: str | None = None, app_name: str = "venuelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of this session: ``spark.checkpoint.dir``.

    The SparkContext's checkpoint folder is used when the setting was applied
    through ``setCheckpointDir``. A session without either is refused, because
    a machine-local fallback would silently lose data on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that persist tables")
    return root.rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` and ALS checkpoints use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/venuelens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
