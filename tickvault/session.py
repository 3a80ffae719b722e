"""Session settings and the shared work folder.

Jobs that write (lake, warehouse, serving tables, models, stream checkpoints)
put their output under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a cluster. The setting is read from the
session; callers that run without one (tests, a laptop) set it first with
:func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are handled in UTC, and
# adaptive execution re-plans joins, coalesces partitions and splits skew.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Set the session options the jobs rely on (idempotent)."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir``.
    Raises when there is neither: writing jobs need shared storage, and a
    machine-local temporary folder would not survive a lost executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` where none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(default)
        return checkpoint_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/tickvault/{job}/{uuid.uuid4().hex}"
    if "://" not in path and not path.startswith("file:"):
        os.makedirs(path, exist_ok=True)
    return path


def ensure_spark_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` and ML checkpoints write to the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")


def materialize(df):
    """Compute ``df`` once and cut its lineage: a reliable checkpoint in the
    shared checkpoint folder, for inputs that a job reads more than once.

    Unlike a cache, the files survive the loss of an executor.
    """
    ensure_spark_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)
