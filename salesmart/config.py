"""Session helpers: the shared folder for checkpoints and written tables, and
the settings the jobs are tuned for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume; a cluster owner may set them in spark-defaults.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local session without one gets a fresh temporary folder;
    a cluster must name its own, because a machine-local folder is not visible
    to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="salesmart-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    return shared_dir(spark)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/salesmart/{purpose}/{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` to a session (runtime-settable keys only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
