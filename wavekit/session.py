"""Session and shared-folder helpers.

Jobs that cut lineage or publish scratch output need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "wavekit",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and its skew handling splits oversized join partitions, which the
    survey needs because one governorate holds a large share of the rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one if needed.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    Only a local-mode session with neither gets a fresh temporary folder; a
    cluster session without the setting is an error, because a folder on one
    machine is invisible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="wavekit-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, unused folder path under the shared checkpoint folder.

    Each call yields a new path, so a run never reuses or clears another run's
    output.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/wavekit-{name}-{uuid.uuid4().hex[:12]}"
