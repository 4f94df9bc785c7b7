"""Session construction and the shared working folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (join buffers, running totals, window panes) lives in
    # RocksDB on local disk with changelog checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "shopflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    All jobs compute dates and hours in UTC and lean on adaptive query
    execution for partition coalescing and skewed-join splitting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and job tables.

    The folder is the one named by ``spark.checkpoint.dir`` (or set through
    ``SparkContext.setCheckpointDir``). Only a local-mode session without that
    setting gets a fresh folder of its own; on a cluster the setting is required
    because a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="shopflow-")
    sc.setCheckpointDir(configured)
    # Spark appends a per-application subfolder to the configured path.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """The folder for a streaming job's tables and checkpoints.

    The setting ``spark.shopflow.state`` names a lasting folder: each run of a job then
    takes only what arrived since the last one and adds it to the same tables. Without
    it a run starts anew in a folder of its own.
    """
    state = spark.conf.get("spark.shopflow.state", "")
    return f"{state.rstrip('/')}/{name}" if state else run_dir(spark, name)
