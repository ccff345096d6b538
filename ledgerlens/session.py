"""Spark session and storage-location helpers."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every ledgerlens job relies on: UTC calendar days, AQE for runtime
# re-planning (coalescing, skew splits, broadcast conversion of small shuffles),
# and streaming state kept in RocksDB on local disk rather than on the JVM heap,
# since per-customer state has no expiry; all stores of an executor share one
# bounded buffer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def stream_session(spark: SparkSession) -> SparkSession:
    """A session beside the caller's with the settings that streams need, whatever the caller has set."""
    session = spark.newSession()
    for name, value in RECOMMENDED_CONF.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return session


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables and stream checkpoints.

    It is the configured ``spark.checkpoint.dir`` itself, not the folder with a
    random name that each Spark session makes below it, so later sessions find
    what earlier ones wrote.  A local session without that setting uses its
    warehouse folder; elsewhere that would not be shared, so it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`shared_dir` for one job's output."""
    return "/".join([shared_dir(spark), "ledgerlens", *parts])


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``fallback`` only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or fallback
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def dataset_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A path below :func:`shared_dir` for outputs derived from one data folder.

    The folder's name plus a short digest of its full path keeps outputs of
    different data folders apart while staying readable.
    """
    name = os.path.basename(source_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:8]
    return output_path(spark, f"{name}-{digest}", *parts)
