"""Session helpers: a local session for tests and benchmarks, and the shared
checkpoint folder that iterative jobs use to cut lineage."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every session of this library expects: UTC wall clock, adaptive
# execution (runtime broadcast conversion, partition coalescing, skew splits).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for a large cluster reading tens of terabytes. Shuffles start
# wide and adaptive execution coalesces them towards the advisory size, so
# partitions stay a few hundred MB whatever the input; file splits match.
# Skewed partitions (a hot account, a hot kitchen) are split at run time;
# small dimensions are broadcast when their measured shuffle output is under
# the runtime threshold. Streaming state lives in RocksDB, off the JVM heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_conf(spark: SparkSession) -> None:
    """Apply :data:`SESSION_CONF` and :data:`CLUSTER_CONF` to a cluster
    session (the state store provider must be set before any stream starts)."""
    apply_session_conf(spark)
    for key, value in CLUSTER_CONF.items():
        spark.conf.set(key, value)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "courierflow") -> SparkSession:
    """A local session configured like a cluster session, for tests and timing."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.autoBroadcastJoinThreshold", str(32 * 1024 * 1024))
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Pin the settings the operators rely on (UTC above all)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names this folder on shared storage; it is read from the
    session and never replaced. Only a local-mode session without one gets a
    fresh private folder, so tests can run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    folder = tempfile.mkdtemp(prefix="courierflow-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for a job's own output."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    base = os.path.join(root, "courierflow-out")
    if "://" not in base:
        os.makedirs(base, exist_ok=True)
        return os.path.join(tempfile.mkdtemp(prefix=f"{name}-", dir=base), "data")
    import uuid

    return f"{base}/{name}-{uuid.uuid4().hex}"
