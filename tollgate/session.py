"""Session settings every job relies on, and the shared folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings the operators assume: UTC dates, adaptive execution with skew handling,
# batches for Python workers that stay small however long the texts in them are, and streaming
# state on disk rather than in an executor's heap.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4194304b",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_fallback_root: dict[int, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume."""
    for k, v in RUNTIME_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    shared_root(spark)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tollgate")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in RUNTIME_CONF.items():
        builder = builder.config(k, v)
    return configure(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the checkpoint folder set by the caller.

    On a cluster one of them must name storage every executor can reach. Only a local master,
    whose executors share the driver's disk, gets a fresh temporary folder when neither is set.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    key = id(context)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if key not in _fallback_root:
        own = context.getCheckpointDir()
        if own is None and context.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        _fallback_root[key] = own or tempfile.mkdtemp(prefix="tollgate-")
        if own is None:
            context.setCheckpointDir(_fallback_root[key] + "/checkpoints")
    return _fallback_root[key]


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tollgate/{job}/{uuid.uuid4().hex}"
