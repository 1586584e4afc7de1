"""Session settings and the shared work folder the jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SHARED_DIR_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Event times, days and hours are UTC; pin the session time zone to match."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def streaming_defaults(spark: SparkSession) -> None:
    """Keep stream state (dedup keys, open windows) in RocksDB unless the session chose a store.

    The default store holds all state on the executor heap; RocksDB keeps it
    on local disk with a bounded cache, so state that grows with the data
    does not grow the heap. A checkpoint keeps the store it was started with.
    """
    if spark.conf.get(STATE_STORE_KEY, _DEFAULT_STATE_STORE) == _DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, _ROCKSDB_STATE_STORE)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, job tables and lineage cuts live here, so every
    executor can reach them. On a cluster the setting must be present. Only a
    local session without it gets a private folder, as in tests.
    """
    context = _context(spark)
    value = spark.conf.get(SHARED_DIR_KEY, None)
    if value:
        if context is not None and context.getCheckpointDir() is None:
            context.setCheckpointDir(value)
        return value.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(f"{SHARED_DIR_KEY} must name a shared folder on a cluster")
    value = tempfile.mkdtemp(prefix="orderlake-")
    spark.conf.set(SHARED_DIR_KEY, value)
    context.setCheckpointDir(value)
    return value


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect client."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job under the shared folder."""
    path = f"{shared_dir(spark)}/orderlake/{name}-{uuid.uuid4().hex}"
    context = _context(spark)
    if context is not None and context.master.startswith("local") and ("://" not in path or path.startswith("file:")):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
