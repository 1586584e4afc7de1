"""An order status table kept as an append-only log of per-batch latest statuses.

Upserts are resolved when the table is read: each order's rows are reduced
with ``reduce_latest_status``, so an older arrival never replaces a newer one
and each micro-batch writes only the orders it touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.arrival import latest_status, reduce_latest_status
from orderlake.sources.tables import read_or_empty
from orderlake.streaming.batches import BATCH_COLUMN, write_batch_partition

@dataclass
class StatusLogWriter:
    """``foreachBatch`` step: append one micro-batch's latest statuses under its batch id."""

    log_path: str

    def __call__(self, bronze_batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(latest_status(bronze_batch), self.log_path, batch_id)


STATUS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("status_time", T.TimestampType()),
        T.StructField("copies", T.LongType()),
        T.StructField("status_kafka_partition", T.IntegerType()),
        T.StructField("status_kafka_offset", T.LongType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


COVERS_COLUMN = "covers_batch"


def read_latest_status(spark: SparkSession, log_path: str, snapshot_path: str | None = None) -> DataFrame:
    """One row per order: the newest status across the log, and all copies counted.

    With a snapshot from ``compact_status_log``, only log partitions newer
    than the snapshot are read (partition pruning on the batch id) and merged
    with it, so reads stop growing with the log's age.
    """
    log = read_or_empty(spark, log_path, STATUS_LOG_SCHEMA)
    if snapshot_path is None:
        return reduce_latest_status(log.drop(BATCH_COLUMN))
    snapshot = spark.read.parquet(snapshot_path)
    covered = snapshot.select(F.max(COVERS_COLUMN)).scalar()
    newer = log.filter(F.col(BATCH_COLUMN) > covered).drop(BATCH_COLUMN)
    return reduce_latest_status(snapshot.drop(COVERS_COLUMN).unionByName(newer))


def compact_status_log(spark: SparkSession, log_path: str, snapshot_path: str) -> int:
    """Write the log reduced to one row per order into a new folder; return the last batch it covers.

    Nothing is removed: the log stays as it is, and ``snapshot_path`` must
    not exist yet. Pass the newest snapshot to ``read_latest_status``.
    """
    log = read_or_empty(spark, log_path, STATUS_LOG_SCHEMA)
    last = log.select(F.max(BATCH_COLUMN)).first()[0]
    covers = -1 if last is None else int(last)
    reduced = reduce_latest_status(log.filter(F.col(BATCH_COLUMN) <= covers).drop(BATCH_COLUMN))
    stamped = reduced.withColumn(COVERS_COLUMN, F.lit(covers).cast("long"))
    stamped.write.mode("errorifexists").parquet(snapshot_path)
    return covers
