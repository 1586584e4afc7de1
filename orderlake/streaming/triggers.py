"""Trigger and checkpoint choices for a stream writer."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available_now"

# State of a stream that drains and stops: save only its changes, then free the executor's copy.
DRAINED_STATE = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def drain_available(writer: DataStreamWriter) -> DataStreamWriter:
    """Process the backlog present at start, in as many micro-batches as needed, then stop."""
    return writer.trigger(availableNow=True)


def micro_batch_trigger(writer: DataStreamWriter, interval: str | None = None) -> DataStreamWriter:
    """Keep running: back to back when ``interval`` is None, else every ``interval``."""
    return writer if interval is None else writer.trigger(processingTime=interval)


def checkpoint_resume(writer: DataStreamWriter, checkpoint: str) -> DataStreamWriter:
    """Keep offsets, dedup keys and open windows in ``checkpoint``; a restart resumes from it."""
    return writer.option("checkpointLocation", checkpoint)


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``"available_now"`` drains and stops; None runs continuously; other text is an interval."""
    if trigger == AVAILABLE_NOW:
        return drain_available(writer)
    return micro_batch_trigger(writer, trigger)


def start_stream(spark: SparkSession, writer: DataStreamWriter, trigger: str | None) -> StreamingQuery:
    """Start a writer on its trigger (see ``apply_trigger``).

    A drained stream frees its state with each micro-batch. Otherwise every
    scheduled run would leave a copy of all state on the executors' disks until
    Spark's next clean-up. A stream that keeps running keeps its state loaded.
    Settings that the session has chosen itself stay.
    """
    settings = DRAINED_STATE if trigger == AVAILABLE_NOW else {}
    added = {key: value for key, value in settings.items() if spark.conf.get(key, None) is None}
    try:
        for key, value in added.items():
            spark.conf.set(key, value)
        return apply_trigger(writer, trigger).start()  # the query copies the session's settings here
    finally:
        for key in added:
            spark.conf.unset(key)
