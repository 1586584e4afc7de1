"""Arrival-order views of bronze: lag, lateness, dedup state, status history.

Bronze rows carry their topic position; arrival order is the broker time,
then partition, then offset. These reports explain what the streaming jobs
do with that order: which rows a watermark drops, how the never-expiring
dedup state grows, and which status updates silver discards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.codec import parse_event_time
from orderlake.functions.timeparts import MICROS_PER_SECOND, seconds_between, utc_date, utc_floor, utc_hour
from orderlake.operators.cleanse import cleanse_fields, first_arrivals, require_geography
from orderlake.operators.ordered import latest_before, with_previous
from orderlake.schemas import ARRIVAL_ORDER, ORDER_COLUMNS


def ingest_lag_by_hour(bronze: DataFrame, watermark_seconds: float = 60.0) -> DataFrame:
    """Per arrival hour: records, timed records, mean and max arrival lag, and lags over the watermark."""
    event_time = parse_event_time("timestamp")
    lag = seconds_between("kafka_timestamp", event_time)
    return (
        bronze.select(utc_hour("kafka_timestamp").alias("hour_start"), lag.alias("lag"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("lag").alias("timed"),
            F.avg("lag").alias("avg_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
            F.count(F.when(F.col("lag") > watermark_seconds, True)).alias("over_watermark"),
        )
    )


def late_arrival_report(bronze: DataFrame, delay_minutes: int = 1, window_minutes: int = 1) -> DataFrame:
    """Timed rows whose window had closed when they arrived.

    The watermark a row meets is the latest event time among rows that
    arrived strictly earlier, minus the delay. The row is late when its
    window ends at or before that watermark.
    """
    timed = bronze.select(
        "kafka_partition",
        "kafka_offset",
        "order_id",
        parse_event_time("timestamp").alias("event_time"),
        F.col("kafka_timestamp").alias("arrival"),
    ).filter(F.col("event_time").isNotNull())
    seen = latest_before(timed, arrival="arrival", value="event_time", out="_latest")
    watermark = F.col("_latest") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    window_end = F.window("event_time", f"{int(window_minutes)} minutes").end
    return (
        seen.withColumn("watermark", watermark)
        .withColumn("window_end", window_end)
        .filter(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")))
        .select("kafka_partition", "kafka_offset", "order_id", "event_time", "window_end", "arrival", "watermark")
    )


def dedup_state_growth(bronze: DataFrame) -> DataFrame:
    """Per UTC arrival day: records, keys first seen that day, and all keys remembered so far.

    All null order ids count as one key, as in the silver dedup. The running
    total runs over days, one row each.
    """
    records = bronze.groupBy(utc_date("kafka_timestamp").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records")
    )
    firsts = bronze.groupBy("order_id").agg(F.min("kafka_timestamp").alias("_first"))
    new_keys = firsts.groupBy(utc_date("_first").alias("_d")).agg(F.count(F.lit(1)).alias("new_keys"))
    joined = records.join(new_keys, records["arrival_date"] == new_keys["_d"], "left").select(
        "arrival_date", "records", F.coalesce(F.col("new_keys"), F.lit(0)).cast("bigint").alias("new_keys")
    )
    so_far = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("total_keys", F.sum("new_keys").over(so_far).cast("bigint"))


def status_transition_counts(bronze: DataFrame) -> DataFrame:
    """How statuses change between consecutive copies of an order, in arrival order."""
    rows = bronze.filter(F.col("order_id").isNotNull() & F.col("delivery_status").isNotNull()).select(
        "order_id", *ARRIVAL_ORDER, "delivery_status"
    )
    paired = with_previous(rows, keys=["order_id"], order=list(ARRIVAL_ORDER), carry=["delivery_status"])
    changes = paired.filter(F.col("has_prev") & (F.col("prev_delivery_status") != F.col("delivery_status")))
    return changes.groupBy(
        F.col("prev_delivery_status").alias("from_status"), F.col("delivery_status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))


def latest_status(bronze: DataFrame) -> DataFrame:
    """Each order's most recent status by arrival, when it arrived, and how many copies came.

    An order whose copies all lack a status gets a null status and time.
    """
    pos = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("delivery_status"))
    latest = F.max(F.when(F.col("delivery_status").isNotNull(), pos)).alias("_latest")
    return (
        bronze.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(latest, F.count(F.lit(1)).alias("copies"))
        .select(
            "order_id",
            F.col("_latest.delivery_status").alias("delivery_status"),
            F.col("_latest.kafka_timestamp").alias("status_time"),
            "copies",
            *[F.col(f"_latest.{c}").alias(f"status_{c}") for c in ("kafka_partition", "kafka_offset")],
        )
    )


def reduce_latest_status(entries: DataFrame) -> DataFrame:
    """Reduce status entries (rows shaped like ``latest_status``) to one per order.

    The newest arrival with a status wins, wherever it sits; copies add up.
    """
    newest = F.max(
        F.when(
            F.col("delivery_status").isNotNull(),
            F.struct("status_time", "status_kafka_partition", "status_kafka_offset", "delivery_status"),
        )
    ).alias("_n")
    return entries.groupBy("order_id").agg(newest, F.sum("copies").cast("bigint").alias("copies")).select(
        "order_id",
        F.col("_n.delivery_status").alias("delivery_status"),
        F.col("_n.status_time").alias("status_time"),
        "copies",
        F.col("_n.status_kafka_partition").alias("status_kafka_partition"),
        F.col("_n.status_kafka_offset").alias("status_kafka_offset"),
    )


def merge_latest_status(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert a batch of latest statuses into a status table keyed by order id.

    An older arrival never overwrites a newer one, whichever side it is on.
    """
    if current is None:
        return updates
    return reduce_latest_status(current.unionByName(updates))


def status_change_durations(bronze: DataFrame) -> DataFrame:
    """How long orders stay in a status before the next one arrives, per status change.

    For each order, copies with a status are taken in arrival order; every
    consecutive pair with different statuses is a change from the earlier to
    the later, timed by the difference of their broker times. One row per
    (from_status, to_status) with the number of changes, distinct orders, and
    the mean, shortest and longest time in seconds.
    """
    rows = bronze.filter(F.col("order_id").isNotNull() & F.col("delivery_status").isNotNull()).select(
        "order_id", *ARRIVAL_ORDER, "delivery_status"
    )
    paired = with_previous(
        rows, keys=["order_id"], order=list(ARRIVAL_ORDER), carry=["delivery_status", "kafka_timestamp"]
    )
    changes = paired.filter(F.col("has_prev") & (F.col("prev_delivery_status") != F.col("delivery_status")))
    seconds = seconds_between("kafka_timestamp", "prev_kafka_timestamp")
    return changes.groupBy(
        F.col("prev_delivery_status").alias("from_status"), F.col("delivery_status").alias("to_status")
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("order_id").alias("orders"),
        F.avg(seconds).alias("avg_seconds"),
        F.min(seconds).alias("min_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def gold_late_rows(
    bronze: DataFrame,
    trigger_seconds: int = 60,
    delay_minutes: int = 1,
    window_minutes: int = 1,
) -> DataFrame:
    """Silver rows that the gold stream would drop as late under a fixed trigger interval.

    Silver is rebuilt from bronze, keeping each order's first arrival time.
    Micro-batches are cut every ``trigger_seconds`` of arrival time. A batch's
    watermark is the latest event time seen in all earlier batches minus the
    delay, and a row is late when its window ends at or before it. Nothing
    is late in the first batch. The per-batch table has one row per batch,
    so its size follows the time span, not the number of orders.
    """
    firsts = require_geography(first_arrivals(cleanse_fields(bronze).select(*ORDER_COLUMNS, *ARRIVAL_ORDER)))
    timed = firsts.filter(F.col("timestamp").isNotNull()).select(
        "order_id",
        F.col("timestamp").alias("event_time"),
        F.col("kafka_timestamp").alias("arrival"),
        utc_floor("kafka_timestamp", trigger_seconds * MICROS_PER_SECOND).alias("batch_start"),
    )
    per_batch = timed.groupBy("batch_start").agg(F.max("event_time").alias("_batch_max"))
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        F.col("batch_start").alias("_mark_batch"),
        (F.max("_batch_max").over(earlier) - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")).alias("watermark"),
    )
    window_end = F.window("event_time", f"{int(window_minutes)} minutes").end
    return (
        timed.join(marks, F.col("batch_start") == F.col("_mark_batch"))
        .withColumn("window_end", window_end)
        .filter(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")))
        .select("order_id", "event_time", "window_end", "arrival", "batch_start", "watermark")
    )
