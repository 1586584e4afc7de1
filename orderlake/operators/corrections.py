"""Orders that a layer lacks or counts wrongly, as rows to be added beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.arrival import latest_status
from orderlake.operators.cleanse import cleanse_fields, first_arrivals, to_silver
from orderlake.operators.windows import tumbling_window
from orderlake.schemas import ARRIVAL_ORDER, ORDER_COLUMNS


def missing_records(archived: DataFrame, bronze: DataFrame) -> DataFrame:
    """Archived orders that bronze lacks, each distinct combination of the 14 fields once.

    Both sides are counted together in one aggregate. Nulls equal nulls and NaN
    equals NaN there, and copies are combined before the shuffle.
    """
    sides = [df.filter("order_id is not null").select(*ORDER_COLUMNS, F.lit(known).alias("_known")) for df, known in ((archived, False), (bronze, True))]
    return sides[0].unionByName(sides[1]).groupBy(*ORDER_COLUMNS).agg(F.max("_known").alias("_known")).filter("not _known").drop("_known")


def cancellation_reversals(bronze: DataFrame, statuses: tuple[str, ...] = ("cancelled", "returned"), duration: str = "1 minute") -> DataFrame:
    """One negative entry per order that gold counts as a sale though it ended cancelled or returned.

    The entry has the window and place in which gold counts the order.
    """
    ended = latest_status(bronze).filter(F.col("delivery_status").isin(*statuses))
    ended = ended.select(F.col("order_id").alias("_ended"), F.col("delivery_status").alias("_status"), "status_time")
    counted = to_silver(bronze).filter("order_id is not null and timestamp is not null")
    joined = counted.join(ended, F.col("order_id") == F.col("_ended")).withColumn("window", tumbling_window("timestamp", duration))
    return joined.select(
        "order_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "region",
        "city_province",
        (-F.col("total_amount")).alias("total_sales"),
        (-F.col("quantity")).cast("long").alias("total_items"),
        F.col("_status").alias("delivery_status"),
        "status_time",
    )


def order_funnel(bronze: DataFrame, delay: str = "1 minute") -> DataFrame:
    """What became of each arrival day's topic records on their way to gold.

    ``bronze`` has one row per record, with ``malformed`` telling whether its payload
    was no order. Each record has the first outcome that applies: malformed,
    duplicate, missing_geography, no_event_time, open_window or in_gold. First
    arrivals are found by aggregation, and all other copies are what remains of
    a day's count, so a key with most of the records isn't joined back to them.
    """
    rows = cleanse_fields(bronze)
    firsts = first_arrivals(rows.select("order_id", *ARRIVAL_ORDER, "timestamp", "region", "city_province", "malformed"))
    kept = firsts.filter("not malformed")
    lost = F.col("region").isNull() | F.col("city_province").isNull()
    closed = kept.filter(~lost).select(F.max("timestamp")).scalar() - F.expr(f"INTERVAL {delay}")
    ends = kept.withColumn("_end", F.date_trunc("minute", "timestamp") + F.expr("INTERVAL 1 minute"))
    outcome = F.when(lost, "missing_geography").when(F.col("timestamp").isNull(), "no_event_time").when(F.col("_end") <= closed, "in_gold").otherwise("open_window")
    day = F.to_date("kafka_timestamp").alias("arrival_date")
    first_counts = ends.select(day, outcome.alias("outcome")).groupBy("arrival_date", "outcome").agg(F.count(F.lit(1)).alias("records"))
    whole = bronze.select(day, F.when(F.col("malformed"), "malformed").otherwise("duplicate").alias("outcome")).groupBy("arrival_date", "outcome").agg(F.count(F.lit(1)).alias("records"))
    taken = first_counts.select("arrival_date", F.lit("duplicate").alias("outcome"), (-F.col("records")).alias("records"))
    every = first_counts.unionByName(whole).unionByName(taken)
    return every.groupBy("arrival_date", "outcome").agg(F.sum("records").alias("records")).filter("records > 0")
