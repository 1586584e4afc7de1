"""Silver to gold: event-time tumbling windows of sales per place.

``to_gold`` is the streaming form (watermark, append mode, each window
written once when it closes). ``windowed_sales`` alone is the batch rebuild,
which includes the windows a stream still holds open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE = ("region", "city_province")


def late_data_watermark(df: DataFrame, delay: str = "1 minute", time_col: str = "timestamp") -> DataFrame:
    """Track event time so window state is bounded and rows for closed windows are dropped.

    A time without zone (``timestamp_ntz``) is read in the session time zone
    (UTC in these jobs), since watermarks need an instant.
    """
    if dict(df.dtypes).get(time_col) == "timestamp_ntz":
        df = df.withColumn(time_col, F.col(time_col).cast("timestamp"))
    return df.withWatermark(time_col, delay)


def tumbling_window(col: str | Column = "timestamp", duration: str = "1 minute") -> Column:
    """The epoch-aligned ``[start, end)`` window holding each row; null times get none."""
    return F.window(col, duration)


def window_bounds(df: DataFrame, keys: Sequence[str] = PLACE, window_col: str = "window") -> DataFrame:
    """Flatten the window struct into gold's columns and column order."""
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        *keys,
        "total_sales",
        "total_items",
    )


def windowed_sales(
    silver: DataFrame,
    duration: str = "1 minute",
    keys: Sequence[str] = PLACE,
    time_col: str = "timestamp",
) -> DataFrame:
    """Sum amounts into ``total_sales`` and quantities into ``total_items`` per window and place.

    Rows with a null time fall in no window. Partial sums are taken before
    the shuffle, so a place with most of the orders costs one row per window
    and input partition, not one row per order.
    """
    return (
        silver.groupBy(tumbling_window(time_col, duration).alias("window"), *keys)
        .agg(F.sum("total_amount").alias("total_sales"), F.sum("quantity").alias("total_items"))
        .transform(lambda d: window_bounds(d, keys))
    )


def to_gold(silver: DataFrame, duration: str = "1 minute", delay: str = "1 minute") -> DataFrame:
    """The gold stream: watermark, window, sums, flat bounds. Run it in append mode."""
    return windowed_sales(late_data_watermark(silver, delay), duration)


def finalized_windows(silver: DataFrame, duration: str = "1 minute", delay: str = "1 minute") -> DataFrame:
    """Windows emitted once each, after the watermark reaches their end (run in append mode).

    The same plan as ``to_gold``; in a batch query it groups every row, so use
    ``closed_windows`` there to keep only what a stream would have written.
    """
    return to_gold(silver, duration, delay)


def _closed_bound(silver: DataFrame, delay: str, time_col: str) -> Column:
    latest = silver.select(F.max(time_col)).scalar()
    return latest - F.expr(f"INTERVAL {delay}")


def closed_windows(
    gold: DataFrame, silver: DataFrame, delay: str = "1 minute", time_col: str = "timestamp"
) -> DataFrame:
    """Rows of a batch gold rebuild that an append stream over ``silver`` has written.

    A window is closed once its end is at or before the latest event time
    minus the delay. The latest time is a scalar subquery, not a join.
    """
    return gold.filter(F.col("window_end") <= _closed_bound(silver, delay, time_col))


def withheld_windows(
    gold: DataFrame, silver: DataFrame, delay: str = "1 minute", time_col: str = "timestamp"
) -> DataFrame:
    """Rows of a batch gold rebuild that an append stream over ``silver`` still holds open."""
    bound = _closed_bound(silver, delay, time_col)
    return gold.filter(~(F.col("window_end") <= bound) | bound.isNull())


def net_windowed_sales(
    silver: DataFrame,
    excluded: tuple[str, ...] = ("cancelled", "returned"),
    duration: str = "1 minute",
) -> DataFrame:
    """Gold's window sums beside the same sums without cancelled and returned orders.

    Gold counts every order as a sale; this adds ``net_sales`` and
    ``net_items`` so a dashboard can show both. Orders with a null or other
    status count as net.
    """
    is_excluded = F.coalesce(F.col("delivery_status").isin(*excluded), F.lit(False))
    return (
        silver.groupBy(tumbling_window("timestamp", duration).alias("window"), *PLACE)
        .agg(
            F.sum("total_amount").alias("total_sales"),
            F.sum("quantity").alias("total_items"),
            F.coalesce(F.sum(F.when(~is_excluded, F.col("total_amount"))), F.lit(0.0)).alias("net_sales"),
            F.coalesce(F.sum(F.when(~is_excluded, F.col("quantity"))), F.lit(0)).cast("bigint").alias("net_items"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *PLACE,
            "total_sales",
            "total_items",
            "net_sales",
            "net_items",
        )
    )
