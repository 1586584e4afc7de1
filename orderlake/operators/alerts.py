"""Alerts for places whose sales are unusually high, unusually low or absent."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.timeparts import MICROS_PER_HOUR, utc_date, utc_hour, utc_hour_of_day
from orderlake.operators.ordered import with_previous
from orderlake.operators.series import PLACE

HIGH, LOW, ABSENT = "high", "low", "absent"
#: Turns a median distance from the median into a standard deviation, for values that are normally distributed.
_MAD_TO_DEVIATION = 1.4826


def _median(value: str | Column) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def unusual_hours(gold: DataFrame, deviations: float = 6.0, factor: float = 2.0, days: int = 5) -> DataFrame:
    """Hours whose sales lie far from what is usual for the place.

    Usual is the place's median for that hour of the day once it has sold in it
    on ``days`` days, else its median over all hours. Sales are compared by ratio. An alert needs
    ``factor`` times the usual sales (or that part of them) and a distance of
    ``deviations`` robust standard deviations of the place. The table's first
    and last hour may be incomplete and are never low.
    """
    hourly = gold.groupBy(*PLACE, utc_hour("window_start").alias("alert_start")).agg(F.sum("total_sales").alias("total_sales"))
    place = Window.partitionBy(*PLACE)
    same_hour = Window.partitionBy(*PLACE, "_hour")
    size = F.signum("total_sales") * F.log1p(F.abs("total_sales"))
    sized = hourly.withColumns({"_size": size, "_hour": utc_hour_of_day("alert_start")})
    usual = F.when(F.count(F.lit(1)).over(same_hour) >= days, _median("_size").over(same_hour)).otherwise(_median("_size").over(place))
    off = sized.withColumn("_usual", usual).withColumn("_off", F.col("_size") - F.col("_usual"))
    limit = F.greatest(F.lit(math.log(factor)), deviations * _MAD_TO_DEVIATION * _median(F.abs("_off")).over(place))
    whole = F.col("alert_start") >= gold.select(F.min("window_start")).scalar()
    end = F.timestamp_micros(F.unix_micros("alert_start") + MICROS_PER_HOUR)
    whole &= end <= gold.select(F.max("window_end")).scalar()
    kind = F.when(F.col("_off") >= F.col("_limit"), HIGH).when((F.col("_off") <= -F.col("_limit")) & whole, LOW)
    found = off.withColumn("_limit", limit).select(
        *PLACE,
        kind.alias("alert"),
        "alert_start",
        end.alias("alert_end"),
        "total_sales",
        (F.signum("_usual") * F.expm1(F.abs("_usual"))).alias("usual_sales"),
    )
    return found.filter("alert is not null")


def silent_spells(gold: DataFrame, factor: float = 3.0, days: int = 3) -> DataFrame:
    """Spells without any sale that last over ``factor`` times the place's usual longest pause of a day.

    That is the median over its days, so quiet nights are no alert. The spell
    after a place's last sale counts up to the end of the table. A place with sales
    on fewer than ``days`` days has no usual pause yet.
    """
    sold = gold.groupBy(*PLACE, "window_start").agg(F.max("window_end").alias("window_end"))
    follows = with_previous(sold, list(PLACE), ["window_start"], ["window_end"]).filter("has_prev")
    pauses = follows.select(*PLACE, F.col("prev_window_end").alias("alert_start"), F.col("window_start").alias("alert_end"))
    last = sold.groupBy(*PLACE).agg(F.max("window_end").alias("alert_start"))
    last = last.withColumn("alert_end", gold.select(F.max("window_end")).scalar())
    length = F.unix_micros("alert_end") - F.unix_micros("alert_start")
    longest = pauses.groupBy(*PLACE, utc_date("alert_start").alias("day")).agg(F.max(length).alias("pause"))
    usual = longest.groupBy(*[F.col(c).alias(f"_{c}") for c in PLACE]).agg(_median("pause").alias("_pause"), F.count(F.lit(1)).alias("_days"))
    same = [F.col(c) == F.col(f"_{c}") for c in PLACE]
    spells = pauses.unionByName(last).join(usual, same[0] & same[1])
    return spells.filter((F.col("_days") >= days) & (length > factor * F.col("_pause"))).select(
        *PLACE, F.lit(ABSENT).alias("alert"), "alert_start", "alert_end"
    )


def sales_alerts(gold: DataFrame) -> DataFrame:
    """All alerts: ``alert`` is high, low or absent; absent spells have no sales and no usual sales to compare."""
    absent = silent_spells(gold).withColumns({"total_sales": F.lit(0.0), "usual_sales": F.lit(None).cast("double")})
    return unusual_hours(gold).unionByName(absent)
