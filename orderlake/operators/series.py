"""Gold as a time series: hourly shares, running totals, rolling sums, peaks, forecasts.

Running and rolling sums are computed in time buckets (a day per place, an
hour for the trend), so no window function ever holds a whole place or the
whole series in one task; a small per-bucket table carries sums across
bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR, utc_floor, utc_hour

PLACE = ("region", "city_province")


def peak_minute_per_province(gold: DataFrame) -> DataFrame:
    """Each place's window with the highest sales; the earliest wins a tie.

    A ``max`` over a struct led by (sales, earlier-is-larger), combined on the map side.
    """
    best = F.max(
        F.struct(
            F.col("total_sales"),
            (-F.unix_micros("window_start")).alias("earlier"),
            F.col("window_start"),
            F.col("total_items"),
        )
    ).alias("best")
    return gold.groupBy(*PLACE).agg(best).select(
        *PLACE,
        F.col("best.window_start").alias("peak_window_start"),
        F.col("best.total_sales").alias("peak_sales"),
        F.col("best.total_items").alias("peak_items"),
    )


def regional_share_by_hour(gold: DataFrame) -> DataFrame:
    """Each region's share of sales per UTC hour of window start."""
    per_region = gold.groupBy(utc_hour("window_start").alias("hour_start"), "region").agg(
        F.sum("total_sales").alias("total_sales")
    )
    hour_total = F.sum("total_sales").over(Window.partitionBy("hour_start"))
    return per_region.withColumn(
        "sales_share", F.try_divide(F.col("total_sales"), F.when(hour_total != 0, hour_total))
    )


def sales_running_total(gold: DataFrame) -> DataFrame:
    """Cumulative sales and items per place in window order.

    Sums run inside each (place, UTC day); the totals of earlier days, one row
    per place and day, are added from a small prefix table.
    """
    day = utc_floor("window_start", MICROS_PER_DAY).alias("_day")
    rows = gold.select(*PLACE, "window_start", "total_sales", "total_items", day)
    in_day = Window.partitionBy(*PLACE, "_day").orderBy("window_start").rangeBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_sales", F.sum("total_sales").over(in_day)).withColumn(
        "_items", F.sum("total_items").over(in_day)
    )
    days = rows.groupBy(*PLACE, "_day").agg(F.sum("total_sales").alias("_ds"), F.sum("total_items").alias("_di"))
    before = Window.partitionBy(*PLACE).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        *[F.col(c).alias(f"_c_{c}") for c in PLACE],
        F.col("_day").alias("_c_day"),
        F.coalesce(F.sum("_ds").over(before), F.lit(0.0)).alias("_prior_sales"),
        F.coalesce(F.sum("_di").over(before), F.lit(0)).alias("_prior_items"),
    )
    cond = F.col("_day") == F.col("_c_day")
    for c in PLACE:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    return local.join(carried, cond, "inner").select(
        *PLACE,
        "window_start",
        "total_sales",
        (F.col("_sales") + F.col("_prior_sales")).alias("running_sales"),
        (F.col("_items") + F.col("_prior_items")).cast("bigint").alias("running_items"),
    )


def sales_trend_rolling_hour(gold: DataFrame, span_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Sales per window start beside the sum over the trailing hour ``(t - 1h, t]``, by time.

    Each trend row is copied into its own hour bucket and the next one, so a
    bucket's window sees every row of the preceding hour and no more.
    """
    trend = gold.groupBy("window_start").agg(F.sum("total_sales").alias("total_sales"))
    t = F.unix_micros("window_start")
    own = F.floor(t / F.lit(span_micros))
    copies = trend.select(
        "window_start",
        "total_sales",
        t.alias("_t"),
        F.explode(F.array(own, own + 1)).alias("_bucket"),
        own.alias("_own"),
    )
    trailing = Window.partitionBy("_bucket").orderBy("_t").rangeBetween(-(span_micros - 1), 0)
    return (
        copies.withColumn("rolling_hour_sales", F.sum("total_sales").over(trailing))
        .filter(F.col("_bucket") == F.col("_own"))
        .select("window_start", "total_sales", "rolling_hour_sales")
    )


def hourly_sales_grid(gold: DataFrame) -> DataFrame:
    """Sales per place and UTC hour over the whole table's span, hours without orders as 0.

    ``hour_index`` counts hours since the epoch and ``x`` hours since the
    first hour of the table. The grid is built per place
    with ``explode`` over the span (no cross join); its size is places times
    hours in the span, bounded by time, not by the number of orders.
    """
    hourly = gold.groupBy(*PLACE, utc_hour("window_start").alias("hour_start")).agg(F.sum("total_sales").alias("y"))
    index = (F.unix_micros("hour_start") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    hourly = hourly.select(*[F.col(c).alias(f"_h_{c}") for c in PLACE], index.alias("_h_index"), "y")
    first = hourly.select(F.min("_h_index")).scalar()
    last = hourly.select(F.max("_h_index")).scalar()
    places = gold.select(*PLACE).distinct()
    grid = places.select(*PLACE, F.explode(F.sequence(first, last)).alias("hour_index"))
    cond = F.col("hour_index") == F.col("_h_index")
    for c in PLACE:
        cond = cond & (F.col(c) == F.col(f"_h_{c}"))
    return grid.join(hourly, cond, "left").select(
        *PLACE,
        "hour_index",
        (F.col("hour_index") - first).cast("double").alias("x"),
        F.coalesce("y", F.lit(0.0)).alias("y"),
    )


def fit_trend_with_daily_profile(grid: DataFrame, season_hours: int = 24) -> tuple[DataFrame, DataFrame]:
    """Least-squares trend per place plus the mean residual per place and hour of the day."""
    fit = grid.groupBy(*PLACE).agg(
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.avg("y").alias("_mean"),
        F.count(F.lit(1)).alias("fitted_hours"),
    ).select(*PLACE, "slope", F.coalesce("_intercept", "_mean").alias("intercept"), "fitted_hours")
    hod = F.pmod(F.col("hour_index"), F.lit(season_hours))
    residual = F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    profile = (
        grid.join(fit, list(PLACE))
        .groupBy(*PLACE, hod.alias("hour_of_day"))
        .agg(F.avg(residual).alias("daily_effect"))
    )
    return fit, profile


def sales_forecast_by_province(gold: DataFrame, horizon_hours: int = 6, season_hours: int = 24) -> DataFrame:
    """Forecast hourly sales per place for the next ``horizon_hours`` hours.

    Each place's hourly series (hours without orders count as zero) gets a
    least-squares linear trend, plus the place's mean residual for that hour
    of the day, so a regular daily rhythm carries into the forecast. Hours of
    the day never seen add nothing. Forecasts below zero are clipped to zero.
    One row per place and future hour, with the fitted slope (per hour) and
    intercept (at the table's first hour), the daily effect used and the
    hours fitted.
    """
    grid = hourly_sales_grid(gold)
    fit, profile = fit_trend_with_daily_profile(grid, season_hours)
    first = grid.select(F.min("hour_index")).scalar()
    last = grid.select(F.max("hour_index")).scalar()
    ahead = (
        fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step"))
        .withColumn("hour_index", last + F.col("step"))
        .withColumn("x", (F.col("hour_index") - first).cast("double"))
    )
    keyed = ahead.withColumn("hour_of_day", F.pmod(F.col("hour_index"), F.lit(season_hours)))
    with_profile = keyed.join(profile, [*PLACE, "hour_of_day"], "left")
    effect = F.coalesce(F.col("daily_effect"), F.lit(0.0))
    value = F.col("intercept") + F.col("slope") * F.col("x") + effect
    return with_profile.select(
        *PLACE,
        F.timestamp_micros(F.col("hour_index") * F.lit(MICROS_PER_HOUR)).alias("forecast_hour"),
        F.greatest(F.lit(0.0), value).alias("forecast_sales"),
        "slope",
        "intercept",
        effect.alias("daily_effect"),
        "fitted_hours",
    )


def forecast_backtest_by_province(gold: DataFrame, holdout_hours: int = 6, season_hours: int = 24) -> DataFrame:
    """Held-out accuracy of the hourly forecast per place.

    The last ``holdout_hours`` hours of the table are held out; the trend and
    daily profile are fitted on the hours before them, exactly as the
    forecast does, and the held-out hours are predicted. ``mae`` is the mean
    absolute error; ``naive_mae`` is that of repeating the same hour one day
    earlier (null when the series is shorter than a day), the usual baseline.
    """
    grid = hourly_sales_grid(gold)
    last = grid.select(F.max("hour_index")).scalar()
    cutoff = last - holdout_hours
    train = grid.filter(F.col("hour_index") <= cutoff)
    test = grid.filter(F.col("hour_index") > cutoff)
    fit, profile = fit_trend_with_daily_profile(train, season_hours)
    hod = F.pmod(F.col("hour_index"), F.lit(season_hours))
    predicted = (
        test.withColumn("hour_of_day", hod)
        .join(fit, list(PLACE))
        .join(profile, [*PLACE, "hour_of_day"], "left")
        .withColumn(
            "forecast",
            F.greatest(
                F.lit(0.0),
                F.col("intercept") + F.col("slope") * F.col("x") + F.coalesce(F.col("daily_effect"), F.lit(0.0)),
            ),
        )
    )
    day_before = grid.select(
        *[F.col(c).alias(f"_p_{c}") for c in PLACE],
        (F.col("hour_index") + season_hours).alias("_p_hour"),
        F.col("y").alias("naive"),
    )
    cond = F.col("hour_index") == F.col("_p_hour")
    for c in PLACE:
        cond = cond & (F.col(c) == F.col(f"_p_{c}"))
    scored = predicted.join(day_before, cond, "left")
    return scored.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("holdout_hours"),
        F.avg(F.abs(F.col("forecast") - F.col("y"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("y"))).alias("naive_mae"),
        F.sum("y").alias("actual_sales"),
        F.sum("forecast").alias("forecast_sales"),
    )
