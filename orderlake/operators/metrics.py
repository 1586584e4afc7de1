"""Dashboard numbers over the gold and silver tables.

Totals, items and active provinces come from gold. Average order value and
the map come from silver, because gold keeps neither an order count nor
coordinates. Shares divide by a scalar subquery, never through a join or a
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share(part: Column, whole: Column) -> Column:
    """``part / whole``, null when the whole is 0 or null."""
    return F.try_divide(part, F.when(whole != 0, whole))


def total_revenue(gold: DataFrame) -> DataFrame:
    """Overall sales revenue; null when gold is empty."""
    return gold.agg(F.sum("total_sales").cast("double").alias("total_sales"))


def total_items_sold(gold: DataFrame) -> DataFrame:
    """Overall units sold as a 64-bit integer; null when gold is empty."""
    return gold.agg(F.sum("total_items").cast("bigint").alias("total_items"))


def active_provinces(gold: DataFrame) -> DataFrame:
    """Distinct provinces with an order, spellings compared exactly; 0 when empty."""
    return gold.agg(F.count_distinct("city_province").cast("bigint").alias("active_provinces"))


def average_order_value(silver: DataFrame) -> DataFrame:
    """Mean order total over every silver row; null when there are none."""
    return silver.agg(F.avg("total_amount").cast("double").alias("avg_order_value"))


def dashboard_kpis(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """The KPI row in one result; the four figures come from separately stored layers."""
    aov = silver.select(F.avg("total_amount")).scalar()
    return gold.agg(
        F.sum("total_sales").cast("double").alias("total_sales"),
        aov.cast("double").alias("avg_order_value"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        F.count_distinct("city_province").cast("bigint").alias("active_provinces"),
    )


def revenue_by_province(silver: DataFrame) -> DataFrame:
    """Map data: revenue per place with the place's coordinates (one pair per province)."""
    return silver.groupBy("region", "city_province").agg(
        F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"),
        F.sum("total_amount").alias("total_sales"),
    )


def sales_trend(gold: DataFrame) -> DataFrame:
    """Sales per window across all places, in time order; empty minutes have no row."""
    return (
        gold.groupBy("window_start", "window_end")
        .agg(F.sum("total_sales").alias("total_sales"))
        .orderBy("window_start")
    )


def regional_share(gold: DataFrame) -> DataFrame:
    """Each region's sales and items and its fraction of the overall sums."""
    all_sales = gold.select(F.sum("total_sales")).scalar()
    all_items = gold.select(F.sum("total_items")).scalar()
    return (
        gold.groupBy("region")
        .agg(F.sum("total_sales").alias("total_sales"), F.sum("total_items").cast("bigint").alias("total_items"))
        .select(
            "region",
            "total_sales",
            "total_items",
            share(F.col("total_sales"), all_sales).alias("sales_share"),
            share(F.col("total_items").cast("double"), all_items.cast("double")).alias("items_share"),
        )
    )
