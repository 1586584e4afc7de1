"""Sales breakdowns over silver: by category, payment, status, place, time and customer.

Every breakdown is a grouped aggregate, so Spark sums on the map side before
the shuffle; a province with a third of the orders adds one partial row per
input partition, not a third of the data to one task. Strings are grouped
exactly as stored, and null is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timeparts import utc_date, utc_hour, utc_hour_of_day
from orderlake.operators.metrics import share
from orderlake.operators.ordered import top_k_per_group

def _order_count() -> Column:
    return F.count(F.lit(1)).alias("order_count")


def _total_sales() -> Column:
    return F.sum("total_amount").alias("total_sales")


def _total_items() -> Column:
    return F.sum("quantity").cast("bigint").alias("total_items")


def _timed(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("timestamp").isNotNull())


def revenue_by_category(silver: DataFrame) -> DataFrame:
    return silver.groupBy("category").agg(_order_count(), _total_sales(), _total_items())


def revenue_by_region_category(silver: DataFrame) -> DataFrame:
    return silver.groupBy("region", "category").agg(_order_count(), _total_sales(), _total_items())


def payment_method_mix(silver: DataFrame) -> DataFrame:
    """Orders and revenue per payment method, with each one's share of all orders and revenue."""
    all_orders = silver.select(F.count(F.lit(1))).scalar()
    all_sales = silver.select(F.sum("total_amount")).scalar()
    return (
        silver.groupBy("payment_method")
        .agg(_order_count(), _total_sales())
        .select(
            "payment_method",
            "order_count",
            "total_sales",
            share(F.col("order_count").cast("double"), all_orders.cast("double")).alias("order_share"),
            share(F.col("total_sales"), all_sales).alias("sales_share"),
        )
    )


def delivery_status_breakdown(silver: DataFrame) -> DataFrame:
    """Orders and revenue per delivery status; cancelled and returned orders included."""
    all_orders = silver.select(F.count(F.lit(1))).scalar()
    return (
        silver.groupBy("delivery_status")
        .agg(_order_count(), _total_sales())
        .select(
            "delivery_status",
            "order_count",
            "total_sales",
            share(F.col("order_count").cast("double"), all_orders.cast("double")).alias("order_share"),
        )
    )


# Statuses whose orders did not end in a sale, though gold counts them as sales.
NON_SALE_STATUSES = ("cancelled", "returned")


def net_revenue_by_region(silver: DataFrame, excluded: tuple[str, ...] = NON_SALE_STATUSES) -> DataFrame:
    """Gross revenue per region beside revenue without cancelled and returned orders."""
    is_excluded = F.col("delivery_status").isin(*excluded)
    return (
        silver.groupBy("region")
        .agg(
            F.sum("total_amount").alias("gross_sales"),
            F.coalesce(F.sum(F.when(is_excluded, F.col("total_amount"))), F.lit(0.0)).alias("excluded_sales"),
        )
        .withColumn("net_sales", F.col("gross_sales") - F.col("excluded_sales"))
    )


def customers_per_province(silver: DataFrame) -> DataFrame:
    """Distinct ordering customers and orders per place."""
    return silver.groupBy("region", "city_province").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders")
    )


def daily_sales_by_province(silver: DataFrame) -> DataFrame:
    return (
        _timed(silver)
        .groupBy(utc_date("timestamp").alias("order_date"), "region", "city_province")
        .agg(_order_count(), _total_sales(), _total_items())
    )


def sales_by_hour_of_day(silver: DataFrame) -> DataFrame:
    """The daily profile: each UTC hour of the day pooled over all dates."""
    return _timed(silver).groupBy(utc_hour_of_day("timestamp").alias("hour_of_day")).agg(
        _order_count(), _total_sales(), _total_items()
    )


def average_order_value_by_hour(silver: DataFrame) -> DataFrame:
    return (
        _timed(silver)
        .groupBy(utc_hour("timestamp").alias("hour_start"))
        .agg(_order_count(), _total_sales())
        .withColumn("avg_order_value", F.col("total_sales") / F.col("order_count"))
    )


def hourly_sales_by_region(silver: DataFrame, duration: str = "1 hour") -> DataFrame:
    """The gold aggregation with an hour window and region only, plus an order count."""
    return (
        silver.groupBy(F.window("timestamp", duration).alias("w"), "region")
        .agg(_order_count(), _total_sales(), _total_items())
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "region",
            "order_count",
            "total_sales",
            "total_items",
        )
    )


def sales_rollup_region_province(silver: DataFrame) -> DataFrame:
    """Per place, per region subtotal (province null) and a grand total (both null)."""
    return silver.rollup("region", "city_province").agg(_order_count(), _total_sales(), _total_items())


def approx_customers_by_hour(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per UTC hour and region, from mergeable HLL sketches.

    A sketch is a fixed-size, mergeable state, so the same figure can be kept
    by a stream or combined across partitions. At ``lg_config_k=14`` the
    relative error is about 0.8%, and small counts are exact (the sketch keeps
    a list of hashes until it fills). Sketches skip empty text, so ids are prefixed.
    """
    rows = silver.filter(F.col("timestamp").isNotNull() & F.col("customer_id").isNotNull())
    return (
        rows.groupBy(utc_hour("timestamp").alias("hour_start"), "region")
        .agg(F.hll_sketch_agg(F.concat(F.lit("k"), "customer_id"), lg_config_k).alias("_sketch"), F.count(F.lit(1)).alias("orders"))
        .select(
            "hour_start",
            "region",
            F.hll_sketch_estimate("_sketch").cast("double").alias("approx_customers"),
            "orders",
        )
    )


def approx_order_value_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per region (rank error ~1/accuracy)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("region")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("region", "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def customer_order_summary(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _order_count(),
            _total_sales(),
            _total_items(),
            F.min("timestamp").alias("first_order_time"),
            F.max("timestamp").alias("last_order_time"),
        )
    )


def repeat_customer_rate(silver: DataFrame) -> DataFrame:
    """Customers, how many ordered twice or more, and that fraction."""
    per_customer = (
        silver.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("n") >= 2, True)).alias("repeat_customers"),
    ).withColumn(
        "repeat_rate", share(F.col("repeat_customers").cast("double"), F.col("customers").cast("double"))
    )


def new_customers_per_day(silver: DataFrame) -> DataFrame:
    """Customers by the UTC day of their first timed order."""
    firsts = (
        silver.filter(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("timestamp").alias("first_time"))
    )
    return firsts.groupBy(utc_date("first_time").alias("order_date")).agg(F.count(F.lit(1)).alias("new_customers"))


def top_customers_by_revenue(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest revenue; ties by id. Spark keeps a top-k per partition."""
    per_customer = (
        silver.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_order_count(), _total_sales(), _total_items())
    )
    ranked = top_k_per_group(
        per_customer,
        groups=[],
        order=[F.col("total_sales").desc(), F.col("customer_id").asc()],
        k=k,
        tie_key=["customer_id"],
    )
    return ranked.select("rank", "customer_id", "order_count", "total_sales", "total_items")


def top_products_by_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue within each category; ties by id."""
    per_product = (
        silver.filter(F.col("category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(_order_count(), _total_sales(), _total_items())
    )
    ranked = top_k_per_group(
        per_product,
        groups=["category"],
        order=[F.col("total_sales").desc(), F.col("product_id").asc()],
        k=k,
        tie_key=["product_id"],
    )
    return ranked.select("category", "rank", "product_id", "order_count", "total_sales", "total_items")
