"""What orders tell about customers: missing dimension rows, scores and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ordered import count_below, latest_mark, with_previous
from orderlake.schemas import ARRIVAL_ORDER, CUSTOMER_SCHEMA
from orderlake.session import shared_dir


def add_missing_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The customer dimension with one more row for each customer that only orders know.

    Existing rows stay as they are, repeated ones included. A new row has the
    address and coordinates of the customer's latest order (by arrival) that has
    both a region and a province, and nulls where there is none.
    """
    place = ("region", "city_province", "latitude", "longitude")
    complete = F.col("region").isNotNull() & F.col("city_province").isNotNull()
    latest = F.max(F.when(complete, F.struct(*ARRIVAL_ORDER, *place))).alias("latest")
    ordering = orders.filter("customer_id is not null").groupBy("customer_id").agg(latest)
    known = customers.select("customer_id").distinct()
    unknown = ordering.join(known, "customer_id", "left_anti").select("customer_id", *[F.col(f"latest.{c}").alias(c) for c in place])
    names = CUSTOMER_SCHEMA.fieldNames()
    return customers.select(*names).unionByName(unknown, allowMissingColumns=True).select(*names)


def _score(customers: DataFrame, value: Column, levels: int) -> Column:
    """``1 + floor(levels * L / N)``, with L of the N customers below this one.

    Equal values are counted together first. Each level then has one smallest
    value, and these few limits, at most ``levels``, score every customer without a join.
    """
    below = count_below(customers.select(value.alias("value")), "value")
    total = customers.select(F.count(F.lit(1))).scalar()
    levelled = below.select("value", F.floor(levels * F.col("below") / total).cast("int").alias("level"))
    limits = levelled.groupBy("level").agg(F.min("value").alias("least")).orderBy("level").collect()
    return F.greatest(F.lit(1), *[F.when(value >= F.lit(row.least), 1 + row.level) for row in limits], F.lit(1))


def rfm_scores(silver: DataFrame, levels: int = 5) -> DataFrame:
    """How recently, how often and for how much each customer ordered, each scored from 1 to ``levels``.

    Scores are exact shares of all customers: equal values get equal scores. A
    customer without any order time counts as the least recent.
    """
    shared_dir(silver.sparkSession)
    customers = (
        silver.filter("customer_id is not null")
        .groupBy("customer_id")
        .agg(F.max("timestamp").alias("last_order_time"), F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_sales"))
        .checkpoint()
    )
    measures = {
        "recency_score": F.coalesce(F.unix_micros("last_order_time"), F.lit(-(2**63))),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("total_sales"),
    }
    return customers.select("*", *[_score(customers, value, levels).alias(name) for name, value in measures.items()])


def retention_cohorts(silver: DataFrame) -> DataFrame:
    """By day of the first order: how many of its customers ordered again on each later day.

    A customer's order days are gathered in one set (a few bytes a day), so
    orders are shuffled once, by customer, and combined before that.
    """
    dated = silver.filter("customer_id is not null and timestamp is not null").select("customer_id", F.to_date("timestamp").alias("day"))
    days = dated.groupBy("customer_id").agg(F.min("day").alias("cohort_date"), F.collect_set("day").alias("days"))
    active = days.select("cohort_date", F.explode("days").alias("day")).select("cohort_date", F.date_diff("day", "cohort_date").alias("days_since"))
    counts = active.groupBy("cohort_date", "days_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.filter("days_since = 0").select(F.col("cohort_date").alias("_cohort"), F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, F.col("cohort_date") == F.col("_cohort")).select(
        "cohort_date", "days_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    )


def shopping_sessions(silver: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Orders that a customer places in one visit: with at most ``pause_minutes`` from one to the next.

    Orders are compared with the one before in sorted runs, so a customer with
    very many orders is spread over tasks.
    """
    columns = ["customer_id", "timestamp", "order_id", "product_id", "total_amount", "quantity"]
    orders = silver.filter("customer_id is not null and timestamp is not null").select(*columns)
    paired = with_previous(orders, ["customer_id"], ["timestamp", "order_id"], ["timestamp"])
    pause = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    begins = ~F.col("has_prev") | (pause > pause_minutes * 60_000_000)
    visits = latest_mark(paired, ["customer_id", "timestamp", "order_id"], begins, "timestamp", "session_start")
    return visits.groupBy("customer_id", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("product_id").alias("products"),
        F.sum("total_amount").alias("total_sales"),
        F.sum("quantity").alias("total_items"),
    )
