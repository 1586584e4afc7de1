"""Denormalise orders from the customer and product dimensions.

Each dimension is first reduced to one row per key, so a repeated key can
neither multiply orders nor mix columns of different copies. The lookups are
left joins: a missing key gives nulls and the order stays. Both accept a
batch or a streaming order side (stream-static joins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import hot_key_lists, salted_join
from orderlake.schemas import ORDER_COLUMNS


def dedup_dimension(dim: DataFrame, key: str) -> DataFrame:
    """One whole row per ``key``, the same row on every run.

    Among a key's copies the smallest row wins, compared column by column
    (nulls first). The choice depends only on the values, not on file order,
    and is made with a map-side ``min`` over a struct.
    """
    rest = [c for c in dim.columns if c != key]
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("_row")
    return dim.groupBy(key).agg(best).select(key, *[F.col(f"_row.{c}").alias(c) for c in rest])


def lookup(orders: DataFrame, dim: DataFrame, key: str, dim_key: str, hot: DataFrame | None = None) -> DataFrame:
    """Left join of orders to a dimension with one row per key.

    Batch orders go through ``salted_join``, so a customer or product with a
    large share of the orders is spread over many tasks. A streaming order
    side is joined directly (stream-static join): its key counts are unknown
    until the stream has run. ``hot`` passes the orders' hot keys where they are known.
    """
    if orders.isStreaming:
        return orders.join(dim, orders[key] == dim[dim_key], "left")
    return salted_join(orders, dim, [(key, dim_key)], "left", hot=hot)


def enrich_customer(orders: DataFrame, customers: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Replace region, province and coordinates with the customer's, by ``customer_id``.

    Only the looked-up columns are deduplicated and shuffled; the four values
    still come from one dimension row, the same for every order.
    """
    used = customers.select("customer_id", "region", "city_province", "latitude", "longitude")
    dim = dedup_dimension(used, "customer_id").select(
        F.col("customer_id").alias("_cust_id"),
        F.col("region").alias("_c_region"),
        F.col("city_province").alias("_c_province"),
        F.col("latitude").alias("_c_lat"),
        F.col("longitude").alias("_c_lon"),
    )
    joined = lookup(orders, dim, "customer_id", "_cust_id", hot)
    return (
        joined.withColumn("region", F.col("_c_region"))
        .withColumn("city_province", F.col("_c_province"))
        .withColumn("latitude", F.col("_c_lat"))
        .withColumn("longitude", F.col("_c_lon"))
        .drop("_cust_id", "_c_region", "_c_province", "_c_lat", "_c_lon")
    )


def enrich_product(orders: DataFrame, products: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Replace category and price with the product's, by ``product_id``; price becomes double."""
    used = products.select("product_id", "category", "price")
    dim = dedup_dimension(used, "product_id").select(
        F.col("product_id").alias("_prod_id"),
        F.col("category").alias("_p_category"),
        F.col("price").cast("double").alias("_p_price"),
    )
    joined = lookup(orders, dim, "product_id", "_prod_id", hot)
    return (
        joined.withColumn("category", F.col("_p_category"))
        .withColumn("price", F.col("_p_price"))
        .drop("_prod_id", "_p_category", "_p_price")
    )


def assemble_order_event(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The 14-field order event from order facts and the two lookups.

    The facts supply id, time, customer, product, quantity, payment method and
    status; the customer supplies geography, the product category and price;
    ``total_amount`` is price x quantity. Columns in ``keep`` follow the 14.
    """
    hot = [None, None] if facts.isStreaming else hot_key_lists(facts, ["customer_id", "product_id"])
    enriched = enrich_product(enrich_customer(facts, customers, hot[0]), products, hot[1])
    enriched = enriched.withColumn("total_amount", F.col("price") * F.col("quantity"))
    return enriched.select(*ORDER_COLUMNS, *keep)
