"""Jobs over the stored tables whose results allow some freedom, checked against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlake.functions.codec import parse_event_time
from orderlake.functions.timeparts import utc_hour
from orderlake.plans import ingest, reports
from orderlake.plans.layers import to_bronze
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.tables import read_table


def test_approx_customers_within_tolerance(spark, data_root):
    for tables in ("sf0.01", "odd"):
        tables_dir = f"{data_root}/{tables}"
        silver = read_table(spark, tables_dir, "silver_orders").filter("timestamp is not null and customer_id is not null")
        exact = {
            (r["h"], r["region"]): (r["n"], r["orders"])
            for r in silver.groupBy(utc_hour("timestamp").alias("h"), "region")
            .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("orders"))
            .collect()
        }
        got = {(r["hour_start"], r["region"]): r for r in reports.approx_customers_by_hour(spark, tables_dir).collect()}
        assert set(got) == set(exact)
        for k, (n, orders) in exact.items():
            approx = got[k]["approx_customers"]
            assert got[k]["orders"] == orders
            assert approx == n if n < 20 else abs(approx - n) <= 0.05 * n


def test_percentiles_are_region_values_near_exact_rank(spark, small_tables):
    silver = read_table(spark, small_tables, "silver_orders")
    values = {}
    for r in silver.select("region", "total_amount").collect():
        values.setdefault(r["region"], []).append(r["total_amount"])
    for r in reports.approx_order_value_percentiles(spark, small_tables).collect():
        ordered = sorted(values[r["region"]])
        n = len(ordered)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == r[col]]
            near = any(abs(rank - exact_rank) <= 0.01 * n for rank in ranks)
            close = abs(r[col] - ordered[exact_rank - 1]) <= 0.05 * abs(ordered[exact_rank - 1])
            assert ranks and (near or close)


def test_published_messages_parse_back_to_silver(spark, small_tables):
    published = ingest.publish_order_messages(spark, small_tables)
    assert published.filter(F.col("key").isNotNull()).count() == 0
    records = published.select(
        F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    back = to_bronze(records).withColumn("timestamp", parse_event_time("timestamp")).select(*ORDER_COLUMNS)
    silver = read_table(spark, small_tables, "silver_orders").select(*ORDER_COLUMNS)
    assert back.exceptAll(silver).count() == 0 and silver.exceptAll(back).count() == 0


def test_raw_bronze_keeps_payload_text_and_topic_position(spark, small_tables):
    raw = ingest.bronze_ingest_keep_raw(spark, small_tables)
    messages = read_table(spark, small_tables, "order_messages")
    expected = messages.select(
        F.col("value").cast("string").alias("raw_json"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    )
    got = raw.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    parsed = raw.select(*ORDER_COLUMNS)
    plain = ingest.bronze_ingest(spark, small_tables)
    assert parsed.exceptAll(plain).count() == 0 and plain.exceptAll(parsed).count() == 0


def test_dimension_dedup_keeps_one_whole_row_per_id(spark, data_root):
    for tables in ("sf0.01", "odd"):
        tables_dir = f"{data_root}/{tables}"
        for job, table, key in (
            (reports.customer_dim_dedup, "customer_dim", "customer_id"),
            (reports.product_dim_dedup, "product_dim", "product_id"),
        ):
            source = read_table(spark, tables_dir, table)
            first = job(spark, tables_dir)
            rows = first.collect()
            assert len(rows) == len({r[key] for r in rows}) == source.select(key).distinct().count()
            assert first.select(*source.columns).exceptAll(source).count() == 0
            assert sorted(map(tuple, job(spark, tables_dir).collect()), key=repr) == sorted(map(tuple, rows), key=repr)
