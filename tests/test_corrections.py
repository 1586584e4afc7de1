"""Backfilled gaps, the order funnel, column profiles, the star schema and visits, by other ways of counting."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.operators.customers import shopping_sessions
from orderlake.operators.profile import column_profile
from orderlake.plans import ingest, reports
from orderlake.schemas import BRONZE_SCHEMA, ORDER_COLUMNS
from tests.compare import normalize, same_rows
from tests.helpers import T0, scratch, silver_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_backfill_closes_gaps_once(spark, data_root, tables):
    tables_dir, work = f"{data_root}/{tables}", scratch()
    archived = normalize(ingest.archive_replay_bronze(spark, tables_dir).filter("order_id is not null").collect())
    bronze = normalize(spark.read.parquet(f"{tables_dir}/order_events.parquet").select(*ORDER_COLUMNS).collect())
    first = normalize(ingest.bronze_gap_backfill(spark, tables_dir, work).collect())
    assert first == Counter(set(archived) - set(bronze)) and first
    assert ingest.bronze_gap_backfill(spark, tables_dir, work).isEmpty()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_funnel_adds_up_and_agrees_with_the_layers(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    records = Counter()
    for r in reports.order_funnel_by_day(spark, tables_dir).collect():
        records[r.outcome] += r.records
    layers = scratch()
    ingest.medallion_run(spark, tables_dir, work_dir=layers)
    silver = spark.read.parquet(f"{layers}/tables/silver")
    assert records.total() == spark.read.parquet(f"{tables_dir}/order_messages.parquet").count()
    assert records["malformed"] == ingest.malformed_message_quarantine(spark, tables_dir).count()
    assert records["no_event_time"] == silver.filter("timestamp is null").count()
    assert records["no_event_time"] + records["open_window"] + records["in_gold"] == silver.count()
    latest = silver.agg(F.max("timestamp")).first()[0]
    closed = silver.filter(F.date_trunc("minute", "timestamp") <= F.lit(latest - dt.timedelta(minutes=2)))
    assert records["in_gold"] == closed.count()


def test_profile_of_odd_columns(spark):
    rows = [("a", 0.0, T0), ("a", -0.0, None), ("b", float("nan"), T0), (" \u2003", None, T0), ("", float("nan"), T0), (None, 5.0, None), ("b", 0.0, T0)]
    found = column_profile(spark.createDataFrame(rows, "t string, `n.x` double, at timestamp")).collect()
    assert {r.column_name: tuple(r)[1:] for r in found} == {
        "t": (1, 2, 4, "a", 2, None, None),
        "n.x": (1, 0, 3, None, 3, 0.0, 5.0),
        "at": (2, 0, 1, None, 5, None, None),
    }
    none = column_profile(spark.createDataFrame([], BRONZE_SCHEMA)).collect()
    assert len(none) == 17 and {tuple(r)[1:] for r in none} == {(0, 0, 0, None, 0, None, None)}


def test_star_schema_keeps_every_order(spark, data_root):
    work, tables_dir = scratch(), f"{data_root}/odd"
    rows = ingest.warehouse_star_schema(spark, tables_dir, work)
    silver = spark.read.parquet(f"{tables_dir}/silver_orders.parquet")
    plain = ("order_id", "customer_id", "product_id", "region", "city_province", "quantity", "total_amount")
    assert same_rows(rows.select(*plain).collect(), silver.select(*plain).collect())
    for key, ids in (("customer_key", ["customer_id"]), ("product_key", ["product_id"]), ("place_key", ["region", "city_province"])):
        pairs = rows.select(key, *ids).distinct()
        assert pairs.count() == pairs.select(key).distinct().count() == pairs.select(*ids).distinct().count()
        dimension = spark.read.parquet(f"{work}/{key.removesuffix('_key')}")
        assert dimension.count() == dimension.select(key).distinct().count() == dimension.select(*ids).distinct().count()


def test_visits_across_runs(spark):
    minutes = [0, 30, 61, 61, 90, 200]
    orders = [{"customer_id": c, "order_id": f"{c}{i}", "timestamp": T0 + dt.timedelta(minutes=m), "quantity": 1} for c in "ab" for i, m in enumerate(minutes)]
    rows = shopping_sessions(silver_rows(spark, orders)).collect()
    assert sorted((r.customer_id, r.orders) for r in rows) == [(c, n) for c in "ab" for n in (1, 2, 3)]
