"""The chained streams over stored tables: restarts write nothing twice."""

from __future__ import annotations

import json
import math
from collections import Counter

from orderlake.operators.enrich import enrich_customer
from orderlake.plans.layers import to_bronze
from orderlake.schemas import BRONZE_SCHEMA, CUSTOMER_SCHEMA
from orderlake.sources.tables import read_table, table_stream_scan
from tests.compare import same_rows
from tests.helpers import scratch, write_in_order


def test_enrichment_accepts_a_streaming_order_side(spark, tiny_tables):
    events = f"{scratch()}/events"
    write_in_order([read_table(spark, tiny_tables, "order_events")], events)
    customers = read_table(spark, tiny_tables, "customer_dim").select(*CUSTOMER_SCHEMA.fieldNames())
    stream = enrich_customer(table_stream_scan(spark, events, BRONZE_SCHEMA), customers)
    q = stream.writeStream.format("memory").queryName("enriched_orders").trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = spark.table("enriched_orders").collect()
    batch = enrich_customer(read_table(spark, tiny_tables, "order_events"), customers).collect()
    assert same_rows(streamed, batch)


def test_to_bronze_keeps_every_record(spark, tiny_tables):
    messages = read_table(spark, tiny_tables, "order_messages")
    assert to_bronze(messages).count() == messages.count()


_FIELD_TYPES = {
    "order_id": str, "timestamp": str, "customer_id": str, "product_id": str, "category": str,
    "price": float, "quantity": int, "total_amount": float, "payment_method": str, "region": str,
    "city_province": str, "latitude": float, "longitude": float, "delivery_status": str,
}


def _parse_by_hand(value: bytes | None):
    """The bronze parsing rules, written out in plain Python for comparison."""
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    if text.startswith("﻿"):
        return "either"
    try:
        obj = json.loads(text)
    except ValueError:
        return tuple([None] * len(_FIELD_TYPES))
    if not isinstance(obj, dict):
        return tuple([None] * len(_FIELD_TYPES))
    out = []
    for name, kind in _FIELD_TYPES.items():
        v = obj.get(name)
        if isinstance(v, bool) or v is None:
            out.append(None)
        elif kind is str:
            out.append(v if isinstance(v, str) else None)
        elif kind is float:
            out.append(float(v) if isinstance(v, (int, float)) else None)
        else:
            out.append(v if isinstance(v, int) and -(2**31) <= v < 2**31 else None)
    return tuple(out)


def test_bronze_ingest_matches_hand_parsing(spark, small_tables):
    from orderlake.plans.ingest import bronze_ingest

    expected = [_parse_by_hand(r["value"]) for r in read_table(spark, small_tables, "order_messages").collect()]
    expected = [e if e is not None else tuple([None] * len(_FIELD_TYPES)) for e in expected]
    either = sum(1 for e in expected if e == "either")
    got = [tuple(r) for r in bronze_ingest(spark, small_tables).collect()]

    def key(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)

    want = Counter(key(e) for e in expected if e != "either")
    have = Counter(key(g) for g in got)
    missing = want - have
    assert not missing, list(missing)[:3]
    assert sum((have - want).values()) == either


def test_silver_and_quarantine_split_bronze_exactly(spark, data_root):
    from orderlake.plans.ingest import silver_cleanse, silver_reject_quarantine

    for tables in ("sf0.01", "odd"):
        tables_dir = f"{data_root}/{tables}"
        bronze = read_table(spark, tables_dir, "order_events").count()
        kept = silver_cleanse(spark, tables_dir).count()
        rejected = silver_reject_quarantine(spark, tables_dir)
        assert kept + rejected.count() == bronze
        assert rejected.select("kafka_partition", "kafka_offset").distinct().count() == rejected.count()


def test_archive_replay_matches_hand_parsing(spark, small_tables):
    from orderlake.plans.ingest import archive_replay_bronze

    lines = [r["line"] for r in read_table(spark, small_tables, "order_archive").collect()]
    expected = Counter(_parse_by_hand(line.encode("utf-8")) for line in lines if line.strip())
    expected.pop("either", None)
    got = Counter(tuple(r) for r in archive_replay_bronze(spark, small_tables).collect())

    def clean(c):
        return Counter({tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in k): n for k, n in c.items()})

    assert clean(got) == clean(expected)
