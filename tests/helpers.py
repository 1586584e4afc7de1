"""Small builders for hand-made test input."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, TOPIC_RECORD_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

# A made-up order in the shape producers send.
BASE_ORDER = {
    "order_id": "o1",
    "timestamp": "2024-01-01T00:00:10+00:00",
    "customer_id": "c1",
    "product_id": "p1",
    "category": "Laptop",
    "price": 100000,
    "quantity": 2,
    "total_amount": 200000,
    "payment_method": "cash_on_delivery",
    "region": "Miền Bắc",
    "city_province": "Hà Nội",
    "latitude": 21.0,
    "longitude": 105.9,
    "delivery_status": "delivered",
}


def order_payload(**changes) -> str:
    order = dict(BASE_ORDER)
    for k, v in changes.items():
        if v is ...:
            order.pop(k, None)
        else:
            order[k] = v
    return json.dumps(order)


def topic_records(spark: SparkSession, payloads, topic: str = "orders", partition: int = 0, start: int = 0) -> DataFrame:
    """Topic records with consecutive offsets and one-second broker times; a payload may be None or bytes."""
    rows = []
    for i, p in enumerate(payloads):
        value = p if isinstance(p, (bytes, type(None))) else p.encode("utf-8")
        rows.append((None, value, topic, partition, start + i, T0 + dt.timedelta(seconds=start + i), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def bronze_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Bronze rows from partial dicts; missing fields are null."""
    names = BRONZE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], BRONZE_SCHEMA)


def silver_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = SILVER_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SILVER_SCHEMA)


def scratch(prefix: str = "orderlake-case-") -> str:
    return tempfile.mkdtemp(prefix=prefix)


def write_in_order(df_parts: list[DataFrame], folder: str) -> list[str]:
    """Append each part as one new file in ``folder``, with increasing modification times."""
    written = []
    offset = len(os.listdir(folder)) if os.path.isdir(folder) else 0
    for i, part in enumerate(df_parts, start=offset):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        part.coalesce(1).write.mode("append").parquet(folder)
        new = sorted(f for f in set(os.listdir(folder)) - before if f.endswith(".parquet"))
        stamp = 1_700_000_000 + i * 100
        for f in new:
            os.utime(os.path.join(folder, f), (stamp, stamp))
            written.append(os.path.join(folder, f))
    return written
