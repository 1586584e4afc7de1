"""Order-insensitive comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

import orderlake

SQL_DIR = Path(orderlake.__file__).parent / "plans" / "sql"

TABLES = (
    "order_messages",
    "order_events",
    "silver_orders",
    "sales_windows",
    "customer_dim",
    "product_dim",
    "order_archive",
)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.10g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{float(v):.10g}"))
    if hasattr(v, "__float__") and not isinstance(v, (str, bytes)):
        return ("num", float(f"{float(v):.10g}"))
    return ("v", v)


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(ref_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={sum(a.values())} reference={sum(b.values())} only_spark={only_a} only_reference={only_b}"


def same_rows(spark_rows, ref_rows) -> bool:
    return normalize(spark_rows) == normalize(ref_rows)
