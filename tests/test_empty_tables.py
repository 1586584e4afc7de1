"""Every job runs on tables that exist but hold no rows."""

from __future__ import annotations

import pytest

from orderlake.__main__ import available_jobs
from orderlake.schemas import BRONZE_SCHEMA, TABLE_SCHEMAS
from tests.helpers import scratch

JOBS = available_jobs()
ONE_ROW_EVEN_WHEN_EMPTY = {
    "total_revenue",
    "total_items_sold",
    "active_provinces",
    "average_order_value",
    "dashboard_kpis",
    "repeat_customer_rate",
}


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = scratch("orderlake-empty-")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    rows = JOBS[name](spark, empty_tables).collect()
    per_column = len(BRONZE_SCHEMA) if name == "bronze_column_profile" else 0
    assert len(rows) == (1 if name in ONE_ROW_EVEN_WHEN_EMPTY else per_column)
