"""The command-line runner."""

from __future__ import annotations

from orderlake.__main__ import available_jobs, main
from tests.helpers import scratch


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"medallion_run", "revenue_by_category", "silver_cleanse", "sales_forecast_by_province"} <= set(jobs)


def test_run_writes_the_result(spark, tiny_tables):
    out = f"{scratch()}/rev"
    assert main(["run", "revenue_by_category", "--tables", tiny_tables, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["category", "order_count", "total_sales", "total_items"]
