"""Physical plans of the batch jobs keep the shapes that scale.

No job pairs every row with every row (cartesian product, nested-loop
join), and none runs a row-at-a-time Python function. Python runs only
where a job needs it, vectorised, on distinct values.
"""

from __future__ import annotations

import inspect

import pytest

from orderlake.plans import reports

BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
)
ARROW_PYTHON_ALLOWED = {"province_spelling_variants"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_pairwise_join_or_row_python(spark, tiny_tables, name):
    plan = _plan(getattr(reports, name)(spark, tiny_tables))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in ARROW_PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan


def test_scans_read_only_the_columns_a_report_needs(spark, tiny_tables):
    plan = _plan(reports.revenue_by_category(spark, tiny_tables))
    assert "ReadSchema: struct<category:string,quantity:int,total_amount:double>" in plan


def test_enrichment_reads_each_dimension_once(spark, tiny_tables):
    df = reports.enrich_order_events(spark, tiny_tables)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    read = {name: sum(f"{name}.parquet" in line for line in scans) for name in ("customer_dim", "product_dim", "order_events")}
    assert read["customer_dim"] == read["product_dim"] == 1
    assert read["order_events"] <= 3
