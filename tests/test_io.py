"""Archive files, CSV dimensions and topic options: write, read back, compare."""

from __future__ import annotations

import os
from tests.helpers import order_payload, scratch


def test_archive_backfill_keeps_first_copy_by_file_and_line(spark):
    from orderlake.plans.ingest import archive_backfill_silver

    # Made-up archive lines: a redelivered record, a truncated line, blank lines and
    # a record that first arrived without a region.
    lines = [
        ("f2.jsonl", 1, order_payload(order_id="a", price=2)),
        ("f1.jsonl", 2, order_payload(order_id="a", price=1)),
        ("f1.jsonl", 3, '{"order_id": "b", "pri'),
        ("f1.jsonl", 4, "   "),
        ("f1.jsonl", 5, order_payload(order_id="c", region=None)),
        ("f2.jsonl", 2, order_payload(order_id="c")),
        ("f2.jsonl", 3, ""),
        ("f3.jsonl", 1, order_payload(order_id="d", quantity=None, price="7")),
    ]
    tables = scratch()
    spark.createDataFrame(lines, "file_name string, line_number int, line string").write.parquet(
        f"{tables}/order_archive.parquet"
    )
    rows = {r["order_id"]: r for r in archive_backfill_silver(spark, tables).collect()}
    assert set(rows) == {"a", "d"}
    assert rows["a"]["price"] == 1.0
    assert (rows["d"]["price"], rows["d"]["quantity"], rows["d"]["total_amount"]) == (0.0, 1, 0.0)
