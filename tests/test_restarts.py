"""Streams over both table layouts, resumed jobs, replayed batches and failing stages."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from orderlake.plans import ingest
from tests.compare import normalize
from tests.helpers import  scratch

STREAMED = [
    "bronze_ingest",
    "bronze_ingest_keep_raw",
    "silver_cleanse",
    "silver_cleanse_bounded_dedup",
    "gold_closed_windows",
    "bronze_to_gold",
    "medallion_run",
    "topic_archive_jsonl",
    "publish_order_messages",
    "malformed_message_quarantine",
    "order_latest_status",
]


@pytest.fixture(scope="module")
def folder_tables(spark, tiny_tables):
    """The smallest tables, each stored as a folder of part files."""
    root = scratch()
    for name in ("order_messages", "order_events", "silver_orders"):
        spark.read.parquet(f"{tiny_tables}/{name}.parquet").coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", STREAMED)
def test_file_and_folder_tables_give_the_same_rows(spark, tiny_tables, folder_tables, name):
    job = getattr(ingest, name)
    one, many = job(spark, tiny_tables).collect(), job(spark, folder_tables).collect()
    assert one
    if name == "silver_cleanse_bounded_dedup":  # any copy of an order may stay
        assert len(one) == len(many)
    else:
        assert normalize(one) == normalize(many)


def test_a_job_resumes_in_its_work_dir(spark, folder_tables):
    root, work = scratch(), scratch()
    rows = spark.read.parquet(f"{folder_tables}/order_messages.parquet").orderBy("partition", "offset").limit(40)
    first, later = rows.limit(30), rows.offset(30)
    first.coalesce(1).write.mode("append").parquet(f"{root}/order_messages.parquet")
    counts = [ingest.bronze_ingest(spark, root, work_dir=work).count() for _ in range(2)]
    later.coalesce(1).write.mode("append").parquet(f"{root}/order_messages.parquet")
    assert [*counts, ingest.bronze_ingest(spark, root, work_dir=work).count()] == [30, 30, 40]
