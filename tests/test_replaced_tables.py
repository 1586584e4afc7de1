"""Tables that a job replaces as a whole, and jobs that publish to a broker."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import functions as F

from orderlake.plans import ingest, reports
from orderlake.plans.layers import to_bronze
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.replace import replace_table, restore_table
from tests.compare import diff, same_rows
from tests.helpers import scratch, topic_records


def numbers(spark, path):
    return sorted(r.id for r in spark.read.parquet(path).collect())


def test_a_table_is_replaced_whole_or_not_at_all(spark):
    path = f"{scratch()}/table"
    replace_table(spark, path, lambda folder: spark.range(3).write.parquet(folder))
    more = spark.read.parquet(path).unionByName(spark.range(5, 7))
    replace_table(spark, path, lambda folder: more.write.parquet(folder))
    assert numbers(spark, path) == [0, 1, 2, 5, 6]

    def fail(folder):
        spark.range(1).write.parquet(folder)
        raise ValueError("made to fail")

    with pytest.raises(ValueError):
        replace_table(spark, path, fail)
    assert numbers(spark, path) == [0, 1, 2, 5, 6]


def test_a_crash_between_the_renames_loses_nothing(spark):
    path = f"{scratch()}/table"
    spark.range(3).write.parquet(f"{path}.before-00000000000000000001")
    spark.range(4).write.parquet(f"{path}.before-00000000000000000002")
    assert restore_table(spark, path) and numbers(spark, path) == [0, 1, 2, 3]
    assert not restore_table(spark, f"{path}-none")


@pytest.mark.parametrize("job", [ingest.customer_csv_export, ingest.product_csv_export, ingest.archive_backfill_silver, reports.gold_batch_windows, reports.gold_unified_places, ingest.silver_compact_by_day])
def test_a_second_run_replaces_the_first(spark, tiny_tables, data_root, job):
    path = f"{scratch()}/table"
    job(spark, f"{data_root}/odd", path=path).count()
    got = job(spark, tiny_tables, path=path).collect()
    assert same_rows(got, job(spark, tiny_tables).collect())


def test_compacted_days_lie_in_few_files_of_their_own(spark, small_tables):
    path = f"{scratch()}/silver"
    days = ingest.silver_compact_by_day(spark, small_tables, path)
    files = glob.glob(f"{path}/*/*.parquet")
    assert len(files) == days.select("event_date").distinct().count()
    day = days.filter("event_date is not null").first().event_date
    one = days.filter(F.col("event_date") == F.lit(day))
    assert {f.split("/")[-2] for (f,) in one.select("_metadata.file_path").distinct().collect()} == {f"event_date={day}"}
    assert "PartitionFilters: [isnotnull(event_date" in one._jdf.queryExecution().executedPlan().toString()


def test_large_days_are_split(spark, small_tables):
    root = scratch()
    spark.read.parquet(f"{small_tables}/silver_orders.parquet").repartition(8).write.parquet(f"{root}/silver_orders.parquet")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "200k")
    try:
        path = f"{scratch()}/silver"
        ingest.silver_compact_by_day(spark, root, path)
        assert len(glob.glob(f"{path}/*/*.parquet")) > len(glob.glob(f"{path}/*=*"))
    finally:
        spark.conf.set(key, before)


def test_repaired_orders_join_silver_once(spark, data_root):
    work, tables_dir = scratch(), f"{data_root}/odd"
    silver = ingest.silver_cleanse(spark, tables_dir)
    repaired = ingest.silver_geography_repair(spark, tables_dir, work)
    assert {r.source for r in repaired.select("source").distinct().collect()} == {"resend", "customer"}
    assert repaired.join(silver, "order_id").isEmpty()
    ingest.silver_geography_repair(spark, tables_dir, work)
    whole = spark.read.parquet(f"{work}/silver").select(*ORDER_COLUMNS)
    want = silver.unionByName(repaired.drop("source")).collect()
    assert same_rows(whole.collect(), want), diff(whole.collect(), want)


def test_published_orders_read_back_as_enriched_orders(spark, tiny_tables):
    work = scratch()
    published = ingest.order_producer_run(spark, tiny_tables, work_dir=work).collect()
    assert all(r.key is None and set(json.loads(r.value)) == set(ORDER_COLUMNS) for r in published)
    back = to_bronze(topic_records(spark, [r.value for r in published])).select(*ORDER_COLUMNS).collect()
    assert same_rows(back, reports.enrich_order_events(spark, tiny_tables).select(*ORDER_COLUMNS).collect())
    assert len(ingest.order_producer_run(spark, tiny_tables, work_dir=work).collect()) == len(published)
