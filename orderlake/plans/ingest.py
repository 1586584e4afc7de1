"""Jobs that move data: ingest, cleanse, window, archive, publish, export and quarantine.

Each job runs for real: streams run on a drain-and-stop trigger with their
own checkpoint, writers write their tables, and the job returns what was
written, read back. A run writes into a fresh folder under the shared work
folder (``spark.checkpoint.dir``). A streaming job given the ``work_dir`` of an
earlier run resumes from its checkpoint there and adds only what is new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.codec import flatten_order, parse_order_json
from orderlake.operators.accounts import customer_in_text, unnamed_archive, unnamed_orders
from orderlake.operators.cleanse import (
    cleanse_fields,
    dedup_orders,
    first_arrivals,
    repaired_geography,
    require_geography,
    silver_rejects,
)
from orderlake.operators.corrections import cancellation_reversals, missing_records
from orderlake.operators.customers import add_missing_customers
from orderlake.operators.enrich import assemble_order_event
from orderlake.operators.joins import salted_join
from orderlake.operators.quality import payload_problem
from orderlake.operators.star import date_key, keyed_dimension, with_key
from orderlake.schemas import (
    BRONZE_SCHEMA,
    CUSTOMER_SCHEMA,
    GOLD_SCHEMA,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    POSITION_COLUMNS,
    PRODUCT_SCHEMA,
    RAW_BRONZE_SCHEMA,
    SILVER_SCHEMA,
)
from orderlake.session import ensure_utc, new_work_dir, shared_dir
from orderlake.sources.files import append_table_sink, csv_dimension_scan, csv_dimension_sink
from orderlake.sources.replace import restore_table, rewrite_table
from orderlake.sources.tables import read_or_empty, read_table, stored, stored_table_stream, table_path, table_pattern
from orderlake.sources.topic import kafka_sink, kafka_source, order_messages, topic_files_source
from orderlake.streaming.batches import BATCH_COLUMN, complete_batch_partition, write_batch_partition
from orderlake.streaming.jobs import (
    STORED_SILVER_SCHEMA,
    run_medallion,
    silver_stream,
    start_archive,
    start_bronze,
    start_gold,
    start_silver,
)
from orderlake.streaming.status import StatusLogWriter, read_latest_status
from orderlake.streaming.triggers import AVAILABLE_NOW, drain_available


# Quarantined records as stored.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


# The partition of silver that holds repaired orders; micro-batches count from 0.
REPAIRED_BATCH = -1


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic records, streamed from the first record."""
    return topic_files_source(spark, table_pattern(tables_dir, "order_messages"))


def bronze_ingest(
    spark: SparkSession,
    tables_dir: str,
    servers: str | None = None,
    topic: str | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    auth: dict[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Topic to bronze: one parsed row per record, appended by a checkpointed stream.

    With ``servers`` and ``topic`` the records come from Kafka, starting at
    ``starting_offsets`` (``latest`` makes a first run only record the current
    offsets) and, with ``fail_on_data_loss=False``, skipping expired offsets
    after a restart. Without them, the stored topic records in ``tables_dir``
    are streamed from the first record.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "bronze_ingest")
    if servers and topic:
        messages = kafka_source(spark, servers, topic, starting_offsets, fail_on_data_loss, auth)
    else:
        messages = _messages(spark, tables_dir)
    _await(start_bronze(messages, f"{work}/bronze", f"{work}/_checkpoints/bronze"))
    return read_or_empty(spark, f"{work}/bronze", BRONZE_SCHEMA).select(*ORDER_COLUMNS)


def bronze_ingest_keep_raw(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bronze in its raw form: the order fields, payload text, topic position and broker time."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "bronze_raw")
    _await(
        start_bronze(_messages(spark, tables_dir), f"{work}/bronze", f"{work}/_checkpoints/bronze", keep_raw=True)
    )
    return read_or_empty(spark, f"{work}/bronze", RAW_BRONZE_SCHEMA).select(*RAW_BRONZE_SCHEMA.fieldNames())


def silver_cleanse(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the stored bronze table into silver and return silver's rows."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "silver_cleanse")
    bronze = stored_table_stream(spark, tables_dir, "order_events")
    _await(start_silver(bronze, f"{work}/silver", f"{work}/_checkpoints/silver"))
    return read_or_empty(spark, f"{work}/silver", STORED_SILVER_SCHEMA).select(*ORDER_COLUMNS)


def silver_cleanse_bounded_dedup(spark: SparkSession, tables_dir: str, within: str = "1 hour", work_dir: str | None = None) -> DataFrame:
    """Silver with dedup state bounded by an event-time watermark of ``within``.

    Keys are forgotten once the watermark passes them, so state stays bounded;
    copies further apart than ``within`` both pass. Rows without an event time
    are placed by their arrival.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "silver_bounded")
    bronze = stored_table_stream(spark, tables_dir, "order_events")
    cleaned = cleanse_fields(bronze).withColumn("seen_at", F.coalesce("timestamp", "kafka_timestamp"))
    silver = require_geography(dedup_orders(cleaned, within=within, event_time="seen_at")).select(*ORDER_COLUMNS)
    writer = append_table_sink(silver, f"{work}/silver", f"{work}/_checkpoints/silver")
    _await(drain_available(writer).start())
    return read_or_empty(spark, f"{work}/silver", SILVER_SCHEMA)


def gold_closed_windows(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the stored silver table into gold; return the windows the watermark closed."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "gold_closed")
    silver = stored_table_stream(spark, tables_dir, "silver_orders")
    _await(start_gold(silver, f"{work}/gold", f"{work}/_checkpoints/gold"))
    return read_or_empty(spark, f"{work}/gold", GOLD_SCHEMA)


def bronze_to_gold(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the silver and gold streams from the stored bronze table; return gold."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "bronze_to_gold")
    bronze = stored_table_stream(spark, tables_dir, "order_events")
    _await(start_silver(bronze, f"{work}/silver", f"{work}/_checkpoints/silver"))
    _await(start_gold(silver_stream(spark, f"{work}/silver"), f"{work}/gold", f"{work}/_checkpoints/gold"))
    return read_or_empty(spark, f"{work}/gold", GOLD_SCHEMA)


def medallion_run(
    spark: SparkSession,
    tables_dir: str,
    triggers: tuple[str | None, str | None, str | None] = (AVAILABLE_NOW, AVAILABLE_NOW, AVAILABLE_NOW),
    work_dir: str | None = None,
) -> DataFrame:
    """The whole application over the stored topic: bronze, silver and gold streams in order.

    ``triggers`` sets each stage's trigger (drain-and-stop by default); with
    continuous triggers the call returns only when the streams stop.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "medallion")
    layout = run_medallion(spark, _messages(spark, tables_dir), work, triggers)
    return read_or_empty(spark, layout.table("gold"), GOLD_SCHEMA)


def topic_archive_jsonl(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Archive the topic's payloads as capped JSON-lines files; return the archived lines."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "archive")
    messages = _messages(spark, tables_dir)
    _await(start_archive(messages, f"{work}/archive", f"{work}/_checkpoints/archive", AVAILABLE_NOW))
    return spark.read.text(f"{work}/archive").select(F.col("value").alias("line"))


def _archive_bronze(archive: DataFrame) -> DataFrame:
    lines = archive.filter(F.trim(F.regexp_replace(F.col("line"), r"\s", "")) != "")
    return flatten_order(
        lines.select(parse_order_json("line").alias("order"), "file_name", "line_number"),
        "order",
        keep=("file_name", "line_number"),
    )


def archive_replay_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill bronze from archived lines: parse each non-blank line, append, return the rows."""
    ensure_utc(spark)
    work = new_work_dir(spark, "archive_replay")
    bronze = _archive_bronze(read_table(spark, tables_dir, "order_archive"))
    bronze.select(*ORDER_COLUMNS).write.mode("append").parquet(f"{work}/bronze")
    return spark.read.parquet(f"{work}/bronze")


def archive_backfill_silver(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild silver from the archive: replay, cleanse, keep the first copy by file and line.

    With ``path``, the result replaces the table of an earlier backfill there.
    """
    ensure_utc(spark)
    bronze = _archive_bronze(read_table(spark, tables_dir, "order_archive"))
    firsts = first_arrivals(cleanse_fields(bronze), order=("file_name", "line_number"))
    silver = require_geography(firsts).select(*ORDER_COLUMNS)
    return rewrite_table(silver, path or f"{new_work_dir(spark, 'archive_silver')}/silver")


def _publish(
    messages: DataFrame, work: str, servers: str | None, topic: str | None, auth: dict[str, str] | None
) -> DataFrame:
    """Publish messages through a checkpointed stream and return what was published.

    With ``servers`` and ``topic`` they go to that topic. A copy beside the
    checkpoint lists them, since a topic can't be read back like a table; without
    a broker that table, which has the topic's ``key`` and ``value``, is the topic.
    """
    spark = messages.sparkSession
    if servers and topic:
        _await(drain_available(kafka_sink(messages, servers, topic, f"{work}/_checkpoints/broker", auth)).start())
    _await(drain_available(append_table_sink(messages, f"{work}/topic", f"{work}/_checkpoints/publish")).start())
    return read_or_empty(spark, f"{work}/topic", messages.schema).withColumn("value", F.col("value").cast("string"))


def bronze_gap_backfill(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the archived orders that bronze lacks to it and return them.

    With a ``work_dir``, what earlier calls appended there counts as bronze too, so
    a rerun appends nothing. The stored bronze table isn't rewritten.
    """
    ensure_utc(spark)
    shared_dir(spark)  # names the checkpoint folder
    path = f"{work_dir or new_work_dir(spark, 'bronze_gaps')}/bronze_backfill"
    added = read_or_empty(spark, path, ORDER_SCHEMA)
    bronze = read_table(spark, tables_dir, "order_events").select(*ORDER_COLUMNS).unionByName(added)
    missing = missing_records(_archive_bronze(read_table(spark, tables_dir, "order_archive")), bronze).checkpoint()
    missing.write.mode("append").parquet(path)
    return missing


def gold_cancellation_reversals(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write a reversal for every order that gold counts though it was cancelled or returned; gold stays as it is.

    The table at ``path`` is brought up to date as a whole, so an order that has been
    delivered since loses its entry, and none is ever there twice.
    """
    ensure_utc(spark)
    entries = cancellation_reversals(read_table(spark, tables_dir, "order_events"))
    return rewrite_table(entries, path or f"{new_work_dir(spark, 'reversals')}/reversals")


def warehouse_star_schema(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load silver into a fact table with customer, product, place and date dimensions; return the facts with their ids.

    Orders whose customer or product no dimension table knows get a row there with
    nothing but the id.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "star")
    facts = read_table(spark, tables_dir, "silver_orders").withColumn("date_key", date_key("timestamp"))
    customers = read_table(spark, tables_dir, "customer_dim")
    products = read_table(spark, tables_dir, "product_dim")
    dimensions = {
        "customer": (("customer_id",), customers),
        "product": (("product_id",), products),
        "place": (("region", "city_province"), None),
    }
    for name, (ids, known) in dimensions.items():
        dimension = rewrite_table(keyed_dimension(facts, ids, f"{name}_key", known), f"{work}/{name}")
        facts = with_key(facts, dimension, ids, f"{name}_key")
    dates = facts.filter("date_key is not null").select("date_key", F.to_date("timestamp").alias("date")).distinct()
    rewrite_table(dates, f"{work}/date")
    keys = ("date_key", "customer_key", "product_key", "place_key")
    facts = rewrite_table(facts.select("order_id", *keys, "quantity", "total_amount"), f"{work}/orders")
    for name, (ids, _) in dimensions.items():
        row = spark.read.parquet(f"{work}/{name}").select(F.col(f"{name}_key").alias("_key"), *ids)
        facts = salted_join(facts, row, [(f"{name}_key", "_key")], "left").drop("_key")
    named = ("date_key", "customer_key", "customer_id", "product_key", "product_id", "place_key", "region", "city_province")
    return facts.select("order_id", *named, "quantity", "total_amount")


def publish_order_messages(
    spark: SparkSession,
    tables_dir: str,
    servers: str | None = None,
    topic: str | None = None,
    auth: dict[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish silver rows as topic messages through a checkpointed stream; return them.

    ``servers``, ``topic`` and ``auth`` name the broker, its topic and the login (see
    ``sasl_plain_auth``). Without them the messages go to a table shaped like the topic.
    """
    ensure_utc(spark)
    messages = order_messages(stored_table_stream(spark, tables_dir, "silver_orders"))
    return _publish(messages, work_dir or new_work_dir(spark, "publish"), servers, topic, auth)


def order_producer_run(
    spark: SparkSession,
    tables_dir: str,
    servers: str | None = None,
    topic: str | None = None,
    auth: dict[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Complete each stored order from the customer and product dimensions and publish it.

    One message per order; an order whose customer or product is unknown goes out
    with nulls. A later call with the same ``work_dir`` publishes only new orders.
    Broker arguments are those of ``publish_order_messages``.
    """
    ensure_utc(spark)
    position = ("kafka_partition", "kafka_offset")
    dimensions = [read_table(spark, tables_dir, name) for name in ("customer_dim", "product_dim")]
    orders = assemble_order_event(stored_table_stream(spark, tables_dir, "order_events"), *dimensions, keep=position)
    messages = order_messages(orders, keep=position)
    return _publish(messages, work_dir or new_work_dir(spark, "producer"), servers, topic, auth)


def customer_csv_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the customer dimension as CSV with a header, over an earlier export, and read it back with its schema."""
    path = path or f"{new_work_dir(spark, 'customer_csv')}/customers"
    csv_dimension_sink(read_table(spark, tables_dir, "customer_dim").select(*CUSTOMER_SCHEMA.fieldNames()), path)
    return csv_dimension_scan(spark, path, CUSTOMER_SCHEMA)


def product_csv_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the product catalog as CSV with a header, over an earlier export, and read it back with its schema."""
    path = path or f"{new_work_dir(spark, 'product_csv')}/products"
    csv_dimension_sink(read_table(spark, tables_dir, "product_dim").select(*PRODUCT_SCHEMA.fieldNames()), path)
    return csv_dimension_scan(spark, path, PRODUCT_SCHEMA)


def customer_dim_refresh(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Add the customers that only orders know to the customer CSV at ``path``, in place.

    Where there is no CSV yet, the stored customer table is exported first. A
    failed run leaves the old CSV readable; another run with the same orders
    changes nothing.
    """
    path = path or f"{new_work_dir(spark, 'customer_refresh')}/customers"
    if not restore_table(spark, path):
        customer_csv_export(spark, tables_dir, path)
    customers = csv_dimension_scan(spark, path, CUSTOMER_SCHEMA)
    csv_dimension_sink(add_missing_customers(customers, read_table(spark, tables_dir, "order_events")), path)
    return csv_dimension_scan(spark, path, CUSTOMER_SCHEMA)


def silver_compact_by_day(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite silver into a few large files per UTC day, in place of an earlier compacted table at ``path``.

    Orders without a time have a partition of their own. Adaptive execution
    splits a large day and joins small leftovers to files of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. The table that the gold
    stream reads isn't touched.
    """
    ensure_utc(spark)
    silver = read_table(spark, tables_dir, "silver_orders").select(*ORDER_COLUMNS, F.to_date("timestamp").alias("event_date"))
    path = path or f"{new_work_dir(spark, 'silver_by_day')}/silver"
    return rewrite_table(silver.hint("rebalance", "event_date"), path, ("event_date",))


def silver_geography_repair(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Add orders to silver that it lost because their first copy had no region or province.

    Silver is first brought up to date with bronze. Repaired orders have a
    partition of their own in it, where a rerun adds only new ones. Returned are
    all repaired orders and what completed each.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "silver_repair")
    silver_cleanse(spark, tables_dir, work)
    repaired = repaired_geography(read_table(spark, tables_dir, "order_events"), read_table(spark, tables_dir, "customer_dim"))
    complete_batch_partition(repaired.select(*ORDER_COLUMNS), f"{work}/silver", STORED_SILVER_SCHEMA, REPAIRED_BATCH, "order_id")
    return repaired


def erase_customers(spark: SparkSession, requests: DataFrame, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Remove the customers in ``requests`` (``customer_id``) from the dimension, bronze, silver and the archive.

    Their orders stay without a customer, so sales, items and order counts don't
    change; gold holds no customers. The cleaned tables go to ``target_dir``. Name
    ``tables_dir`` there to replace the tables in place, and then delete the old versions
    that stay beside them (``<table>.before-<time>``), which still hold the customers.
    A repeated run changes nothing more.

    Returns, per table, how many of its rows named such a customer before and do so afterwards.
    """
    ensure_utc(spark)
    target = target_dir or new_work_dir(spark, "erasure")
    requests = stored(requests.select("customer_id").filter("customer_id is not null").distinct(), "requests")
    steps = {
        "customer_dim": lambda rows: rows.join(requests, "customer_id", "left_anti").select(*rows.columns),
        "order_events": lambda rows: unnamed_orders(rows, requests),
        "silver_orders": lambda rows: unnamed_orders(rows, requests),
        "order_archive": lambda rows: unnamed_archive(rows, requests),
    }
    counts = []
    for name, erase in steps.items():
        before = read_table(spark, tables_dir, name)
        named = _naming(before, requests).select(F.lit(name).alias("table_name"), F.col("rows").alias("rows_before"))
        named = stored(named, "erasure_count")  # counted before the table is replaced
        after = _naming(rewrite_table(erase(before), table_path(target, name)), requests)
        counts.append(named.withColumn("rows_after", after.scalar()))
    return reduce(DataFrame.unionByName, counts)


def _naming(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the rows that name a customer of ``requests``; archived lines are searched as text."""
    if "line" in rows.columns:
        rows = rows.select(customer_in_text("line").alias("customer_id"))
    return rows.select("customer_id").join(requests, "customer_id", "left_semi").select(F.count(F.lit(1)).alias("rows"))


def silver_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every bronze row that silver drops, with its reason, beside silver; return them."""
    ensure_utc(spark)
    work = new_work_dir(spark, "silver_rejects")
    silver_rejects(read_table(spark, tables_dir, "order_events")).write.parquet(f"{work}/rejects")
    return spark.read.parquet(f"{work}/rejects")


def malformed_message_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the topic: unusable payloads go to a quarantine folder, the rest to bronze.

    Every payload of a micro-batch is parsed once. The parsed batch is kept for
    the two writes and split by whether it has a reason for quarantine.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "quarantine")
    position = ("topic", "partition", "offset", "timestamp")

    def split(batch: DataFrame, batch_id: int) -> None:
        text = F.col("value").cast("string")
        parsed = batch.select(parse_order_json(text).alias("order"), "value", F.struct(*position).alias("record"))
        reason = payload_problem("value", "order").alias("reason")
        raw = F.when(reason.isNotNull(), text).alias("raw_text")
        rows = flatten_order(parsed, "order", keep=("record", reason, raw)).persist()
        try:
            bad = rows.filter(F.col("reason").isNotNull()).select("record.topic", "record.partition", "record.offset", "reason", "raw_text")
            places = zip(("partition", "offset", "timestamp"), POSITION_COLUMNS)
            good = rows.filter(F.col("reason").isNull()).select(*ORDER_COLUMNS, *[F.col(f"record.{a}").alias(b) for a, b in places])
            write_batch_partition(bad, f"{work}/quarantine", batch_id)
            write_batch_partition(good, f"{work}/bronze", batch_id)
        finally:
            rows.unpersist()

    writer = _messages(spark, tables_dir).writeStream.foreachBatch(split).option(
        "checkpointLocation", f"{work}/_checkpoints/quarantine"
    )
    _await(drain_available(writer).start())
    return read_or_empty(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).drop(BATCH_COLUMN)


def order_latest_status(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream bronze into a status log and return each order's latest status from it.

    Every micro-batch appends one row per order it touched (that batch's
    latest status and copy count) to a log partitioned by batch id; a
    replayed batch rewrites only its own partition, and a rerun over the same
    input finds nothing new in the checkpoint. Reading the log reduces it to
    one row per order with a map-side ``max``, so the newest arrival wins
    whichever batch holds it. A batch costs what it touches, never a rewrite
    of the whole table.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "latest_status")
    log = f"{work}/order_status_log"
    bronze = stored_table_stream(spark, tables_dir, "order_events")
    writer = bronze.writeStream.foreachBatch(StatusLogWriter(log)).option(
        "checkpointLocation", f"{work}/_checkpoints/status"
    )
    _await(drain_available(writer).start())
    return read_latest_status(spark, log).select("order_id", "delivery_status", "status_time", "copies")
