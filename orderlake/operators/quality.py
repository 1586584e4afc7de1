"""Data-quality reports over the topic, bronze, silver and the archive.

Each report finds the rows behind one cleansing rule or data hazard, so a
team can see what the jobs silently fix, drop or split. Lookups against the
dimensions use distinct keys, so repeated dimension rows never multiply
report rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.codec import fitting_value, is_json_object, json_fields, json_type, parse_order_json
from orderlake.functions.timeparts import seconds_between
from orderlake.operators.joins import hot_key_lists, hot_keys, salted_join
from orderlake.operators.ordered import with_previous
from orderlake.schemas import ORDER_COLUMNS, ORDER_FIELDS


def total_amount_mismatch(bronze: DataFrame) -> DataFrame:
    """Rows whose sent total disagrees with price x quantity (why silver recomputes it)."""
    expected = F.col("price") * F.col("quantity")
    known = F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()
    return bronze.filter(known & ~(F.col("total_amount") == expected)).select(
        "kafka_partition",
        "kafka_offset",
        "order_id",
        "price",
        "quantity",
        "total_amount",
        expected.alias("expected_total"),
        (F.col("total_amount") - expected).alias("difference"),
    )


def _key_flags(ids: DataFrame, key: str, flag: str) -> DataFrame:
    return ids.select(F.col(key).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))


def orders_missing_dimension(bronze: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows whose non-null customer or product id has no dimension row."""
    cust = _key_flags(customers, "customer_id", "_has_c")
    prod = _key_flags(products, "product_id", "_has_p")
    hot_customers, hot_products = hot_key_lists(bronze, ["customer_id", "product_id"])
    with_customer = salted_join(bronze, cust, [("customer_id", "__has_c_key")], "left", hot=hot_customers)
    joined = salted_join(with_customer, prod, [("product_id", "__has_p_key")], "left", hot=hot_products)
    missing_c = F.col("customer_id").isNotNull() & F.col("_has_c").isNull()
    missing_p = F.col("product_id").isNotNull() & F.col("_has_p").isNull()
    return joined.filter(missing_c | missing_p).select(
        "kafka_partition",
        "kafka_offset",
        "order_id",
        "customer_id",
        "product_id",
        missing_c.alias("missing_customer"),
        missing_p.alias("missing_product"),
    )


def order_geo_mismatch(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of known customers whose (region, province) equals none of the customer's addresses.

    Strings compare exactly and a null matches a null.
    """
    addresses = customers.select(
        F.col("customer_id").alias("_a_id"),
        F.col("region").alias("_a_region"),
        F.col("city_province").alias("_a_province"),
    ).distinct()
    hot = hot_keys(bronze, "customer_id")
    known = salted_join(bronze, addresses.select("_a_id").distinct(), [("customer_id", "_a_id")], "left_semi", hot=hot)
    same_place = F.col("region").eqNullSafe(F.col("_a_region")) & F.col("city_province").eqNullSafe(
        F.col("_a_province")
    )
    return salted_join(known, addresses, [("customer_id", "_a_id")], "left_anti", extra=same_place, hot=hot).select(
        "kafka_partition",
        "kafka_offset",
        "order_id",
        "customer_id",
        F.col("region").alias("order_region"),
        F.col("city_province").alias("order_province"),
    )


def order_price_vs_catalog(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with a positive price that none of the product's catalog prices equals."""
    prices = products.filter(F.col("price").isNotNull()).select(
        F.col("product_id").alias("_p_id"), F.col("price").cast("double").alias("_p_price")
    )
    ranges = prices.groupBy("_p_id").agg(
        F.min("_p_price").alias("catalog_min_price"), F.max("_p_price").alias("catalog_max_price")
    )
    listed = prices.distinct()
    positive = silver.filter(F.col("price") > 0)
    hot = hot_keys(positive, "product_id")
    charged = salted_join(positive, ranges, [("product_id", "_p_id")], "inner", hot=hot)
    off_list = salted_join(
        charged.drop("_p_id"),
        listed,
        [("product_id", "_p_id")],
        "left_anti",
        extra=F.col("price") == F.col("_p_price"),
        hot=hot,
    )
    return off_list.select("order_id", "product_id", "price", "catalog_min_price", "catalog_max_price")


def _place_name_normalizer():
    def normal_place_names(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    return normal_place_names


def normal_place_names(names: pd.Series) -> pd.Series:
    """Unicode NFC, white space trimmed, lower case: spellings that a reader sees as one place."""
    return _place_name_normalizer()(names)


def normalize_place_name(col: Column) -> Column:
    """The normal form of a place name column, computed in Arrow batches.

    The function is built as a closure so it ships to Python workers by
    value; workers need no copy of this package.
    """
    return F.pandas_udf(_place_name_normalizer(), T.StringType())(col)


def province_spelling_variants(silver: DataFrame) -> DataFrame:
    """Raw province spellings that share a normal form with another spelling.

    Counting is done per raw spelling first, so Python only sees the distinct
    spellings, never the orders.
    """
    spellings = silver.groupBy(F.col("city_province").alias("variant")).agg(F.count(F.lit(1)).alias("orders"))
    normal = spellings.filter(F.col("variant").isNotNull()).withColumn("normalized", normalize_place_name("variant"))
    group_size = normal.groupBy(F.col("normalized").alias("_n")).agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        normal.join(group_size, F.col("normalized") == F.col("_n"))
        .filter(F.col("_spellings") >= 2)
        .select("variant", "normalized", "orders")
    )


def duplicate_order_report(bronze: DataFrame) -> DataFrame:
    """Order ids that arrived twice or more: copies, distinct versions, first and last arrival.

    A version is a distinct combination of the 14 fields (nulls equal), so an
    exact retry adds a copy but no version.
    """
    version = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    return (
        bronze.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
        )
        .filter(F.col("copies") >= 2)
    )


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Runs of offsets missing between a partition's smallest and largest offset."""
    present = messages.select("topic", "partition", "offset")
    paired = with_previous(present, keys=["topic", "partition"], order=["offset"], carry=["offset"])
    return paired.filter(F.col("has_prev") & (F.col("offset") - F.col("prev_offset") > 1)).select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def payload_problem(value: str | Column = "value", order: str | Column | None = None) -> Column:
    """Why a topic payload cannot become an order row, or null when it can.

    ``null_value``, ``empty`` (no bytes), or ``not_object`` for anything that is
    not exactly one JSON object. Objects with mistyped or unknown fields pass.
    ``order`` is the payload as ``parse_order_json`` gives it, where that is at hand.
    """
    v = F.col(value) if isinstance(value, str) else value
    parsed = parse_order_json(v.cast("string")) if order is None else F.col(order) if isinstance(order, str) else order
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.length(v) == 0, F.lit("empty"))
        .when(parsed.isNull(), F.lit("not_object"))
    )


def payload_field_drift(messages: DataFrame) -> DataFrame:
    """Which top-level fields and JSON types the payloads on the topic really have.

    One row per field and type that occur together, over payloads that are one
    JSON object: how many records have it, how many values don't fit the order
    schema and so become null in bronze, and the broker times of the first and
    last such record. A key that an object repeats counts once, as it stands first.
    """
    texts = messages.select("timestamp", F.col("value").cast("string").alias("text"))
    fields = json_fields(texts.filter(is_json_object("text")), "text", keep=("timestamp",))
    value, name = F.col("value"), F.col("field")
    lost = F.lit(False)
    for kind in {kind for _, kind in ORDER_FIELDS}:
        own = [n for n, k in ORDER_FIELDS if k == kind]
        lost = lost | (name.isin(own) & fitting_value(value, kind).isNull())
    typed = fields.select("timestamp", "field", json_type(value).alias("json_type"), lost.alias("lost"))
    return typed.groupBy("field", "json_type").agg(
        F.first(F.col("field").isin(*ORDER_COLUMNS)).alias("known"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lost") & (F.col("json_type") != "null")).alias("nulled"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def archive_file_stats(archive: DataFrame, cap: int = 100) -> DataFrame:
    """Per archive file: lines, blank lines, lines that are not one JSON object, and the cap check."""
    blank = F.trim(F.regexp_replace(F.col("line"), r"\s", "")) == ""
    bad = ~blank & ~is_json_object(F.col("line"))
    return (
        archive.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(blank, True)).alias("blank_lines"),
            F.count(F.when(bad, True)).alias("bad_lines"),
        )
        .withColumn("over_cap", (F.col("lines") - F.col("blank_lines")) > cap)
    )


def gold_silver_reconciliation(gold: DataFrame, silver: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Windows where stored gold disagrees with gold rebuilt from stored silver.

    One row per (window_start, region, city_province) present on either side
    whose sales or items differ, or that only one side has. The rebuild
    includes open windows, so the last minutes show up as ``silver_only``.
    """
    rebuilt = (
        silver.groupBy(F.window("timestamp", duration).alias("w"), "region", "city_province")
        .agg(F.sum("total_amount").alias("silver_sales"), F.sum("quantity").cast("bigint").alias("silver_items"))
        .select(F.col("w.start").alias("window_start"), "region", "city_province", "silver_sales", "silver_items")
    )
    stored = gold.select(
        "window_start", "region", "city_province",
        F.col("total_sales").alias("gold_sales"), F.col("total_items").alias("gold_items"),
    )
    keys = ["window_start", "region", "city_province"]
    both = stored.join(rebuilt, keys, "full_outer")
    # Sums of doubles depend on their order, so sales may differ in the last digits.
    apart = F.abs(F.col("gold_sales") - F.col("silver_sales"))
    close = F.coalesce(apart <= F.greatest(F.abs("gold_sales"), F.abs("silver_sales")) * 1e-9, F.lit(False))
    close = close | F.col("gold_sales").eqNullSafe(F.col("silver_sales"))
    status = (
        F.when(F.col("gold_sales").isNull() & F.col("gold_items").isNull(), F.lit("silver_only"))
        .when(F.col("silver_sales").isNull() & F.col("silver_items").isNull(), F.lit("gold_only"))
        .when(
            ~close
            | ~F.col("gold_items").eqNullSafe(F.col("silver_items")),
            F.lit("differs"),
        )
    )
    return both.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        *keys, "gold_sales", "silver_sales", "gold_items", "silver_items", "status"
    )


def province_coordinate_conflicts(silver: DataFrame) -> DataFrame:
    """Places whose silver rows carry more than one (latitude, longitude) pair.

    The map draws one point per place; a place listed here would be drawn at
    its smallest latitude and smallest longitude, which may be no real pair.
    """
    pairs = silver.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy(
        "region", "city_province", "latitude", "longitude"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy("region", "city_province")
        .agg(
            F.count(F.lit(1)).alias("coordinate_pairs"),
            F.sum("_n").alias("orders"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
            F.min("longitude").alias("min_longitude"),
            F.max("longitude").alias("max_longitude"),
        )
        .filter(F.col("coordinate_pairs") >= 2)
    )


def payment_method_variants(bronze: DataFrame) -> DataFrame:
    """Payment method spellings that differ only in letter case, with rows per spelling.

    Upper-case copies split the payment mix into groups of their own.
    """
    spellings = bronze.filter(F.col("payment_method").isNotNull()).groupBy(
        F.col("payment_method").alias("variant")
    ).agg(F.count(F.lit(1)).alias("records"))
    normal = spellings.withColumn("normalized", F.lower(F.trim(F.col("variant"))))
    groups = normal.groupBy(F.col("normalized").alias("_n")).agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        normal.join(groups, F.col("normalized") == F.col("_n"))
        .filter(F.col("_spellings") >= 2)
        .select("variant", "normalized", "records")
    )


def customer_address_changes(customers: DataFrame) -> DataFrame:
    """Customer ids whose dimension rows disagree on region, province or coordinates.

    One row per distinct address version of such a customer, with how many
    rows carry it; lookups keep only one version, so these orders may be
    placed by an outdated address.
    """
    versions = customers.groupBy("customer_id", "region", "city_province", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("rows")
    )
    counts = versions.groupBy(F.col("customer_id").alias("_id")).agg(F.count(F.lit(1)).alias("versions"))
    return (
        versions.join(counts, F.col("customer_id") == F.col("_id"))
        .filter(F.col("versions") >= 2)
        .select("customer_id", "region", "city_province", "latitude", "longitude", "rows", "versions")
    )


def gold_freshness_by_place(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """How far the gold table trails silver for each place.

    One row per (region, city_province) in either table: the latest event
    time in silver, the latest window end in gold, and the gap in seconds
    (null when either side has no row). The stream holds windows open until
    the watermark passes, so a healthy gap is about the window length plus
    the delay.
    """
    latest_event = (
        silver.filter(F.col("timestamp").isNotNull())
        .groupBy("region", "city_province")
        .agg(F.max("timestamp").alias("latest_event_time"))
    )
    latest_window = gold.groupBy(
        F.col("region").alias("_g_region"), F.col("city_province").alias("_g_province")
    ).agg(F.max("window_end").alias("latest_window_end"))
    same_place = (F.col("region") == F.col("_g_region")) & (F.col("city_province") == F.col("_g_province"))
    both = latest_event.join(latest_window, same_place, "full_outer")
    return both.select(
        F.coalesce(F.col("region"), F.col("_g_region")).alias("region"),
        F.coalesce(F.col("city_province"), F.col("_g_province")).alias("city_province"),
        "latest_event_time",
        "latest_window_end",
        seconds_between("latest_event_time", "latest_window_end").alias("gap_seconds"),
    )
