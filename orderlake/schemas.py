"""Declared schemas of every table the jobs read or write.

Nothing is inferred: the topic payload, the archive and the CSV dimensions
are all read against these definitions.
"""

from pyspark.sql import types as T

# The 14 fields of one order event, in payload order, with their bronze types.
ORDER_FIELDS = (
    ("order_id", T.StringType()),
    ("timestamp", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("price", T.DoubleType()),
    ("quantity", T.IntegerType()),
    ("total_amount", T.DoubleType()),
    ("payment_method", T.StringType()),
    ("region", T.StringType()),
    ("city_province", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("delivery_status", T.StringType()),
)

ORDER_COLUMNS = tuple(name for name, _ in ORDER_FIELDS)

ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])

# Silver keeps the same fields with a typed event time.
SILVER_SCHEMA = T.StructType(
    [T.StructField(n, T.TimestampType() if n == "timestamp" else t, True) for n, t in ORDER_FIELDS]
)

# Where a bronze row came from on the topic; arrival order is (timestamp, partition, offset).
POSITION_FIELDS = (
    ("kafka_partition", T.IntegerType()),
    ("kafka_offset", T.LongType()),
    ("kafka_timestamp", T.TimestampType()),
)
POSITION_COLUMNS = tuple(name for name, _ in POSITION_FIELDS)
ARRIVAL_ORDER = ("kafka_timestamp", "kafka_partition", "kafka_offset")

BRONZE_SCHEMA = T.StructType(
    list(ORDER_SCHEMA.fields) + [T.StructField(n, t, True) for n, t in POSITION_FIELDS]
)

# Raw bronze as the application's documentation describes it: payload text and topic position.
RAW_BRONZE_SCHEMA = T.StructType(
    list(ORDER_SCHEMA.fields)
    + [
        T.StructField("raw_json", T.StringType(), True),
        T.StructField("kafka_topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_timestamp", T.TimestampType(), True),
    ]
)

# One record of the order topic, in the shape Spark's Kafka source produces.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("city_province", T.StringType(), True),
        T.StructField("total_sales", T.DoubleType(), True),
        T.StructField("total_items", T.LongType(), True),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("city_province", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", T.LongType(), True),
    ]
)

ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Schema of each stored table by its name in a tables folder.
TABLE_SCHEMAS = {
    "order_messages": TOPIC_RECORD_SCHEMA,
    "order_events": BRONZE_SCHEMA,
    "silver_orders": SILVER_SCHEMA,
    "sales_windows": GOLD_SCHEMA,
    "customer_dim": CUSTOMER_SCHEMA,
    "product_dim": PRODUCT_SCHEMA,
    "order_archive": ARCHIVE_LINE_SCHEMA,
}
