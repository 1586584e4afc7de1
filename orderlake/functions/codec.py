"""JSON payloads and event times, all as built-in Spark expressions.

Everything here is a ``Column -> Column`` or ``DataFrame -> DataFrame``
function, so it stays inside whole-stage code generation and works the same
on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import ORDER_COLUMNS, ORDER_FIELDS

# An ISO 8601 date-time: date, 'T', time with optional fraction, optional UTC offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"

# NaN and Infinity are read as numbers though JSON has no such tokens; single quotes aren't quotes.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# Marks the object that is put after a payload while parsing, to see where the payload ends.
_END = "end of payload \u241c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(df: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Message bytes as UTF-8 text in ``json``, beside the record's topic position.

    ``keep_raw`` also keeps the text as ``raw_json`` and the topic name, the raw
    bronze form. The broker time becomes ``kafka_timestamp`` so it cannot
    collide with the order's own ``timestamp`` field.
    """
    text = F.col("value").cast("string")
    cols = [text.alias("json")]
    if keep_raw:
        cols += [text.alias("raw_json"), F.col("topic").alias("kafka_topic")]
    cols += [
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    ]
    return df.select(*cols)


def parse_order_json(col: str | Column) -> Column:
    """A payload's 14 order fields as sent, each with its own JSON type; null unless it is exactly one object.

    Unknown keys are ignored and names match case-sensitively. The payload is
    read as the first of two array elements, so neither truncated text nor
    anything before or after the object passes. ``flatten_order`` turns the
    fields into typed columns.
    """
    fields = T.StructType([T.StructField(name, T.VariantType()) for name in ORDER_COLUMNS])
    padded = F.concat(F.lit("["), _col(col), F.lit(f',{{"order_id":"{_END}"}}]'))
    elements = F.from_json(padded, T.ArrayType(fields), _JSON_OPTIONS)

    def only(found: Column) -> Column:
        last = F.try_variant_get(F.get(found, F.lit(1))["order_id"], "$", "string")
        return F.when((F.size(found) == 2) & (last == _END), F.get(found, F.lit(0)))

    return F.get(F.transform(F.array(elements), only), F.lit(0))  # names the elements, so they are parsed once


def json_type(value: Column) -> Column:
    """Type of a variant: string, number, boolean, null, array or object."""
    kind = F.schema_of_variant(value)
    named = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    found = F.when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
    for spark_name, name in named.items():
        found = found.when(kind == spark_name, name)
    return found.when(kind.isNotNull(), "number")


def fitting_value(value: Column, kind: T.DataType) -> Column:
    """A variant as an order field of type ``kind``, or null if its JSON type doesn't fit.

    A quoted number isn't a number, ``2.0`` isn't a whole number and a number isn't
    text. Whole numbers fill double fields.
    """
    sent = F.schema_of_variant(value)
    if isinstance(kind, T.StringType):
        fits = sent == "STRING"
    elif isinstance(kind, T.IntegerType):
        fits = sent == "BIGINT"
    else:
        fits = sent.isin("BIGINT", "DOUBLE") | sent.startswith("DECIMAL")
    return F.when(fits, F.try_variant_get(value, "$", kind.simpleString()))


def flatten_order(df: DataFrame, col: str = "order", keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand a parsed order into its 14 typed columns, keeping ``keep`` after them.

    A field whose value doesn't fit its type is null; the others survive.
    """
    return df.select(*[fitting_value(F.col(f"{col}.{name}"), kind).alias(name) for name, kind in ORDER_FIELDS], *keep)


def json_fields(df: DataFrame, col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per top-level field of a JSON object in ``col``: ``field``, its ``value`` and the columns to ``keep``.

    Keys are unescaped. A key that an object repeats gives one row, with its first value.
    """
    fields = F.from_json(F.col(col), T.MapType(T.StringType(), T.VariantType()), _JSON_OPTIONS)
    parsed = df.select(fields.alias("_fields"), *keep)
    each = parsed.select(F.map_keys("_fields").alias("_keys"), *keep, F.posexplode("_fields").alias("_at", "field", "value"))
    return each.filter(F.array_position("_keys", F.col("field")) == F.col("_at") + 1).drop("_keys", "_at")


def is_json_object(col: str | Column) -> Column:
    """True when the text is exactly one JSON object (what the order parser can use).

    Empty text, ``null``, arrays, scalars, truncated objects, trailing text and
    a leading byte-order mark are not. NaN and Infinity tokens are accepted, as
    the order parser accepts them.
    """
    return parse_order_json(col).isNotNull()


def encode_order_json(df: DataFrame, cols: tuple[str, ...] = ORDER_COLUMNS) -> Column:
    """One JSON object per row with exactly these fields; nulls are written, not omitted."""
    return F.to_json(F.struct(*[df[c] for c in cols]), {"ignoreNullFields": "false"})


def parse_event_time(col: str | Column) -> Column:
    """ISO 8601 text to a UTC timestamp; anything else gives null instead of failing.

    Offsets such as ``+07:00`` are applied; text without an offset is read as
    UTC. Dates without a time, other layouts, epoch numbers and impossible
    dates give null, so one bad message cannot stop a stream.
    """
    c = F.trim(_col(col))
    seconds = F.regexp_replace(c, r"^([^T]*T\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00")
    return F.when(c.rlike(ISO_DATE_TIME), F.try_to_timestamp(seconds))


def format_event_time(col: str | Column) -> Column:
    """Timestamp to ISO 8601 UTC text with six fraction digits and a ``+00:00`` offset.

    Formatted from the UTC wall-clock value, so the session time zone does not matter.
    """
    utc = F.to_utc_timestamp(_col(col), F.current_timezone())
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def single_line(col: str | Column) -> Column:
    """The text with every carriage return and line feed removed (one archive line)."""
    return F.regexp_replace(_col(col), "[\r\n]", "")
