"""The three layer transformations, each a chain of DataFrame functions.

They run unchanged on batch frames and on streaming frames; the streaming
jobs in ``orderlake.streaming`` wrap them with sources, sinks and triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.functions.codec import decode_payload, flatten_order, parse_order_json
from orderlake.operators.windows import to_gold, windowed_sales
from orderlake.schemas import POSITION_COLUMNS


def to_bronze(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Topic records to bronze rows: decode, parse against the order schema, expand.

    Rows keep their topic position (partition, offset, broker time), which
    silver needs to tell the first copy of an order; ``keep_raw`` also keeps
    the payload text and topic name.
    """
    decoded = decode_payload(messages, keep_raw=keep_raw)
    raw = ("raw_json", "kafka_topic") if keep_raw else ()
    parsed = decoded.select(parse_order_json("json").alias("order"), *raw, *POSITION_COLUMNS)
    return flatten_order(parsed, "order", keep=(*raw, *POSITION_COLUMNS))


__all__ = ["to_bronze", "to_gold", "windowed_sales"]
