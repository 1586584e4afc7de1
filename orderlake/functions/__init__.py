"""Column-level functions: JSON codec, event-time parsing and formatting."""

from orderlake.functions.codec import (
    decode_payload,
    encode_order_json,
    flatten_order,
    format_event_time,
    is_json_object,
    parse_event_time,
    parse_order_json,
    single_line,
)

__all__ = [
    "decode_payload",
    "encode_order_json",
    "flatten_order",
    "format_event_time",
    "is_json_object",
    "parse_event_time",
    "parse_order_json",
    "single_line",
]
