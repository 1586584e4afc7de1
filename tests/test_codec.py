"""Parsing and encoding of order payloads and event times."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from orderlake.functions.codec import flatten_order, format_event_time, is_json_object, parse_event_time, parse_order_json
from orderlake.operators.quality import payload_field_drift, payload_problem
from orderlake.plans.layers import to_bronze
from tests.helpers import order_payload, topic_records


def _bronze(spark, payloads):
    return {r["kafka_offset"]: r for r in to_bronze(topic_records(spark, payloads)).collect()}


def test_payload_fields_parse_permissively(spark):
    rows = _bronze(
        spark,
        [
            order_payload(),
            order_payload(price="100000"),
            order_payload(quantity=2.0),
            order_payload(price=...),
            order_payload(extra_key=1, ORDER_ID="x"),
            '{"order_id": "n1", "price": NaN, "quantity": 1}',
            '{\n  "order_id": "m1",\n  "price": 5\n}',
            '{"order_id": "u1", "region": "Mi\\u1ec1n B\\u1eafc"}',
        ],
    )
    assert (rows[0]["price"], rows[0]["quantity"], rows[0]["total_amount"]) == (100000.0, 2, 200000.0)
    assert rows[1]["price"] is None and rows[1]["quantity"] == 2
    assert rows[2]["quantity"] is None and rows[2]["price"] == 100000.0
    assert rows[3]["price"] is None
    assert rows[4]["order_id"] == "o1"
    assert rows[5]["price"] != rows[5]["price"]  # NaN
    assert rows[6]["order_id"] == "m1" and rows[6]["price"] == 5.0
    assert rows[7]["region"] == "Miền Bắc"
    assert rows[0]["timestamp"] == "2024-01-01T00:00:10+00:00"


def test_unusable_payloads_give_all_null_rows(spark):
    rows = _bronze(spark, ['{"order_id": "o1", "pri', "", None, "null", "[1, 2]", '"text"'])
    for r in rows.values():
        assert all(r[c] is None for c in ("order_id", "price", "quantity", "region", "timestamp"))
    assert len(rows) == 6


def test_json_object_test(spark):
    cases = {
        '{"a": 1}': True,
        '  {"a": 1}  ': True,
        '{"a": NaN, "b": -Infinity}': True,
        "{}": True,
        '{"a": 1': False,
        "[{}]": False,
        "null": False,
        "": False,
        "﻿{\"a\": 1}": False,
        "plain text": False,
        '{"a": 1} tail': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_json_object("t").alias("ok")).collect()}
    assert got == cases


def test_malformed_message_reasons(spark):
    payloads = [order_payload(), None, b"", "null", "[1]", '{"x": ', "﻿" + order_payload(), order_payload(price="1")]
    got = {r[0]: r[1] for r in topic_records(spark, payloads).select("offset", payload_problem()).collect() if r[1]}
    assert got == {1: "null_value", 2: "empty", 3: "not_object", 4: "not_object", 5: "not_object", 6: "not_object"}


def test_event_time_parsing(spark):
    cases = {
        "2024-01-01T00:00:10+00:00": dt.datetime(2024, 1, 1, 0, 0, 10),
        "2024-01-01T07:00:10+07:00": dt.datetime(2024, 1, 1, 0, 0, 10),
        "2024-01-01T00:00:10.123456+00:00": dt.datetime(2024, 1, 1, 0, 0, 10, 123456),
        "2024-01-01T00:00:10Z": dt.datetime(2024, 1, 1, 0, 0, 10),
        "2026-13-41T99:00:00+00:00": None,
        "03/02/2026 10:15": None,
        "1772409600": None,
        "2024-01-01": None,
        "nope": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_event_time("t").alias("ts")).collect()}
    assert got == cases


def test_formatted_time_is_utc_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 6, 7, 8, 9, 123),)], "t timestamp")
    assert df.select(format_event_time(F.col("t"))).first()[0] == "2024-05-06T07:08:09.000123+00:00"


def test_only_one_whole_object_is_an_order(spark):
    payloads = ['{"order_id":"a"} tail', '{"order_id":"a"}{"order_id":"b"}', '{"order_id":"a"},{"order_id":"b"}', '{"order_id":"a"}}', "{'order_id':'a'}", '{"order_id":"a"}] x', '{"order_id":"a"}] {"b":1}', '{"order_id":"a"}]', '{"order_id":"a",}']
    rows = spark.createDataFrame([(p,) for p in ['{"order_id":"a"}', *payloads]], "p string")
    got = flatten_order(rows.select("p", parse_order_json("p").alias("order"), is_json_object("p").alias("ok")), keep=("ok",))
    got = got.select(F.col("order_id").alias("id"), "ok").collect()
    assert [(r.id, r.ok) for r in got] == [("a", True)] + [(None, False)] * len(payloads)


def test_times_without_seconds(spark):
    rows = spark.createDataFrame([("2024-01-01T07:05+07:00",), ("2024-01-01T00:05Z",), ("2024-01-01T00:05",)], "t string")
    assert {str(r[0]) for r in rows.select(parse_event_time("t").cast("string")).collect()} == {"2024-01-01 00:05:00"}


def test_values_of_another_type_are_null_alone(spark):
    """Made-up payloads with values that a careless producer might send."""
    sent = {
        '"order_id": 5': ("order_id", None),
        '"order_id": {"x": 1}': ("order_id", None),
        '"order_id": true': ("order_id", None),
        '"price": "NaN"': ("price", None),
        '"price": "1.5"': ("price", None),
        '"price": true': ("price", None),
        '"price": 7': ("price", 7.0),
        '"price": -Infinity': ("price", float("-inf")),
        '"price": 12345678901234567890123': ("price", 12345678901234567890123.0),
        '"quantity": 2.0': ("quantity", None),
        '"quantity": 3000000000': ("quantity", None),
        '"quantity": 1e2': ("quantity", None),
        '"quantity": -3': ("quantity", -3),
    }
    rows = _bronze(spark, [f'{{{field}, "region": "r"}}' for field in sent])
    assert [rows[i][name] for i, (name, _) in enumerate(sent.values())] == [v for _, v in sent.values()]
    assert all(r["region"] == "r" for r in rows.values())


def test_field_drift_counts_types_and_lost_values(spark):
    """Made-up payloads: repeated and escaped keys, the NaN token, unknown fields."""
    payloads = [
        '{"order_id": "a", "price": "5", "quantity": 2.0, "note": [1]}',
        '{"order_id": "b", "price": NaN, "quantity": null, "note": {"x": 1}, "Order_ID": 1}',
        '{"order\\u005fid": "c", "price": 5, "price": "5", "note": null}',
        '{"order_id": 4, "price": 1.5, "quantity": 9999999999, "ok": true}',
        '{"order_id": "lost"',
        None,
    ]
    rows = payload_field_drift(topic_records(spark, payloads)).collect()
    assert {(r.field, r.json_type): (r.known, r.records, r.nulled) for r in rows} == {
        ("order_id", "string"): (True, 3, 0),
        ("order_id", "number"): (True, 1, 1),
        ("price", "string"): (True, 1, 1),
        ("price", "number"): (True, 3, 0),
        ("quantity", "number"): (True, 2, 2),
        ("quantity", "null"): (True, 1, 0),
        ("note", "array"): (False, 1, 0),
        ("note", "object"): (False, 1, 0),
        ("note", "null"): (False, 1, 0),
        ("Order_ID", "number"): (False, 1, 0),
        ("ok", "boolean"): (False, 1, 0),
    }
    seen = {(r.field, r.json_type): (r.first_seen.second, r.last_seen.second) for r in rows}
    assert seen["order_id", "string"] == (0, 2) and seen["price", "number"] == (1, 3)
