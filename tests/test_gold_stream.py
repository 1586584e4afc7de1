"""Watermark behaviour of the gold stream: closing, lateness and restarts.

Amounts are powers of two, so each window's sum shows which rows it counted.
"""

from __future__ import annotations

import datetime as dt

from orderlake.operators.windows import closed_windows, windowed_sales, withheld_windows
from tests.helpers import scratch, silver_rows, write_in_order

T0 = dt.datetime(2024, 1, 1)


def _at(mm_ss: str | None, amount: float) -> dict:
    ts = None
    if mm_ss is not None:
        m, s = mm_ss.split(":")
        ts = T0 + dt.timedelta(minutes=int(m), seconds=int(s))
    return {"order_id": f"{mm_ss}-{amount}", "timestamp": ts, "total_amount": float(amount), "quantity": 1,
            "price": float(amount), "region": "R", "city_province": "P"}


FILES = [
    [_at("00:10", 1), _at("01:00", 2), _at("02:00", 4), _at(None, 512)],
    [_at("00:20", 8)],
    [_at("00:30", 16), _at("01:00", 32)],
    [_at("03:30", 64)],
]


def _silver_folder(spark, files):
    folder = f"{scratch()}/silver"
    write_in_order([silver_rows(spark, rows) for rows in files], folder)
    return folder


def test_batch_gold_splits_into_closed_and_withheld(spark):
    rows = [r for f in FILES for r in f]
    silver = silver_rows(spark, rows)
    gold = windowed_sales(silver)
    closed = closed_windows(gold, silver).collect()
    withheld = withheld_windows(gold, silver).collect()
    assert len(closed) + len(withheld) == gold.count()
    assert {(r["window_start"] - T0).seconds // 60 for r in closed} == {0, 1}
    sums = {(r["window_start"] - T0).seconds // 60: r["total_sales"] for r in gold.collect()}
    assert sums == {0: 25.0, 1: 34.0, 2: 4.0, 3: 64.0}


def test_times_without_zone_are_read_as_utc(spark):
    from orderlake.operators.windows import late_data_watermark

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 30),)], "timestamp timestamp_ntz")
    out = late_data_watermark(df)
    assert dict(out.dtypes)["timestamp"] == "timestamp"
    assert out.first()["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 30)
