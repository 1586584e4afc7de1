"""Alerts find planted spikes, slumps and silence in made-up sales, and nothing else."""

from __future__ import annotations

import datetime as dt
import math
import random

from orderlake.operators.alerts import sales_alerts
from orderlake.schemas import GOLD_SCHEMA
from tests.helpers import T0


def _gold(spark, change):
    """Ten days of two places that sell every five minutes, except from 0 to 5 o'clock; ``change`` alters single windows."""
    rng = random.Random(8)
    rows = []
    for minute in range(0, 10 * 24 * 60, 5):
        time = T0 + dt.timedelta(minutes=minute)
        for region, place in (("N", "one"), ("S", "two")):
            sales = (100 + 60 * math.sin(time.hour / 4)) * rng.uniform(0.7, 1.3)
            sales = change(place, time, sales) if time.hour >= 5 else None
            if sales is not None:
                rows.append((time, time + dt.timedelta(minutes=1), region, place, float(sales), 1))
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def test_ordinary_days_give_no_alert(spark):
    assert sales_alerts(_gold(spark, lambda place, time, sales: sales)).count() == 0


def test_planted_events_are_the_only_alerts(spark):
    def change(place, time, sales):
        if place == "one" and (time.day, time.hour) == (4, 12):
            return sales * 20
        if place == "one" and (time.day, time.hour) == (6, 9):
            return 0
        silent = place == "two" and (time.day == 7 or time.day == 10)
        return None if silent else sales

    got = sorted((r.city_province, r.alert, r.alert_start.day, r.alert_start.hour, r.alert_end.day) for r in sales_alerts(_gold(spark, change)).collect())
    assert got == [("one", "high", 4, 12, 4), ("one", "low", 6, 9, 6), ("two", "absent", 6, 23, 8), ("two", "absent", 9, 23, 10)]
