"""Reports whose result SQL cannot state: forecasts, sketches, normal forms, merges, enrichment."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from orderlake.operators.arrival import latest_status, merge_latest_status
from orderlake.operators.enrich import assemble_order_event, dedup_dimension
from orderlake.operators.quality import province_spelling_variants
from orderlake.operators.sales import approx_customers_by_hour, approx_order_value_percentiles
from orderlake.operators.series import sales_forecast_by_province
from orderlake.schemas import CUSTOMER_SCHEMA, GOLD_SCHEMA, PRODUCT_SCHEMA
from tests.helpers import bronze_rows, silver_rows

T0 = dt.datetime(2024, 1, 1)


def _gold_rows(series):
    """Gold rows from {place: {hour offset: sales}}, split over two minutes of each hour."""
    rows = []
    for place, hours in series.items():
        for h, sales in hours.items():
            start = T0 + dt.timedelta(hours=h)
            rows.append((start, start + dt.timedelta(minutes=1), "R", place, sales / 2, 1))
            rows.append((start + dt.timedelta(minutes=17), start + dt.timedelta(minutes=18), "R", place, sales / 2, 1))
    return rows


def test_forecast_matches_brute_force_trend_and_daily_profile(spark):
    rnd = random.Random(11)
    series = {
        "P1": {h: float(rnd.randint(1, 100) + 3 * h) for h in range(30)},
        "P2": {h: float(rnd.randint(1, 50)) for h in range(30) if h % 4},
    }
    gold = spark.createDataFrame(_gold_rows(series), GOLD_SCHEMA)
    got = {(r["city_province"], r["forecast_hour"]): r for r in sales_forecast_by_province(gold, 3).collect()}
    base = int((T0 - dt.datetime(1970, 1, 1)).total_seconds() // 3600)
    for place in ("P1", "P2"):
        x = np.arange(0, 30, dtype=float)
        y = np.array([series[place].get(h, 0.0) for h in range(30)])
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        for step in (1, 2, 3):
            hx = base + 29 + step
            same_hod = [resid[i] for i in range(30) if (base + i) % 24 == hx % 24]
            effect = float(np.mean(same_hod)) if same_hod else 0.0
            r = got[(place, T0 + dt.timedelta(hours=29 + step))]
            assert math.isclose(r["slope"], slope, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r["intercept"], intercept, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r["daily_effect"], effect, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(r["forecast_sales"], max(0.0, intercept + slope * (29 + step) + effect), rel_tol=1e-9, abs_tol=1e-6)
            assert r["fitted_hours"] == 30


def test_forecast_beats_the_trend_alone_on_held_out_hours(spark):
    rnd = random.Random(4)
    days = 6
    truth = {h: 200.0 + 2.0 * h + 150.0 * math.sin(2 * math.pi * (h % 24) / 24) + rnd.gauss(0, 10) for h in range(24 * days)}
    train = {h: v for h, v in truth.items() if h < 24 * days - 6}
    gold = spark.createDataFrame(_gold_rows({"P": train}), GOLD_SCHEMA)
    fc = {r["forecast_hour"]: r for r in sales_forecast_by_province(gold, 6).collect()}
    errors, trend_errors = [], []
    for h in range(24 * days - 6, 24 * days):
        r = fc[T0 + dt.timedelta(hours=h)]
        errors.append(abs(r["forecast_sales"] - truth[h]))
        trend_errors.append(abs(r["forecast_sales"] - r["daily_effect"] - truth[h]))
    assert np.mean(errors) < 0.5 * np.mean(trend_errors)
    assert np.mean(errors) < 40


def test_approx_customers_exact_when_small_and_close_when_large(spark):
    rows = [{"timestamp": T0, "customer_id": f"c{i}", "region": "small"} for i in range(19)]
    rows += [{"timestamp": T0, "customer_id": f"c{i % 5000}", "region": "big"} for i in range(20000)]
    rows += [{"timestamp": None, "customer_id": "x", "region": "small"}, {"timestamp": T0, "customer_id": None, "region": "small"}]
    got = {r["region"]: r for r in approx_customers_by_hour(silver_rows(spark, rows)).collect()}
    assert got["small"]["approx_customers"] == 19.0 and got["small"]["orders"] == 19
    assert abs(got["big"]["approx_customers"] - 5000) / 5000 < 0.05 and got["big"]["orders"] == 20000


def test_percentiles_are_values_near_the_exact_rank(spark):
    values = [float(v) for v in random.Random(2).sample(range(1, 100000), 3000)]
    rows = [{"region": "R", "total_amount": v} for v in values]
    r = approx_order_value_percentiles(silver_rows(spark, rows)).first()
    ordered = sorted(values)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        exact_rank = math.ceil(q * len(values))
        rank = ordered.index(r[col]) + 1
        assert abs(rank - exact_rank) <= 0.01 * len(values)
    assert r["orders"] == 3000


def test_spelling_variants(spark):
    nfd = "Hà Nội"
    rows = [{"city_province": v} for v in ["Hà Nội", "Hà Nội", nfd, "  hà nội ", "Cần Thơ", None]]
    got = {r["variant"]: (r["normalized"], r["orders"]) for r in province_spelling_variants(silver_rows(spark, rows)).collect()}
    assert got == {"Hà Nội": ("hà nội", 2), nfd: ("hà nội", 1), "  hà nội ": ("hà nội", 1)}


def test_latest_status_merge_keeps_newest_and_is_stable(spark):
    def at(s):
        return T0 + dt.timedelta(seconds=s)

    first = bronze_rows(spark, [
        {"order_id": "a", "delivery_status": "pending", "kafka_timestamp": at(1), "kafka_partition": 0, "kafka_offset": 1},
        {"order_id": "a", "delivery_status": "shipping", "kafka_timestamp": at(5), "kafka_partition": 0, "kafka_offset": 2},
        {"order_id": "b", "delivery_status": None, "kafka_timestamp": at(2), "kafka_partition": 1, "kafka_offset": 1},
    ])
    later = bronze_rows(spark, [
        {"order_id": "a", "delivery_status": "pending", "kafka_timestamp": at(3), "kafka_partition": 2, "kafka_offset": 9},
        {"order_id": "b", "delivery_status": "delivered", "kafka_timestamp": at(9), "kafka_partition": 1, "kafka_offset": 2},
    ])
    merged = merge_latest_status(latest_status(first), latest_status(later))
    got = {r["order_id"]: (r["delivery_status"], r["status_time"], r["copies"]) for r in merged.collect()}
    assert got == {"a": ("shipping", at(5), 3), "b": ("delivered", at(9), 2)}
    both = latest_status(first.unionByName(later))
    assert {r["order_id"]: (r["delivery_status"], r["status_time"], r["copies"]) for r in both.collect()} == got


def test_dimension_dedup_is_deterministic_and_enrichment_keeps_every_order(spark):
    customers = spark.createDataFrame(
        [("c1", "A", None, None, "R1", "P1", 1.0, 2.0), ("c1", "B", None, None, "R2", "P2", 3.0, 4.0),
         ("c1", "A", None, None, "R1", "P1", 1.0, 2.0), ("c2", "C", None, None, None, None, None, None)],
        CUSTOMER_SCHEMA,
    )
    products = spark.createDataFrame([("p1", "X", "Cat", 1000), ("p1", "X", "Cat", 2000), ("p2", "Y", None, None)], PRODUCT_SCHEMA)
    once = sorted(map(tuple, dedup_dimension(customers, "customer_id").collect()))
    again = sorted(map(tuple, dedup_dimension(customers.orderBy("name", ascending=False), "customer_id").collect()))
    assert once == again and [r[0] for r in once] == ["c1", "c2"]
    assert ("c1", "A", None, None, "R1", "P1", 1.0, 2.0) in once
    facts = bronze_rows(spark, [
        {"order_id": "o1", "customer_id": "c1", "product_id": "p1", "quantity": 2, "kafka_partition": 0, "kafka_offset": 1},
        {"order_id": "o2", "customer_id": "c9", "product_id": "p9", "quantity": 1, "kafka_partition": 0, "kafka_offset": 2},
        {"order_id": "o3", "customer_id": None, "product_id": "p2", "quantity": None, "kafka_partition": 0, "kafka_offset": 3},
    ])
    out = {r["order_id"]: r for r in assemble_order_event(facts, customers, products, keep=("kafka_offset",)).collect()}
    assert len(out) == 3
    assert (out["o1"]["region"], out["o1"]["price"], out["o1"]["total_amount"]) == ("R1", 1000.0, 2000.0)
    assert out["o2"]["region"] is None and out["o2"]["price"] is None and out["o2"]["total_amount"] is None
    assert out["o3"]["category"] is None and out["o3"]["total_amount"] is None


def test_backtest_matches_forecasting_the_held_out_hours(spark):
    from orderlake.operators.series import forecast_backtest_by_province

    rnd = random.Random(8)
    truth = {h: 100.0 + h + 80.0 * math.sin(2 * math.pi * (h % 24) / 24) + rnd.gauss(0, 5) for h in range(72)}
    gold = spark.createDataFrame(_gold_rows({"P": truth}), GOLD_SCHEMA)
    train = spark.createDataFrame(_gold_rows({"P": {h: v for h, v in truth.items() if h < 66}}), GOLD_SCHEMA)
    fc = {r["forecast_hour"]: r["forecast_sales"] for r in sales_forecast_by_province(train, 6).collect()}
    errors = [abs(fc[T0 + dt.timedelta(hours=h)] - truth[h]) for h in range(66, 72)]
    naive = [abs(truth[h - 24] - truth[h]) for h in range(66, 72)]
    r = forecast_backtest_by_province(gold, 6).first()
    assert r["holdout_hours"] == 6
    assert math.isclose(r["mae"], float(np.mean(errors)), rel_tol=1e-9)
    assert math.isclose(r["naive_mae"], float(np.mean(naive)), rel_tol=1e-9)
    assert r["mae"] < r["naive_mae"]


def test_status_log_compaction_keeps_reads_identical(spark):
    from orderlake.streaming.status import StatusLogWriter, compact_status_log, read_latest_status
    from tests.helpers import scratch

    def at(s):
        return T0 + dt.timedelta(seconds=s)

    batches = [
        [{"order_id": "a", "delivery_status": "pending", "kafka_timestamp": at(1), "kafka_partition": 0, "kafka_offset": 1},
         {"order_id": "b", "delivery_status": None, "kafka_timestamp": at(2), "kafka_partition": 0, "kafka_offset": 2}],
        [{"order_id": "a", "delivery_status": "shipping", "kafka_timestamp": at(5), "kafka_partition": 1, "kafka_offset": 1}],
        [{"order_id": "a", "delivery_status": "pending", "kafka_timestamp": at(3), "kafka_partition": 2, "kafka_offset": 7},
         {"order_id": "b", "delivery_status": "delivered", "kafka_timestamp": at(9), "kafka_partition": 0, "kafka_offset": 3}],
    ]
    work = scratch()
    log = f"{work}/log"
    writer = StatusLogWriter(log)
    for i, rows in enumerate(batches[:2]):
        writer(bronze_rows(spark, rows), i)
    covers = compact_status_log(spark, log, f"{work}/snapshot")
    assert covers == 1
    writer(bronze_rows(spark, batches[2]), 2)
    plain = sorted(map(tuple, read_latest_status(spark, log).collect()))
    compacted = sorted(map(tuple, read_latest_status(spark, log, f"{work}/snapshot").collect()))
    assert plain == compacted
    assert {r[0]: (r[1], r[3]) for r in plain} == {"a": ("shipping", 3), "b": ("delivered", 2)}
