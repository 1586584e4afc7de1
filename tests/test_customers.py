"""Scores, cohorts and product pairs on hand-made orders with ties and one very large buyer."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from orderlake.operators.baskets import bought_together
from orderlake.operators.customers import retention_cohorts, rfm_scores
from orderlake.operators.ordered import count_below
from tests.helpers import T0, silver_rows


@pytest.mark.parametrize("block", [3, 250])
def test_pairs_of_a_customer_with_every_product(spark, block):
    rng = random.Random(1)
    products = [f"p{i}" for i in range(30)] + ["é", "Z"]
    sold = [("all", p) for p in products] + [(f"c{rng.randrange(12)}", rng.choice(products)) for _ in range(80)]
    sold += [("all", "p1"), (None, "p1"), ("c1", None), ("alone", "only")]
    baskets = defaultdict(set)
    for customer, product in sold:
        if customer and product:
            baskets[customer].add(product)
    buyers = Counter(p for b in baskets.values() for p in b)
    shared = Counter(pair for b in baskets.values() for pair in permutations(b, 2))
    want = set()
    for product in buyers:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == product)[:5]
        want |= {(product, rank, other, -n, -n / buyers[product]) for rank, (n, other) in enumerate(best, 1)}
    orders = silver_rows(spark, [{"customer_id": c, "product_id": p} for c, p in sold])
    assert {tuple(r) for r in bought_together(orders, block=block).collect()} == want


def test_scores_of_equal_customers_are_equal(spark):
    orders = [("a", None, 1.0), ("b", T0, 1.0), ("c", T0, 1.0), ("d", T0 + dt.timedelta(1), 5.0), ("d", None, 0.0), (None, T0, 9.0)]
    rows = rfm_scores(silver_rows(spark, [{"customer_id": c, "timestamp": t, "total_amount": v} for c, t, v in orders])).collect()
    got = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in rows}
    assert got == {"a": (1, 1, 1), "b": (2, 1, 1), "c": (2, 1, 1), "d": (4, 4, 4)}
    assert [r.order_count for r in rows if r.customer_id == "d"] == [2]


def test_ranks_use_no_window_over_all_customers(spark):
    below = count_below(spark.range(1000).select((F.col("id") % 7).alias("v")), "v", partitions=3)
    assert {r.v: r.below for r in below.collect()} == {v: sum(1 for i in range(1000) if i % 7 < v) for v in range(7)}
    plan = below._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert any("windowspecdefinition(_run" in w for w in windows)
    assert all("windowspecdefinition(_run" in w or "windowspecdefinition(_carry_run" in w for w in windows)


def test_cohort_sizes_add_up(spark, small_tables):
    silver = spark.read.parquet(f"{small_tables}/silver_orders.parquet")
    rows = retention_cohorts(silver).collect()
    customers = silver.filter("customer_id is not null and timestamp is not null").select("customer_id").distinct().count()
    assert sum(r.cohort_size for r in rows if r.days_since == 0) == customers
    assert all(r.retention == 1 for r in rows if r.days_since == 0)
