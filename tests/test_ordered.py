"""Skew-safe ordered operators against brute force on hand-made rows with a hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderlake.operators.ordered import latest_before, top_k_per_group, with_previous


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        rows.append((key, rnd.randint(0, 10_000) * 1000 + i, rnd.choice(["x", "y", None]), rnd.randint(0, 50)))
    return rows


def test_with_previous_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, s string, v long")
    got = {
        (r["k"], r["t"]): (r["has_prev"], r["prev_s"], r["prev_v"])
        for r in with_previous(df, ["k"], ["t"], ["s", "v"], partitions=6).collect()
    }
    want = {}
    by_key = {}
    for k, t, s, v in rows:
        by_key.setdefault(k, []).append((t, s, v))
    for k, items in by_key.items():
        items.sort()
        prev = None
        for t, s, v in items:
            want[(k, t)] = (False, None, None) if prev is None else (True, prev[1], prev[2])
            prev = (t, s, v)
    assert got == want


def test_latest_before_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 60), rnd.randint(0, 1000)) for _ in range(300)]
    df = spark.createDataFrame(rows, "arrival long, value long")
    got = sorted((r["arrival"], r["value"], r["best"]) for r in latest_before(df, "arrival", "value", "best", partitions=5).collect())
    want = sorted((a, v, max((v2 for a2, v2 in rows if a2 < a), default=None)) for a, v in rows)
    assert got == want


def test_top_k_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["g1", "g2", "g3"]), f"id{i:04d}", float(rnd.randint(0, 30))) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 7, ["id"], spread=8).collect()
    got = sorted((r["g"], r["rank"], r["id"]) for r in got)
    want = []
    for g in ("g1", "g2", "g3"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)
    overall = top_k_per_group(df, [], [F.col("v").desc(), F.col("id").asc()], 5, ["id"], spread=8).collect()
    assert [r["id"] for r in sorted(overall, key=lambda r: r["rank"])] == [
        r[1] for r in sorted(rows, key=lambda r: (-r[2], r[1]))[:5]
    ]
