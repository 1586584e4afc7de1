"""Salted joins return exactly what plain joins return, hot keys and nulls included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlake.operators.joins import hot_keys, salted_join


def _facts(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randint(0, 40)}")
        rows.append((i, key, rnd.choice(["R1", "R2", None])))
    rows += [(1000, "hot", "R1"), (1000, "hot", "R1")]  # exact duplicate rows
    return spark.createDataFrame(rows, "id long, key string, region string")


def _dim(spark):
    rows = [("hot", "R1", 1.0), ("hot", "R2", 2.0), (None, "R1", 3.0)] + [(f"k{i}", "R1", float(i)) for i in range(0, 40, 2)]
    return spark.createDataFrame(rows, "d_key string, d_region string, d_val double")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_equals_plain_join(spark, how, null_safe):
    facts, dim = _facts(spark), _dim(spark)
    extra = F.col("region").eqNullSafe(F.col("d_region"))
    plain_cond = (F.col("key").eqNullSafe(F.col("d_key")) if null_safe else F.col("key") == F.col("d_key")) & extra
    want = facts.join(dim, plain_cond, how).collect()
    got = salted_join(facts, dim, [("key", "d_key")], how, extra=extra, null_safe=null_safe, spread=4, hot_share=0.1).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_hot_keys_are_bounded_by_the_share(spark):
    facts = _facts(spark)
    hot = {r["_hot_key"] for r in hot_keys(facts, "key", 0.1).collect()}
    assert hot == {"hot"}
    assert {r["_hot_key"] for r in hot_keys(facts, "key", 0.9).collect()} == set()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_on_empty_and_all_null_facts(spark, how):
    dim = _dim(spark)
    empty = spark.createDataFrame([], "id long, key string, region string")
    assert salted_join(empty, dim, [("key", "d_key")], how, hot_share=0.1).count() == 0
    nulls = spark.createDataFrame([(i, None, "R1") for i in range(20)], "id long, key string, region string")
    for null_safe in (False, True):
        cond = F.col("key").eqNullSafe(F.col("d_key")) if null_safe else F.col("key") == F.col("d_key")
        want = sorted(map(tuple, nulls.join(dim, cond, how).collect()), key=repr)
        got = salted_join(nulls, dim, [("key", "d_key")], how, null_safe=null_safe, spread=4, hot_share=0.1).collect()
        assert sorted(map(tuple, got), key=repr) == want
