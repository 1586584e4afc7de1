"""Joins whose fact side may hold one key for a large share of all rows.

A sort-merge join sends every row of a key to one task; adaptive execution
can split such a partition only when both join inputs are plain shuffles,
which is not the case when the other side was just aggregated (deduplicated
dimensions, distinct key lists). ``salted_join`` handles hot keys itself:

1. count fact rows per key (a map-side aggregate) and keep the keys above
   ``hot_share`` of all rows; there are at most ``1 / hot_share`` of them, so
   that list is broadcast with a proven size bound;
2. give each fact row of a hot key a salt from a hash of the row, spreading
   the key over ``spread`` tasks; other rows get salt 0;
3. copy each other-side row of a hot key once per salt, the rest once;
4. join on key and salt.

Every fact row meets exactly the rows it would meet in a plain join, so the
result is the same for inner, left, left-semi and left-anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _equal(a: Column, b: Column, null_safe: bool) -> Column:
    return a.eqNullSafe(b) if null_safe else a == b


def hot_keys(facts: DataFrame, key: str, hot_share: float = 0.001, null_safe: bool = False) -> DataFrame:
    """Keys holding more than ``hot_share`` of the fact rows (at most ``1 / hot_share`` keys)."""
    total = facts.select(F.count(F.lit(1))).scalar()
    counts = facts.groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_hot_rows"))
    hot = counts.filter(F.col("_hot_rows") > total * F.lit(hot_share))
    if not null_safe:
        hot = hot.filter(F.col("_hot_key").isNotNull())
    return hot.select("_hot_key", F.lit(True).alias("_is_hot"))


def hot_key_lists(facts: DataFrame, keys: Sequence[str], hot_share: float = 0.001) -> list[DataFrame]:
    """The hot keys of several columns, for joins one after another that would each count again.

    Frequencies come from a sketch of fixed size, so nothing is shuffled by key.
    It may take a key just below ``hot_share`` for a hot one, which changes no result.
    """
    most = int(1 / hot_share)
    sketches = [F.expr(f"approx_top_k(`{key}`, {most}, {10 * most})").alias(f"_top{i}") for i, key in enumerate(keys)]
    counted = facts.agg(F.count(F.lit(1)).alias("_rows"), *sketches)
    lists = [counted.select("_rows", F.explode(f"_top{i}").alias("_top")) for i in range(len(keys))]
    hot = (F.col("_top.count") > F.col("_rows") * F.lit(hot_share)) & F.col("_top.item").isNotNull()
    return [found.filter(hot).select(F.col("_top.item").alias("_hot_key"), F.lit(True).alias("_is_hot")) for found in lists]


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "inner",
    extra: Column | None = None,
    null_safe: bool = False,
    spread: int = 32,
    hot_share: float = 0.001,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``other`` on column pairs ``on``, spreading hot keys of the first pair.

    Column names of the two sides must differ. ``extra`` adds a condition;
    ``null_safe`` makes the key pairs match null to null. ``hot`` passes a
    hot-key list from ``hot_keys`` to reuse; any list gives the same result,
    it only decides which keys are spread.
    """
    fact_key, other_key = on[0]
    if hot is None:
        hot = hot_keys(facts, fact_key, hot_share, null_safe)
    hot = F.broadcast(hot)
    is_hot = F.coalesce(F.col("_is_hot"), F.lit(False))

    row_salt = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(spread))
    salted_facts = (
        facts.join(hot, _equal(F.col(fact_key), F.col("_hot_key"), null_safe), "left")
        .withColumn("_fact_salt", F.when(is_hot, row_salt).otherwise(F.lit(0)))
        .drop("_hot_key", "_is_hot")
    )
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    salted_other = (
        other.join(hot, _equal(F.col(other_key), F.col("_hot_key"), null_safe), "left")
        .withColumn("_other_salt", F.explode(salts))
        .drop("_hot_key", "_is_hot")
    )
    cond = F.col("_fact_salt") == F.col("_other_salt")
    for a, b in on:
        cond = cond & _equal(F.col(a), F.col(b), null_safe)
    if extra is not None:
        cond = cond & extra
    joined = salted_facts.join(salted_other, cond, how)
    return joined.drop("_fact_salt", "_other_salt")
