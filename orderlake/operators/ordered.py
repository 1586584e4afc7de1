"""Row-order operators that stay parallel when one key holds most rows.

A window partitioned by a key sends all of that key's rows to one task. These
helpers range-partition on (key, order) instead, so a hot key is spread over
many tasks in sorted runs. Each task works on its own run; the few rows at run
boundaries are then fixed up from a table with one row per run, whose size is
bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import shared_dir

_RUN = "_run"


def _runs(df: DataFrame, sort_cols: Sequence[str], partitions: int | None) -> DataFrame:
    """Range-partition into sorted runs and number them, written once to the checkpoint folder.

    Later steps read the runs in several branches; the reliable checkpoint
    makes every branch see the same run of every row (two separately planned
    range shuffles need not draw the same bounds) and cuts the lineage, so a
    lost executor re-reads the runs instead of recomputing them.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order = [F.col(c).asc_nulls_first() for c in sort_cols]
    # Without a fixed count, adaptive execution may merge small neighbouring
    # ranges; merged ranges stay contiguous and in order, which is all the
    # run logic needs.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.withColumn(_RUN, F.spark_partition_id()).checkpoint(eager=True)


def _all_equal(pairs: Sequence[tuple[Column, Column]]) -> Column:
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & a.eqNullSafe(b)
    return cond


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the same key.

    Rows are ordered by ``order`` within each key; ``order`` must make rows of
    a key distinct. ``has_prev`` tells whether a previous row exists.
    """
    ranged = _runs(df, [*keys, *order], partitions)
    w = Window.partitionBy(_RUN, *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.select(
        *df.columns,
        _RUN,
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
    )
    # One row per run: its first (key, order) and its last (key, order, carry).
    edges = ranged.groupBy(_RUN).agg(
        F.min(F.struct(*[F.col(c) for c in (*keys, *order)])).alias("head"),
        F.max(F.struct(*[F.col(c) for c in (*keys, *order)], *[F.col(c).alias(f"v_{c}") for c in carry])).alias("tail"),
    )
    runs_in_order = Window.orderBy(_RUN)
    fixes = (
        edges.withColumn("before", F.lag("tail").over(runs_in_order))
        .filter(F.col("before").isNotNull() & _all_equal([(F.col(f"head.{k}"), F.col(f"before.{k}")) for k in keys]))
        .select(
            F.col(_RUN).alias("_fix_run"),
            *[F.col(f"head.{c}").alias(f"_fix_{c}") for c in (*keys, *order)],
            *[F.col(f"before.v_{c}").alias(f"_fix_prev_{c}") for c in carry],
        )
    )
    joined = local.join(
        F.broadcast(fixes),
        (F.col(_RUN) == F.col("_fix_run"))
        & (F.col("_rn") == 1)
        & _all_equal([(F.col(c), F.col(f"_fix_{c}")) for c in (*keys, *order)]),
        "left",
    )
    is_head = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        *[F.when(is_head, F.col(f"_fix_prev_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in carry],
        (~is_head | F.col("_fix_run").isNotNull()).alias("has_prev"),
    )


def latest_before(
    df: DataFrame,
    arrival: str,
    value: str,
    out: str = "latest_before",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a strictly smaller ``arrival``.

    Null when no row arrived earlier. Equal arrivals never split across runs,
    so "strictly earlier" is exact at run boundaries.
    """
    ranged = _runs(df, [arrival], partitions)
    micros = F.unix_micros(F.col(arrival)) if dict(df.dtypes)[arrival].startswith("timestamp") else F.col(arrival)
    ranged = ranged.withColumn("_arr", micros)
    w = Window.partitionBy(_RUN).orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(w))
    per_run = ranged.groupBy(_RUN).agg(F.max(value).alias("_run_max"))
    carried = per_run.select(
        F.col(_RUN).alias("_carry_run"),
        F.max("_run_max").over(Window.orderBy(_RUN).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = local.join(F.broadcast(carried), F.col(_RUN) == F.col("_carry_run"), "left")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.select(*df.columns, best.alias(out))


def count_below(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """Each distinct ``value`` with ``below``, the number of rows whose value is strictly smaller.

    Equal values are counted before they are sorted, so a value that most rows
    share is one row here. Null is the smallest value.
    """
    ranged = _runs(df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows")), [value], partitions)
    before = Window.partitionBy(_RUN).orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.sum("_rows").over(before))
    carried = ranged.groupBy(F.col(_RUN).alias("_carry_run")).agg(F.sum("_rows").alias("_run_rows"))
    earlier = Window.orderBy("_carry_run").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("_carry_run", F.sum("_run_rows").over(earlier).alias("_carry"))
    joined = local.join(F.broadcast(carried), F.col(_RUN) == F.col("_carry_run"))
    return joined.select(value, (F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0))).alias("below"))


def latest_mark(df: DataFrame, order: Sequence[str], mark: Column, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the nearest row up to this one, in the whole ``order``, where ``mark`` holds.

    ``order`` must make rows distinct. Marks of the first row of every key, with the
    key leading the order, keep keys apart.
    """
    marked = df.withColumn("_marked", F.when(mark, F.col(value)))
    ranged = _runs(marked, order, partitions)
    rows = [F.col(c).asc_nulls_first() for c in order]
    so_far = Window.partitionBy(_RUN).orderBy(*rows).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last("_marked", ignorenulls=True).over(so_far))
    place = F.when(F.col("_marked").isNotNull(), F.struct(*order, "_marked"))
    ends = ranged.groupBy(F.col(_RUN).alias("_carry_run")).agg(F.max(place)["_marked"].alias("_end"))
    earlier = Window.orderBy("_carry_run").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_carry_run", F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    joined = local.join(F.broadcast(carried), F.col(_RUN) == F.col("_carry_run"))
    return joined.select(*df.columns, F.coalesce("_local", "_carry").alias(out))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    tie_key: Sequence[str],
    rank_col: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked from 1.

    Ranking happens twice: first inside (group, hash bucket of ``tie_key``),
    keeping at most ``k`` per bucket, then inside the group among those few
    candidates. A group with millions of members is thus ranked by
    ``spread`` tasks, and the final step sees at most ``k * spread`` rows.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in tie_key]), F.lit(spread))
    w1 = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    candidates = df.withColumn("_bucket", bucket).withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = (Window.partitionBy(*groups) if groups else Window).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(w2))
        .filter(F.col(rank_col) <= k)
        .drop("_bucket", "_r1")
    )
