"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import salted_join
from orderlake.sources.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link the partners of every ``a`` to the smallest node among them and ``a`` itself."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return salted_join(links, smallest, [("a", "node")])


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``: both long or both text) the smallest node it can reach, as (``node``, ``component``).

    Two steps alternate until nothing changes. First every node links its
    larger partners to its smallest one, then its smaller partners and itself.
    Each component ends as a star around its smallest node, after about as
    many rounds as the logarithm of its size. A star's centre may have any
    number of partners: minima are combined before the shuffle, and the join
    spreads such nodes over tasks. Every round is a written table.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.filter("a <> b").distinct(), "links")
        small = _to_smallest(large).select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("x"))
        links = stored(small.select(F.col("x.b").alias("a"), F.col("x.least").alias("b")).filter("a <> b").distinct(), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
