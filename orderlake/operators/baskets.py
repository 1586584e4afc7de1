"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import salted_join
from orderlake.session import shared_dir


def _numbered(products: DataFrame) -> DataFrame:
    """Distinct product ids with numbers that rise with them, written once so that they stay."""
    shared_dir(products.sparkSession)
    distinct = products.select("product_id").distinct().orderBy("product_id")
    return distinct.select(F.col("product_id").alias("_id"), F.monotonically_increasing_id().alias("_number")).checkpoint()


def _block_pairs(baskets: DataFrame, size: int) -> DataFrame:
    """Each customer's products as pairs of rising lists (``left``, ``right``) of at most ``size`` numbers.

    A usual customer is one pair. The products of a heavy buyer are cut into
    blocks, and every pair of blocks is a row of its own, so that their many
    pairs of products are counted by many tasks.
    """
    items = baskets.groupBy("customer_id").agg(F.array_sort(F.collect_list("_number")).alias("items"))
    usual = items.filter(F.size("items") <= size).select(F.col("items").alias("left"), F.col("items").alias("right"))
    last = F.floor((F.size("items") - 1) / size).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("items", i * size + 1, F.lit(size)))
    blocks = items.filter(F.size("items") > size).select("customer_id", last.alias("last"), F.posexplode(cut).alias("at", "block"))
    met = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    pairs = met.groupBy("customer_id", F.least("at", "other").alias("low"), F.greatest("at", "other").alias("high"))
    heavy = pairs.agg(F.min_by("block", "at").alias("left"), F.max_by("block", "at").alias("right")).select("left", "right")
    return usual.unionByName(heavy)


def bought_together(silver: DataFrame, most: int = 5, block: int = 250) -> DataFrame:
    """For each product the ``most`` other products that share most customers with it.

    Every customer counts once for a pair, however many orders or products they
    have. Ties go to the smaller product id. ``share`` is the part of the
    product's buyers who bought the other one too.
    """
    sold = silver.filter("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
    numbers = _numbered(sold)
    baskets = salted_join(sold, numbers, [("product_id", "_id")]).select("customer_id", "_number").checkpoint()
    buyers = baskets.groupBy(F.col("_number").alias("_bought")).agg(F.count(F.lit(1)).alias("_buyers"))
    pairs = _block_pairs(baskets, block).select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).filter("a < b")
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_customers"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    order = Window.partitionBy("pair.a").orderBy(F.desc("shared_customers"), "pair.b")
    best = counts.select(both, "shared_customers").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    others = numbers.select(F.col("_id").alias("other_product_id"), F.col("_number").alias("_other"))
    return (
        best.join(numbers, F.col("pair.a") == F.col("_number"))
        .join(others, F.col("pair.b") == F.col("_other"))
        .join(buyers, F.col("pair.a") == F.col("_bought"))
        .select(F.col("_id").alias("product_id"), "rank", "other_product_id", "shared_customers", (F.col("shared_customers") / F.col("_buyers")).alias("share"))
    )
