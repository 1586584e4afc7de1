"""Places under one name, whatever way it was spelt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import salted_join
from orderlake.operators.quality import normalize_place_name


def place_representatives(gold: DataFrame) -> DataFrame:
    """For each spelling of a province, the (region, province) pair that its place is shown by.

    Spellings are the same place if they agree in lower case, without outer
    white space and in composed Unicode. The pair that sold most items stands
    for the place, ties to the smaller text; one without a region only if there
    is no other. Only distinct pairs reach Python.
    """
    pairs = gold.groupBy("region", "city_province").agg(F.sum("total_items").alias("items"))
    named = pairs.withColumn("place", normalize_place_name("city_province"))
    best = F.min(F.struct((F.col("region") == "").alias("unknown"), (-F.col("items")).alias("least"), "region", "city_province")).alias("best")
    chosen = named.groupBy("place").agg(best, F.collect_set("city_province").alias("spellings"))
    return chosen.select(F.explode("spellings").alias("_spelling"), F.col("best.region").alias("_region"), F.col("best.city_province").alias("_province"))


def unified_places(gold: DataFrame) -> DataFrame:
    """Gold with all spellings of a province merged: one row per window and place, overall sums unchanged."""
    joined = salted_join(gold, place_representatives(gold), [("city_province", "_spelling")])
    return joined.groupBy("window_start", "window_end", F.col("_region").alias("region"), F.col("_province").alias("city_province")).agg(
        F.sum("total_sales").alias("total_sales"), F.sum("total_items").alias("total_items")
    )
