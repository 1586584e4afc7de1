"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and the folder of
stored tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.language import UNKNOWN, languages
from orderlake.llm.packing import pack_sequences
from orderlake.llm.queries import fit_language, fit_toxicity, vocabulary
from orderlake.llm.repeats import cut_repeats
from orderlake.llm.simhash import near_groups, simhash
from orderlake.llm.toxicity import toxicity
from orderlake.sources.tables import read_table, stored

#: A document whose main language has a smaller share of its words is rejected as having none.
LEAST_SHARE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, scores under one half."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return docs.filter(toxicity(spark, "text", model) < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language; those without letters, or without any language that stands out, go."""
    model = fit_language(docs, F.lit(True))
    found = docs.withColumn("_found", languages(spark, "text", model))
    return found.filter((F.col("_found.lang") != UNKNOWN) & (F.col("_found.share") >= LEAST_SHARE)).drop("_found")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows are told apart by numbers of their own. So those without an id, or with
    an id that others have too, go only if their text is a near duplicate. A
    null id counts as the largest.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    prints = stored(rows.select(F.col("_row").alias("id"), "doc_id", simhash("text", words=3).alias("code")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")).alias("first")
    kept = near_groups(prints, radius=3).groupBy("component_id").agg(first).select(F.col("first.id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that occurred earlier; those with nothing left go."""
    cut = cut_repeats(docs, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept_bytes").cast("string"))
    return cut.withColumn("text", text).filter("text <> ''").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 1024 tokens, with their ids."""
    return pack_sequences(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is a table that the next stage reads."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
