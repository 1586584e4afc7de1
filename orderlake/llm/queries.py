"""Jobs that run each text operator over the stored tables of a folder.

Each takes ``(spark, tables_dir)`` and covers its whole table. Folders of
tokenizer files come from ``tokenizer_dir`` or the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import language as lang_model
from orderlake.llm import linechain
from orderlake.llm import toxicity as toxic_model
from orderlake.llm.bpe import bpe_round_trip
from orderlake.llm.hamming import nearest_codes, sign_code
from orderlake.llm.ngrams import labelled_sample
from orderlake.llm.packing import pack_sequences
from orderlake.llm.prefixes import WIDTH, prefix_nodes, turn_paths
from orderlake.llm.quality import clean_lines
from orderlake.llm.repeats import cut_repeats
from orderlake.llm.simhash import simhash_groups
from orderlake.llm.urls import ALLOW, BLOCK, content_rules, judge_urls, listed_sites, read_site_rules
from orderlake.llm.whitening import whiten
from orderlake.sources.tables import read_table, stored

#: Texts a label that the classifiers are fitted on at most, and the bytes of the longest; longer texts give pieces.
SAMPLE_ROWS, SAMPLE_BYTES = 800, 20_000

SITES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row from its id alone, for held-out tests."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row a piece, with a checksum of its ids."""
    pieces = pack_sequences(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from these."""
    coded = bpe_round_trip(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json", tokenizer_dir))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of all documents and whether each is kept after line-first cleaning."""
    cleaned = clean_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.drop("text", "clean_text")


def fit_language(documents: DataFrame, learn: Column) -> lang_model.LanguageModel:
    """Language model from a bounded sample of the rows that ``learn`` allows."""
    known = documents.filter(learn).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    rows = labelled_sample(documents, known, "doc_id", SAMPLE_ROWS, SAMPLE_BYTES)
    return lang_model.train([text for text, _ in rows], [lang for _, lang in rows])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language mixture of all documents, learnt from two of three folds."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = fit_language(documents, ~held_out)
    found = documents.select("doc_id", held_out.alias("held_out"), lang_model.languages(spark, "text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"), "found.mixture")


def fit_toxicity(documents: DataFrame, labels: DataFrame, learn: Column) -> toxic_model.ToxicityModel:
    """Toxicity model from a bounded sample of the labelled rows that ``learn`` allows."""
    known = labels.filter(learn).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    rows = labelled_sample(documents, known, "doc_id", SAMPLE_ROWS, SAMPLE_BYTES)
    return toxic_model.train([text for text, _ in rows], [toxic for _, toxic in rows])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of all documents, learnt from four of five folds of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxic_model.toxicity(spark, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The nearest rows by binary code for every fiftieth embedding."""
    codes = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.filter(F.col("id") % 50 == 0), k)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"), words=3, radius=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, tables_dir: str, rules_path: str | None = None) -> DataFrame:
    """Verdict on the address of every page; ``rules_path`` names a CSV file of site rules to use instead of the built-in ones."""
    sites = read_site_rules(spark, rules_path) if rules_path else listed_sites(spark, SITES)
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, sites.unionByName(content_rules(spark))).drop("url")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all documents lose when strings of 100 bytes that occurred earlier are cut."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of all embeddings."""
    return whiten(read_table(spark, tables_dir, "embeddings"), components=16)


def fit_quality(documents: DataFrame, labels: DataFrame, learn: Column) -> linechain.ChainModel:
    """Line model of quality from a bounded sample of the labelled rows that ``learn`` allows."""
    known = labels.filter(learn).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    rows = labelled_sample(documents, known, "doc_id", SAMPLE_ROWS, SAMPLE_BYTES)
    return linechain.train([text for text, _ in rows], [good for _, good in rows])


def document_quality(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """Quality score of all documents, learnt from four of five folds of the labels; good from ``least`` on.

    Empty and null texts get the score of a line without features. A null id
    gives a null ``held_out``.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = fit_quality(documents, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), linechain.text_quality(spark, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def branched_paths(paths: DataFrame, family: int = 5, most: int = 9) -> DataFrame:
    """Conversations that open like another one, as branches of a dialogue do.

    The first ``h`` turns of each are those of the first conversation of its
    family (ids from one multiple of ``family`` to the next), or none if there
    is no such conversation. ``h`` follows from a checksum of the id.
    """
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % most * WIDTH
    start = F.col("conv_id") - F.col("conv_id") % family
    openings = paths.filter(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("_start"), F.substring("path", 1, most * WIDTH).alias("_opening"))
    opening = F.substring(F.coalesce("_opening", F.lit(b"")), F.lit(1), head.cast("int"))
    joined = paths.join(openings, start == F.col("_start"), "left")
    return joined.select("conv_id", F.concat(opening, F.substring("path", (head + 1).cast("int"), F.octet_length("path"))).alias("path"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct prefix of the branched conversations, with its size and what sharing it saves."""
    paths = stored(turn_paths(read_table(spark, tables_dir, "conversations")), "turns")
    return prefix_nodes(branched_paths(paths))
