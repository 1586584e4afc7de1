"""Held-out accuracy of the classifiers, and the whole pipeline, on the stored tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.language import languages, train
from orderlake.llm.ngrams import labelled_sample
from orderlake.llm.toxicity import score_column


def test_languages_of_held_out_documents(spark, small_tables):
    found = queries.document_languages(spark, small_tables).filter("held_out")
    rows = found.join(spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_mixtures_and_texts_without_letters(spark):
    # Invented words of two "languages" with different letters.
    north, south = "brak drok krub " * 30, "lila solo mani " * 30
    model = train([north, south], ["north", "south"])
    texts = [north, south + north, "12 ½ !", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", languages(spark, "text", model).alias("x"))
    got = {r.i: r.x for r in frame.collect()}
    assert got[0].lang == "north" and len(got[0].mixture) == 1
    assert {m.lang for m in got[1].mixture} == {"north", "south"} and abs(got[1].share - 0.5) < 0.05
    assert [(got[i].lang, got[i].share) for i in (2, 3, 4)] == [("und", 0.0)] * 3


def test_samples_are_filled_from_long_texts(spark):
    # Made-up texts: "mixed" has enough short ones among long ones, "few" has one short one, "long" has none.
    texts = [("mixed", f"{i} " + "é" * (200 if i % 4 else 5)) for i in range(40)]
    texts += [("few", "short"), ("few", "ab" * 100), ("long", "é" * 101), ("long", "cd" * 26), ("none", None)]
    documents = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string")
    sample = labelled_sample(documents, documents.selectExpr("doc_id id", "lang label"), "doc_id", per_label=6, most_bytes=51)
    got = {lang: sorted(t for t, own in sample if own == lang) for _, lang in sample}
    assert {lang: len(own) for lang, own in got.items()} == {"mixed": 6, "few": 5, "long": 6}
    assert set(got["mixed"]) <= {t for _, t in texts if t}
    assert "short" in got["few"] and sum(map(len, got["few"])) == 205
    assert "".join(got["long"]).count("é") >= 98 and all(len(t.encode()) <= 51 for t, _ in sample)


def test_no_language_is_found_when_none_was_learnt(spark):
    frame = spark.createDataFrame([("some words",), (None,)], "text string").select(languages(spark, "text", train([], [])).alias("x"))
    assert [(r.x.lang, r.x.share, r.x.mixture) for r in frame.collect()] == [("und", 0.0, [])] * 2


def test_toxicity_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = queries.document_toxicity(spark, tables).filter("held_out")
    rows = scored.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.04 * len(clean)
    texts = dict(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit(""))).collect())
    long = sorted(clean, key=lambda r: len(texts[r.doc_id]))[-len(clean) // 4 :]
    assert sum(r.predicted for r in long) <= max(2, 2 * len(long) * sum(r.predicted for r in clean) / len(clean))


def test_length_alone_makes_no_text_toxic(spark, data_root):
    """Clean documents joined to books of twenty, under a model that hasn't seen them."""
    tables = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    model = queries.fit_toxicity(documents, labels, queries.fold("doc_id", 5) != 0)
    held = documents.join(labels, "doc_id").filter((queries.fold("doc_id", 5) == 0) & F.col("text").isNotNull())
    clean, toxic = ([r.text for r in held.filter(F.col("toxic") == t).orderBy("doc_id").collect()] for t in (0, 1))
    books = [" ".join(clean[i : i + 20]) for i in range(0, len(clean) - 19, 20)]
    assert (score_column(pa.array(books), model) >= 0.5).mean() < 0.1
    assert score_column(pa.array([" ".join(toxic[:20])]), model)[0] >= 0.5
