"""Find the licence of every file in a tree of files.

Lines that speak of a licence are compared with the headers by which files
name one, alone and joined with the lines around them, since headers are
wrapped. Licence files (LICENSE, COPYING) are also compared as a whole with the
full text of each licence. All of these are sparse TF-IDF vectors of words, and
their cosine is a join on words. A licence file stands for its directory. A
file without a licence of its own inherits from the nearest directory above
it that has one.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import salted_join
from orderlake.sources.tables import stored

PROPRIETARY = "proprietary"
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Headers by which files name their licence.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _GNU.format("General", 3)),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _GNU.format("General", 2)),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", _GNU.format("Lesser General", 3)),
    ("LGPL-2.1", _GNU.format("Lesser General", "2.1")),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    (PROPRIETARY, "Copyright, all rights reserved"),
]
#: Lines over which a header may be wrapped.
HEADER_LINES = 4
#: Cosine from which a licence file is taken for a licence's full text; English prose shares its common words with all of them.
LEAST_TEXT = 0.8
LICENSE_LINE = r"(?i)licen[cs]e|copyright|rights reserved|public domain"
LICENSE_FILE = r"(?i)^(?:license|licence|copying|unlicense)(?:[.-][a-z0-9.-]+)?$"
_WORD = r"[a-z0-9]+"


def full_texts() -> list[tuple[str, str]]:
    """Name and full text of every known licence."""
    return [(p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def _vectors(templates: list[tuple[str, str]]) -> tuple[list[tuple[int, str, str, float]], dict[str, float], float]:
    """Normalised weights (template, licence, word, weight), every word's rarity, and that of unknown words."""
    words = [re.findall(_WORD, text.lower()) for _, text in templates]
    sets = [set(own) for own in words]
    holders = {w: sum(w in own for own in sets) for w in set().union(*sets)}
    rarity = {w: math.log((1 + len(words)) / (1 + n)) + 1 for w, n in holders.items()}
    rows = []
    for number, own in enumerate(words):
        weights = {w: own.count(w) * rarity[w] for w in sets[number]}
        size = math.sqrt(sum(v * v for v in weights.values()))
        rows += [(number, templates[number][0], w, v / size) for w, v in weights.items()]
    return rows, rarity, math.log(1 + len(words)) + 1


def _matches(pieces: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of every ``piece`` of a file that fits a template."""
    spark = pieces.sparkSession
    vectors, rarity, unknown = _vectors(templates)
    weights = F.broadcast(spark.createDataFrame(vectors, "template int, license string, word string, weight double"))  # a row a template's word
    rare = F.broadcast(spark.createDataFrame(list(rarity.items()), "word string, rarity double"))
    # A piece that occurs twice in a file has all its words counted twice, which leaves the cosine as it is.
    words = pieces.select("path", F.xxhash64("piece").alias("at"), F.explode(F.regexp_extract_all(F.lower("piece"), F.lit(f"({_WORD})"))).alias("word"))
    counted = words.groupBy("path", "at", "word").agg(F.count(F.lit(1)).alias("n"))
    weighted = counted.join(rare, "word", "left").withColumn("own", F.col("n") * F.coalesce("rarity", F.lit(unknown)))
    sizes = weighted.groupBy("path", "at").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("size"))
    dots = weighted.join(weights, "word").groupBy("path", "at", "template", "license").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
    matches = dots.join(sizes, ["path", "at"]).withColumn("similarity", F.round(F.col("dot") / F.col("size"), 6))
    return matches.filter(F.col("similarity") >= least).select("path", "license", "similarity")


def _header_pieces(text: Column) -> Column:
    """Every run of up to ``HEADER_LINES`` lines with a line that speaks of a licence, each joined to one line."""

    def runs(lines: Column) -> Column:
        places = F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(LICENSE_LINE), i)), lambda i: i.isNotNull())
        spans = [(back, n) for n in range(1, HEADER_LINES + 1) for back in range(n)]
        whole = lambda i, back, n: F.when((i >= back) & (i - back + n <= F.size(lines)), F.array_join(F.slice(lines, i - back + 1, F.lit(n)), " "))
        return F.flatten(F.transform(places, lambda i: F.array(*[whole(i, back, n) for back, n in spans])))

    # As a variable of the outer function, the split lines are made once a text.
    found = F.flatten(F.transform(F.array(F.split(text, "\n", -1)), runs))
    return F.array_distinct(F.filter(found, lambda x: x.isNotNull()))


def _is_license_file(path: str | Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENSE_FILE)


def own_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text", least: float = 0.6) -> DataFrame:
    """The best match (``path``, ``license``, ``similarity``) of every file that fits a header or a full text.

    A full text counts before a header, and a named licence before a mere claim of copyright, which stands in most licensed files too.
    """
    rows = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    speaking = rows.filter(F.col("text").rlike(LICENSE_LINE))
    headers = _matches(speaking.select("path", F.explode(_header_pieces(F.col("text"))).alias("piece")), HEADERS, least)
    texts = _matches(rows.filter(_is_license_file("path")).select("path", F.col("text").alias("piece")), full_texts(), LEAST_TEXT)
    rank = F.when(F.col("license") == PROPRIETARY, 0).otherwise(1)
    matches = headers.withColumn("rank", rank).unionByName(texts.withColumn("rank", F.lit(2)))
    best = F.max(F.struct("rank", "similarity", "license")).alias("best")
    return matches.groupBy("path").agg(best).select("path", "best.license", "best.similarity")


def scan_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text", least: float = 0.6) -> DataFrame:
    """Add ``license``, ``similarity`` and ``license_from`` to every file; its text is left out.

    ``license_from`` is the file itself, the directory that it inherits from, or
    null when no licence is found. Of several licence files in a directory, the
    closest match counts, and a claim of copyright only without another; ties go to the name that sorts last. Rows with a null
    path have no licence; repeated paths get one licence, from all their texts.
    """
    others = files.drop(text_column, "license", "similarity", "license_from")
    own = stored(own_licenses(files, path_column, text_column, least), "licenses")
    folder = lambda path: F.regexp_extract(path, r"^(?s)(.*)/[^/]*$", 1)
    best = F.max(F.struct(F.col("license") != PROPRIETARY, "similarity", "license")).alias("best")
    holders = own.filter(_is_license_file("path")).groupBy(folder(F.col("path")).alias("above")).agg(best)
    folders = others.select(folder(F.col(path_column)).alias("folder")).filter("folder is not null").distinct()
    parts = F.split("folder", "/", -1)
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")
    nearest = folders.select("folder", above).distinct().join(holders, "above")
    nearest = nearest.groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "best")).alias("near"))
    nearest = stored(nearest.select("folder", F.col("near.above").alias("near_folder"), F.col("near.best").alias("near_best")), "folders")
    own = own.select(F.col("path").alias("own_path"), F.col("license").alias("own_license"), F.col("similarity").alias("own_similarity"))
    placed = others.withColumn("_folder", folder(F.col(path_column))).join(own, F.col(path_column) == F.col("own_path"), "left")
    found = salted_join(placed, nearest, [("_folder", "folder")], "left")
    return found.withColumns(
        {
            "license": F.coalesce("own_license", "near_best.license"),
            "similarity": F.coalesce("own_similarity", "near_best.similarity"),
            "license_from": F.coalesce("own_path", "near_folder"),
        }
    ).drop("own_path", "own_license", "own_similarity", "folder", "near_folder", "near_best", "_folder")
