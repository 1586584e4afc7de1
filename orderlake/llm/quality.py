"""Line-first cleaning of documents with Spark's own functions.

Every line is judged by itself: by its punctuation, by looking like a
navigation bar, and by being site boilerplate. Lines that fail are removed.
A document that loses too large a part of its text that way is rejected. All
of it happens within a row, so nothing is shuffled and a hot source or a group
of copies costs no more than other rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
#: So many repeated windows are looked up one by one; more are found by sorting.
FEW = 32
#: Page furniture stands in lines of its own, up to so many characters.
FURNITURE_LENGTH = 200
#: A line fails with more punctuation marks than one in so many characters.
CHARACTERS_PER_MARK = 8
#: Menu entries are set apart by these; a line of at least so many of them is a navigation bar.
NAVIGATION = r"(?:\s[|»›•·>]\s[^|»›•·>]*){3}"
#: Sentences of page furniture.
BOILERPLATE = (
    r"(?i)\b(?:enable javascript|javascript is (?:disabled|required)|accept (?:all )?cookies|uses cookies|cookie policy"
    r"|privacy policy|terms of (?:use|service)|all rights reserved|lorem ipsum|subscribe to our newsletter|sign up for our"
    r"|skip to (?:main )?content|back to top|click here to)\b"
)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK + "+"))


def _window_hashes(words: Column, width: int) -> Column:
    return F.when(
        F.size(words) > width,
        F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])),
    ).otherwise(F.array().cast("array<bigint>"))


def _covered(at: Column, width: int) -> Column:
    """Words covered by windows at ascending places."""
    steps = F.transform(at, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - x, F.lit(width))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)


def _repeated_words(hashes: Column, ordered: Column, width: int) -> Column:
    """How many words lie in windows that occur twice or more; ``ordered`` has the windows' hashes sorted."""
    twice = F.array_distinct(F.filter(ordered, lambda h, i: (i > 0) & (F.get(ordered, i - 1) == h)))

    def few(found: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.when(F.array_contains(found, h), i))
        return bound(F.filter(at, lambda i: i.isNotNull()), lambda x: _covered(x, width))

    def many(ranked: Column) -> Column:
        # Equal windows are neighbours once sorted; the places of those are then sorted back.
        same = lambda x, i: (F.get(ranked, i - 1)["h"] == x["h"]) | (F.get(ranked, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(ranked, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return bound(
        twice,
        lambda found: F.when(F.size(found) == 0, F.lit(0).cast("long"))
        .when(F.size(found) <= FEW, few(found))
        .otherwise(bound(bound(F.sort_array(placed), many), lambda x: _covered(x, width))),
    )


def line_passes(line: Column) -> Column:
    """Whether a line stays: blank lines do, and lines that no rule hits."""
    marks = F.length(F.regexp_replace(line, r"[^\p{Punct}]+", ""))
    return (marks * CHARACTERS_PER_MARK <= F.length(line) + CHARACTERS_PER_MARK) & ~line.rlike(NAVIGATION) & ~((F.length(line) <= FURNITURE_LENGTH) & line.rlike(BOILERPLATE))


def clean_lines(documents: DataFrame, text_column: str = "text", most_lost: float = 0.3) -> DataFrame:
    """Add the measures of each text, its ``clean_text``, the share ``lost`` of its characters, and ``kept``.

    Measures: ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows found twice or more;
    ``base_failed``, under 50 words or more than half of them in such windows.
    Null text counts as a text without words. Other columns pass through;
    those named like an added one are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.split(text, "\n", -1)
    worded = bound(F.filter(lines, lambda x: x.rlike(WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    measured = (
        documents.withColumns(
            {
                "_words": words_of(text),
                "word_chars": F.length(F.regexp_replace(text, BLANK + "+", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": worded.cast("long"),
                "clean_text": F.array_join(F.filter(lines, line_passes), "\n"),
            }
        )
        .withColumns({"n_words": F.size("_words").cast("long"), "_hashes": _window_hashes(F.col("_words"), 3)})
        .withColumn("_ordered", F.sort_array("_hashes"))
        .withColumn("n_repeat_words", _repeated_words(F.col("_hashes"), F.col("_ordered"), 3))
    )
    lost = F.lit(1.0) - F.length("clean_text") / F.greatest(F.length(text), F.lit(1))
    return (
        measured.withColumn("lost", lost)
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost))
        .drop("_words", "_hashes", "_ordered")
    )
