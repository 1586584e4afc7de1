"""Character n-grams of whole texts as numpy arrays, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.textbatch import row_blocks
from orderlake.sources.tables import stored

#: Bytes that one step handles, so that its arrays stay in the processor's cache.
STEP = 1 << 19


def _letters() -> np.ndarray:
    """Lower-cased ASCII letters and all bytes of other scripts stay; everything else separates words."""
    table = np.zeros(256, np.uint8)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


_LETTERS = _letters()


class Words:
    """The words of a few texts in one buffer, every word between two zero bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        clean = np.zeros(len(data) + len(offsets) + 1, np.uint8)
        rows = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
        clean[np.arange(len(data)) + rows] = _LETTERS[data]
        self.bytes = clean
        inside = clean != 0
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        self.ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        #: Where each text's bytes begin, after a zero, and where the last one's end.
        self.text_at = offsets + np.arange(len(offsets))
        #: The first word of every text, and the number of words after the last.
        self.of_text = np.searchsorted(self.starts, self.text_at)

    def grams(self, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash bucket of the ``size`` bytes from each place on, and whether they lie in one word with its borders."""
        b = self.bytes
        n = max(0, len(b) - size + 1)
        code = np.zeros(n, np.uint32)
        whole = np.ones(n, bool)
        for i in range(size):
            part = b[i : i + n]
            code *= np.uint32(0x01000193)
            code ^= part
            if 0 < i < size - 1:
                whole &= part != 0
        code *= np.uint32(0x9E3779B1)
        return code >> np.uint32(32 - (buckets.bit_length() - 1)), whole


def word_steps(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """The texts of a block in steps of about ``STEP`` bytes: first row, end row, their words."""
    for first, end in row_blocks(offsets, STEP):
        own = offsets[first : end + 1]
        yield first, end, Words(data[own[0] : own[-1]], own - own[0])


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``, 0 for an empty run."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def labelled_sample(documents: DataFrame, labels: DataFrame, id_column: str, per_label: int, most_bytes: int) -> list[tuple]:
    """Pairs of text and label, up to ``per_label`` of every label, chosen by a hash of the id.

    ``labels`` has ``id`` and ``label``. No text is longer than ``most_bytes``, which
    bounds the size of the sample. Texts within that length come first. A label
    with too few of them is filled up with pieces of its longer texts: one of
    each, then a second one, and so on. The rows are chosen without their texts,
    and the choice is broadcast, so no text is shuffled whole.
    """
    texts = documents.select(F.col(id_column).alias("id"), "text").filter("text is not null")
    sizes = texts.groupBy("id").agg(F.min(F.octet_length("text")).alias("bytes"))
    known = labels.filter("id is not null and label is not null").select("id", "label").distinct().join(sizes, "id")
    place = F.shiftrightunsigned(F.xxhash64("id"), 1)  # from 0 to 2 ** 63, evenly
    pieces = F.greatest(F.ceil(F.col("bytes") / most_bytes), F.lit(1)).cast("int")
    known = stored(known.select("id", "label", place.alias("place"), pieces.alias("pieces"), (pieces > 1).alias("long")), "labelled")
    counts = known.groupBy("label", "long").agg(F.count(F.lit(1)).alias("rows"))
    # The smallest hashes of a label lie below a limit that its number of rows tells, so few rows are ranked.
    low = known.join(F.broadcast(counts), ["label", "long"]).filter(F.col("place") / 2.0**63 * F.col("rows") <= 2 * per_label)
    turns = low.withColumn("turn", F.explode(F.sequence(F.lit(0), F.least("pieces", F.lit(per_label)) - 1)))
    ranked = turns.withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy("long", "turn", "place", "id")))
    piece = ((F.pmod("place", "pieces") + F.col("turn")) % F.col("pieces")).cast("int").alias("piece")
    chosen = ranked.filter(F.col("n") <= per_label).select("id", "label", piece)
    part = F.substring(F.col("text").cast("binary"), F.col("piece") * most_bytes + 1, F.lit(most_bytes)).alias("part")
    rows = texts.join(F.broadcast(chosen), "id").select("id", "piece", "label", part).orderBy("id", "piece").collect()
    return [(bytes(r.part).decode(errors="ignore"), r.label) for r in rows]  # a cut may go through a character
