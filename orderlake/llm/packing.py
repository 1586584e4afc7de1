"""Pack tokenised documents into fixed-length training sequences.

Packing is online and in bounded space. A task reads its documents in order
and keeps a fixed number of sequences open. A document's token ids are cut
into whole sequences and a rest; the rest goes to the open sequence that it
fills best. When none has room, the fullest is closed and a new one opened.
What is still open when the partition ends (at most ``open_windows``
sequences a task, however long the input) is merged in a second, much
smaller pass, longest pieces first.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.bpe import byte_letters
from orderlake.llm.textbatch import PieceTokens, text_blocks
from orderlake.sources.tables import stored

#: The split pattern of byte-level vocabularies of this family.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Open sequences of this many tasks meet in one task of the merging pass.
MERGED_TASKS = 64
#: Bytes of text that one step encodes, and distinct pieces whose ids a task remembers: both bound its memory.
STEP_BYTES, KNOWN_PIECES = 1 << 20, 500_000


def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Bytes that end, and bytes that begin, a character that is surely not white space."""
    graphic = np.zeros(256, bool)
    graphic[0x21:0x7F] = True
    two_byte_lead = np.zeros(256, bool)
    two_byte_lead[0xC3:0xE0] = True
    return graphic, two_byte_lead


_GRAPHIC, _LEAD = _byte_kinds()


def piece_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where the split pattern always ends a token: row starts, and around a lone blank.

    A blank between two characters that aren't white space begins the next
    word; a lone line feed there is a token of its own.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        begins = _GRAPHIC[data] | _LEAD[data]
        ends = _GRAPHIC[data]
        ends[1:] |= (data[1:] >= 0x80) & _LEAD[data[:-1]]
        alone = ends[:-2] & begins[2:]
        line = alone & (data[1:-1] == 0x0A)
        cut[1:-2] = alone & (data[1:-1] == 0x20) | line
        cut[2:-1] |= line
    cut[offsets] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def _encoder(spec: str) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """Encodes pieces of text under one byte-level vocabulary file."""
    parsed = json.loads(spec)
    value = {letter: b for b, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(value[c] for c in k): i for k, i in parsed["model"]["vocab"].items() if k not in special}
    coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    marks = [s.encode() for s in special]

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        together = b"\n".join(pieces)
        if any(m in together for m in marks):  # seldom, so not asked for every piece
            ids = [coder.encode(p.decode(), allowed_special="all") for p in pieces]
        else:
            ids = [coder.encode_ordinary(p.decode()) for p in pieces]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return counts, np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum()))

    return encode


class _Windows:
    """The open sequences of one task, ordered by room; closed ones go to ``rows``."""

    def __init__(self, window: int, most: int, first_id: int):
        self.window, self.most, self.next_id = window, most, first_id
        self.room: list[tuple[int, int]] = []  # (tokens free, sequence id)
        self.held: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _close(self, at: int) -> None:
        _, sequence = self.room.pop(at)
        self.rows += [(*piece, sequence, offset, False) for piece, offset in self.held.pop(sequence)]

    def add(self, piece: tuple, length: int) -> None:
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            free, sequence = self.room.pop(at)
        else:
            if len(self.room) >= self.most:
                self._close(0)
            free, sequence = self.window, self.next_id
            self.next_id += 1
            self.held[sequence] = []
        self.held[sequence].append((piece, self.window - free))
        insort(self.room, (free - length, sequence))
        if free == length:
            self._close(0)

    def rest(self) -> list[tuple]:
        """Pieces of the sequences still open."""
        return [(*piece, sequence, offset, True) for sequence, own in self.held.items() for piece, offset in own]


def _batches(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_sequences(
    documents: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 0,
    window: int = 1024,
    open_windows: int = 128,
) -> DataFrame:
    """One row per piece of a document: where it came from, where it went, and its token ids.

    ``vocabulary`` is the path of a byte-level BPE file on the driver. Every
    document is encoded whole and closed with ``end_id``; null text counts as
    empty, so its document is that one id. Columns: the id column; ``start``,
    the document's ids before the piece; ``length``; ``ids``, the piece's ids as
    little-endian unsigned 32-bit numbers; ``doc_tokens``; ``sequence_id`` and
    ``offset``, the piece's place. Pieces of a sequence follow one another
    without gaps. Only the two named columns are read, so further columns
    don't matter; repeated rows are packed as often as they occur; an empty
    table gives no rows.
    """
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    source = documents.select(F.col(id_column), F.col(text_column).alias("_text"))
    id_type = source.schema[0].dataType
    schema = T.StructType(
        [T.StructField(id_column, id_type)]
        + [T.StructField(n, t) for n, t in (("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()))]
        + [T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")]
        + [T.StructField("open", T.BooleanType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTokens(_encoder(spec.value), KNOWN_PIECES)
        windows = _Windows(window, open_windows, TaskContext.get().partitionId() << 32)
        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema([(id_column, batch.schema[0].type), *_ARROW_FIELDS])
            names = batch.column(0).to_pylist()
            for first, end, data, offsets in text_blocks(batch.column(1), STEP_BYTES):
                cuts = piece_cuts(data, offsets)
                ids, before = table.of(data, cuts)
                bounds = before[np.searchsorted(cuts, offsets)]
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = (bounds + np.arange(len(bounds))).tolist()
                for name, lo, hi in zip(names[first:end], bounds[:-1], bounds[1:]):
                    for at in range(lo, hi, window):
                        own = ids[at : min(at + window, hi)]
                        windows.add((name, at - lo, len(own), own.tobytes(), hi - lo), len(own))
                if windows.rows:
                    yield _batches(windows.rows, arrow)
                    windows.rows = []
        if arrow is not None:
            yield _batches(windows.rows + windows.rest(), arrow)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(window, 1 << 62, 1 << 62 | TaskContext.get().partitionId() << 32)
        arrow = None
        for batch in batches:
            arrow = batch.schema
            columns = [batch.column(i).to_pylist() for i in range(5)]
            for piece in zip(*columns):
                windows.add(piece, piece[2])
            yield _batches(windows.rows, arrow)
            windows.rows = []
        if arrow is not None:
            yield _batches(windows.rest(), arrow)

    packed = stored(source.mapInArrow(pack, schema), "packed")
    still_open = packed.filter("open")
    tasks = still_open.agg(F.max(F.shiftright("sequence_id", 32))).first()[0] or 0
    merged = (
        still_open.repartition(tasks // MERGED_TASKS + 1, F.shiftright("sequence_id", 32))
        .sortWithinPartitions(F.desc("length"), id_column, "start")
        .mapInArrow(merge, schema)
    )
    return packed.filter(~F.col("open")).unionByName(merged).drop("open")


_ARROW_FIELDS = [
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("ids", pa.binary()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("open", pa.bool_()),
]
