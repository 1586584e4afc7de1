"""Arrow text columns as flat byte buffers, cut into blocks of bounded size.

The text operators work on whole batches with numpy. A batch may hold many or
very long texts, so they walk it in blocks of rows whose text stays below a
byte limit; only a single longer text exceeds it, in a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them; null is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows (first, end) of at most ``max_bytes``, one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end
        first = end


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of rows: first row, end row, its bytes and its row offsets in them."""
    data, offsets = text_buffer(column)
    for first, end in row_blocks(offsets, max_bytes):
        own = offsets[first : end + 1]
        yield first, end, data[own[0] : own[-1]], own - own[0]
    pa.default_memory_pool().release_unused()  # workers live on, and share an executor's memory


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - counts), counts)


class PieceTokens:
    """Token ids of text pieces, encoding each distinct piece once.

    ``encode`` takes distinct pieces and returns how many ids each has and all
    ids in a row. The table is emptied when it holds ``limit`` pieces, which
    bounds its memory and costs only repeated encoding.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.counts = self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def of(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces between consecutive ``cuts`` of ``data``, and the number of ids before each cut."""
        if len(cuts) < 2:
            return np.zeros(0, np.int32), np.zeros(len(cuts), np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.rows) + len(distinct) > self.limit:
            self._clear()
        rows = np.fromiter(map(self.rows.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(rows < 0)
        if len(new):
            added = [distinct[i] for i in new]
            counts, ids = self.encode(added)
            rows[new] = np.arange(len(self.rows), len(self.rows) + len(new))
            self.rows.update(zip(added, rows[new].tolist()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        rows = rows[pieces.indices.to_numpy(zero_copy_only=False)]
        counts = self.counts[rows]
        return self.ids[ranges(self.starts[rows], counts)], np.concatenate([[0], np.cumsum(counts)])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key's rows are split over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key)
        last = keys[-1]
        changes = np.flatnonzero(~pc.equal(keys, last).to_numpy(zero_copy_only=False))
        begins = int(changes[-1]) + 1 if len(changes) else 0  # of the last key's rows
        if held and (begins or held[-1].column(key)[-1] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, begins)])
            held = []
        elif begins:
            yield pa.Table.from_batches([batch.slice(0, begins)])
        held.append(batch.slice(begins))
    if held:
        yield pa.Table.from_batches(held)
