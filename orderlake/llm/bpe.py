"""Byte-pair encoding of words, and decoding, for vocabularies with word ends.

Text is split into words; each word starts as single bytes with a boundary
between neighbours. A contiguous array holds the rank of every adjacent pair.
The lowest rank is found by a scan, its boundary is deleted and the ranks
beside it are refreshed, until no pair has a rank. Words of one length are
merged together: every pass deletes exactly one boundary in each of them, so
parts and ranks stay rectangular arrays. Words too long for repeated scans
keep their pairs in a heap, with the same result.

The vocabulary is a ``tokenizers`` JSON file (lower-casing BPE with an
end-of-word suffix and no decoder). Each task encodes a distinct piece of
text once and keeps its ids in a bounded table.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.textbatch import PieceTokens, row_blocks, text_blocks, text_buffer

NO_RANK = np.int32(2**31 - 1)
LONG_WORD = 512
#: Bytes of text that one step handles.
STEP_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte value."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in shown}
    for b in range(256):
        letters.setdefault(b, chr(0x100 + len(letters) - len(shown)))
    return [letters[b] for b in range(256)]


class WordBPE:
    """Merge rules of one vocabulary file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        if parsed.get("decoder") is not None or not model.get("end_of_word_suffix"):
            raise ValueError("expected a BPE vocabulary with word ends and no decoder")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = special
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pattern = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int64)
        names = vocab | special
        self.names = [""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.names[i] = name
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in model["merges"]], np.int64)
        merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), merged
        self.rank_of: dict[int, int] | None = None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def _merge_equal(self, parts: np.ndarray, emit) -> None:
        """Merge words of one length (rows of ``parts``); ``emit(rows, parts)`` takes the finished ones."""
        rows = np.arange(len(parts))
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            going = lowest < NO_RANK
            if not going.all():
                emit(rows[~going], parts[~going])
                rows, parts, ranks, at, lowest = (x[going] for x in (rows, parts, ranks, at, lowest))
            if not len(rows):
                return
            n, width = parts.shape
            every = np.arange(n)
            parts[every, at] = self.merged[lowest]
            parts = parts[np.arange(width) != (at + 1)[:, None]].reshape(n, width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(n, width - 2)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.rank(parts[left, at[left] - 1], parts[left, at[left]])
            right = np.flatnonzero(at < width - 2)
            ranks[right, at[right]] = self.rank(parts[right, at[right]], parts[right, at[right] + 1])
        emit(rows, parts)

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """One long word: the same merges, lowest rank first and leftmost on ties.

        An entry is a rank and a place in one number: the word's own pairs in a
        sorted list, those that merges bring in a heap. It is stale if the pair
        there has another rank by now. Flat arrays keep a word of megabytes small.
        """
        n = len(parts)
        rules, merged = self._rules(), self.merged.tolist()
        ids, ranks = array("q", parts.tobytes()), self.rank(parts[:-1], parts[1:])
        after, before = array("i", range(1, n + 1)), array("i", range(-1, n - 1))
        at = np.flatnonzero(ranks < NO_RANK)
        sorted_pairs = array("q", np.sort(ranks[at].astype(np.int64) << 32 | at)[::-1].tobytes())
        heap: list[int] = []
        ranks = array("i", np.append(ranks, NO_RANK).astype(np.int32).tobytes())
        none = int(NO_RANK)
        push, pop = heapq.heappush, heapq.heappop
        while heap or sorted_pairs:
            entry = pop(heap) if heap and not (sorted_pairs and sorted_pairs[-1] < heap[0]) else sorted_pairs.pop()
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            if ranks[i] != rank:
                continue
            j = after[i]
            k = after[j]
            ids[i], ids[j], ranks[j], after[i] = merged[rank], -1, none, k
            if k < n:
                before[k] = i
                ranks[i] = r = rules.get(ids[i] << 32 | ids[k], none)
                if r < none:
                    push(heap, r << 32 | i)
            else:
                ranks[i] = none
            h = before[i]
            if h >= 0:
                ranks[h] = r = rules.get(ids[h] << 32 | ids[i], none)
                if r < none:
                    push(heap, r << 32 | h)
        left = np.frombuffer(ids, np.int64)
        return left[left >= 0]

    def _rules(self) -> dict[int, int]:
        """Rank of every pair, for looking up one at a time."""
        if self.rank_of is None:
            self.rank_of = dict(zip(self.keys.tolist(), self.ranks.tolist()))
        return self.rank_of

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word (UTF-8, not empty) has, and all ids in a row."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        order = np.argsort(lengths, kind="stable")
        bounds = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            size = int(lengths[order[lo]])
            step = max(1, (1 << 21) // size)
            for at in range(lo, hi, step):
                rows = order[at : min(hi, at + step)]
                data = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(len(rows), size)
                parts = self.inner[data]
                parts[:, -1] = self.last[data[:, -1]]
                if size > LONG_WORD:
                    for row, word in zip(rows, parts):
                        done = self._merge_long(word)
                        found.append((np.array([row]), done[None]))
                else:
                    self._merge_equal(parts, lambda r, p, rows=rows: found.append((rows[r], p)))
        for rows, parts in found:
            counts[rows] = parts.shape[1]
        starts = np.cumsum(counts) - counts
        ids = np.zeros(int(counts.sum()), np.int32)
        for rows, parts in found:
            ids[starts[rows][:, None] + np.arange(parts.shape[1])] = parts
        return counts, ids

    def _words(self, piece: str) -> list[bytes]:
        """The words of a piece of text; a special token stays a word of its own, marked by a leading NUL."""
        if self.special_at and self.special_at.search(piece):
            out: list[bytes] = []
            for part in self.special_at.split(piece):
                out += [b"\0" + part.encode()] if part in self.special else self._plain_words(part)
            return out
        return self._plain_words(piece)

    def _plain_words(self, piece: str) -> list[bytes]:
        if not piece.isascii():  # letters are lower-cased one by one, so a final sigma is an ordinary one
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        return [w.encode() for w in self.pattern.findall(piece.lower())]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of text that end where white space ends."""
        words = [self._words(p.decode()) for p in pieces]
        per_piece = np.fromiter(map(len, words), np.int64, len(words))
        flat = [w for own in words for w in own]
        special = [i for i, w in enumerate(flat) if w[0] == 0 and w[1:].decode() in self.special] if self.special else []
        counts, ids = self.encode_words(flat)
        if special:
            starts, keep = np.cumsum(counts) - counts, np.ones(len(ids), bool)
            for i in special:
                ids[starts[i]] = self.special[flat[i][1:].decode()]
                keep[starts[i] + 1 : starts[i] + counts[i]] = False
                counts[i] = 1
            ids = ids[keep]
        totals = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum(per_piece)
        return totals[ends] - totals[ends - per_piece], ids


@lru_cache(maxsize=2)
def _loaded(spec: str) -> tuple[WordBPE, pa.Array]:
    """A worker's copy of a vocabulary, and its token texts."""
    bpe = WordBPE(spec)
    return bpe, pa.array(bpe.names, pa.string())


def encode_column(column: pa.Array, table: PieceTokens) -> pa.Array:
    """Ids of every text of a string column, as a list column."""
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for _, _, data, offsets in text_blocks(column, STEP_BYTES):
        space = _SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[:-1] & ~space[1:]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        found, before = table.of(data, cuts)
        ids.append(found)
        counts.append(np.diff(before[np.searchsorted(cuts, offsets)]))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids)))


def decode_column(column: pa.Array, spec: str) -> pa.Array:
    """Token texts joined by one space, as a vocabulary without a decoder is read back."""
    _, names = _loaded(spec)
    offsets = column.offsets.to_numpy()
    texts = [pa.array([], pa.string())]
    for first, end in row_blocks(offsets):
        own = offsets[first : end + 1]
        tokens = names.take(column.values[own[0] : own[-1]])
        texts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(own - own[0], pa.int32()), tokens), " "))
    return pa.concat_arrays(texts)


def bpe_encode(spark: SparkSession, text: str | Column, vocabulary: str) -> Column:
    """Token ids (``array<int>``) of a text column; null and empty texts give an empty array.

    ``vocabulary`` is the path of the vocabulary file on the driver; tasks get
    its text by broadcast (a few MB).
    """
    spec = spark.sparkContext.broadcast(_read(vocabulary))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTokens(_loaded(spec.value)[0].encode_pieces)
        for column in batches:
            yield encode_column(column, table)

    return F.arrow_udf(encode, "array<int>", F.ArrowUDFType.SCALAR_ITER)(text)


def bpe_decode(spark: SparkSession, ids: str | Column, vocabulary: str) -> Column:
    """The text of a token-id column; an empty array gives an empty text."""
    spec = spark.sparkContext.broadcast(_read(vocabulary))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield decode_column(column, spec.value)

    return F.arrow_udf(decode, "string", F.ArrowUDFType.SCALAR_ITER)(ids)


def bpe_round_trip(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text's token ids (``ids``) and what they decode to (``decoded``), in one pass beside the id column.

    Both leave a task in steps of about a megabyte, so its memory doesn't depend on
    how many or how long the texts are; only a single longer text makes a larger
    step. Null and empty texts give no ids and an empty text. Only the two named
    columns are read.
    """
    spec = documents.sparkSession.sparkContext.broadcast(_read(vocabulary))
    source = documents.select(F.col(id_column), F.col(text_column).alias("_text"))
    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTokens(_loaded(spec.value)[0].encode_pieces)
        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            for first, end in row_blocks(offsets, STEP_BYTES):
                rows = batch.slice(first, end - first)
                ids = encode_column(rows.column(1), table)
                yield pa.record_batch([rows.column(0), ids, decode_column(ids, spec.value)], names=[id_column, "ids", "decoded"])

    return source.mapInArrow(code, T.StructType([source.schema[0], *added]))


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
