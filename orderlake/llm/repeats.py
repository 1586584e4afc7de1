"""Find and cut long byte strings that occurred earlier in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one. The
strings at all positions would be sorted in one suffix array; here the sort is
split so that equal strings always meet in one task:

1. Documents are gathered into compressed blocks, the unit of later steps.
2. The anchor of a string is its gram (a substring of ``GRAM`` bytes) with the
   smallest hash. Equal strings have equal anchors, and neighbouring strings
   mostly share one, so a few percent of all grams are anchors. Blocks send the
   hashes of theirs, and learn which occur in other blocks.
3. Around anchors that occur again, each run of strings with one anchor
   becomes a short record. Records that a block holds twice are decided there.
4. Records of one anchor are sorted together: first by multikey quicksort to a
   shallow depth, then, where long common prefixes remain, by blind tries,
   which look only at the places where a group's strings differ. Of equal
   strings, the earliest stays.
5. Each block cuts what was found in its documents.

A passage that a large share of all documents holds arrives once a block. If
its anchor is in very many blocks, its strings are sent one by one, each to
the task of its own hash, so the texts around such a passage don't meet. A task
that sends them decides between its own blocks first, so a string arrives at most once a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.textbatch import ranges, row_blocks, text_buffer, whole_groups
from orderlake.sources.tables import stored

GRAM = 48
#: Bytes of text in a block of documents; a longer document is a block of its own.
BLOCK = 4 << 20
#: Bytes that one step scans for anchors. Positions in it fit the low bits of a hash.
SCAN = (1 << 20) - 4096
#: 8-byte words that the first sort compares before blind tries take over.
SHALLOW = 3
#: Strings or records that one step sorts at most, unless one anchor has more.
SORTED = 200_000
#: Blocks whose anchors one step compares at most, if every block had all its anchors there.
ANSWERED = 200
#: An anchor in more blocks than this is split by whole strings.
CROWDED = 20_000

#: Blocks are written once and shuffled twice, so a stronger level pays.
_CODEC = pa.Codec("zstd", compression_level=6)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOW = np.uint64((1 << 20) - 1)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * _A) ^ b
    x *= _B
    x ^= x >> np.uint64(31)
    return x


def _words(data: np.ndarray, order: str) -> np.ndarray:
    """The 8 bytes from every position of ``data`` as one number, without copying them."""
    return np.ndarray((len(data) - 7,), order, data, strides=(1,))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    word = _words(data, "<u8")
    pair = _mix(word[:-8], word[8:])
    return _mix(_mix(pair[:-32], pair[16:-16]), pair[32:])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that share an anchor: the anchor's hash, first start and number of starts of each."""
    keys, starts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, end in row_blocks(offsets, SCAN):
        for lo in range(offsets[first], max(offsets[end], offsets[first] + 1), SCAN):
            hi = min(lo + SCAN + length - 1, offsets[end])
            part = data[lo:hi]
            if len(part) < length:
                continue
            own = np.clip(offsets[first : end + 1], lo, hi) - lo
            at = ranges(own[:-1], np.maximum(np.diff(own) - length + 1, 0))
            if not len(at):
                continue
            grams = _gram_hashes(part)
            placed = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
            anchor = (_window_minimum(placed, length - GRAM + 1)[at] & _LOW).astype(np.int64)
            begins = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
            keys.append(grams[anchor[begins]])
            starts.append(at[begins] + lo)
            counts.append(np.diff(begins, append=len(at)))
    return np.concatenate(keys), np.concatenate(starts), np.concatenate(counts)


def _split_classes(group: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by (group, symbol): their order, and the number of each row's class in that order."""
    order = np.lexsort((symbol, group))
    g, s = group[order], symbol[order]
    new = np.ones(len(order), bool)
    new[1:] = (g[1:] != g[:-1]) | (s[1:] != s[:-1])
    return order, np.cumsum(new) - 1


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int, group: np.ndarray) -> np.ndarray:
    """Sort the strings of ``length`` bytes at ``starts`` within each group; equal ones get one class number.

    ``data`` has 8 spare bytes at its end. Class numbers ascend in string order within a group.
    """
    word = _words(data, ">u8")
    rest = length % 8
    columns = [*range(0, length - 7, 8)] + ([length - 8] if rest else [])  # the last word may overlap the one before
    klass = group.astype(np.int64)
    for column in columns[:SHALLOW]:  # multikey quicksort with 8 bytes for a symbol
        order, numbers = _split_classes(klass, word[starts + column].astype(np.uint64))
        klass = np.empty_like(numbers)
        klass[order] = numbers
    # Blind tries, grown for all remaining groups at once: each node is the first word in which its strings differ.
    final = klass * len(starts)  # leaves room for the classes that a group splits into
    order = np.argsort(klass, kind="stable")
    sizes = np.bincount(klass)
    rows = order[sizes[klass[order]] > 1]
    deep = columns[SHALLOW:]
    if not len(rows) or not deep:
        return final
    node = klass[rows]
    while len(rows):
        begins = np.flatnonzero(np.diff(node, prepend=-1))
        size = np.diff(begins, append=len(rows))
        head = np.repeat(rows[begins], size)
        differ = np.full(len(rows), len(deep), np.int64)
        open_rows = np.arange(len(rows))
        for depth, column in enumerate(deep):
            same = word[starts[rows[open_rows]] + column] == word[starts[head[open_rows]] + column]
            differ[open_rows[~same]] = depth
            open_rows = open_rows[same]
            if not len(open_rows):
                break
        branch = np.minimum.reduceat(differ, begins)
        splits = branch < len(deep)
        going = np.repeat(splits, size)
        if not going.any():
            break
        at = np.repeat(np.array([*deep, 0])[branch], size)[going]
        rows, node = rows[going], node[going]
        order, numbers = _split_classes(node, word[starts[rows] + at].astype(np.uint64))
        rows, node = rows[order], node[order]
        first_of_node = np.flatnonzero(np.diff(node, prepend=-1))
        inner = np.flatnonzero(np.diff(numbers, prepend=-1))
        members = np.diff(inner, append=len(numbers))
        # Strings before a branch keep lower numbers: shift by how many rows lie in earlier branches.
        position = np.arange(len(rows)) - np.repeat(first_of_node, np.diff(first_of_node, append=len(node)))
        shift = np.repeat(position[inner], members)
        final[rows] += shift
        many = np.repeat(members > 1, members)
        rows, node = rows[many], numbers[many]
    return final


def _later(klass: np.ndarray, document: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks every row of a class but the earliest."""
    order = np.lexsort((start, document, klass))
    sorted_class = klass[order]
    later = np.zeros(len(klass), bool)
    later[order[1:]] = sorted_class[1:] == sorted_class[:-1]
    return later


def repeated_runs(
    key: np.ndarray, document: np.ndarray, start: np.ndarray, count: np.ndarray, data: np.ndarray, at: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of the given records occur earlier: (record, first start in it, number of starts).

    A record is ``count`` strings of ``length`` bytes from ``data[at]`` on, found
    at ``start`` of ``document``. Rows come sorted by ``key``; only records with
    the same key are compared.
    """
    group = np.cumsum(np.diff(key.view(np.int64), prepend=0) != 0)
    # Whole records first: equal ones but the earliest consist of strings that occur earlier.
    sizes, whole = np.unique(count, return_inverse=True)
    klass = np.zeros(len(key), np.int64)
    offset = 0
    for i, size in enumerate(sizes):
        own = np.flatnonzero(whole == i)
        klass[own] = equal_strings(data, at[own], length + int(size) - 1, group[own]) + offset
        offset = int(klass[own].max()) + 1
    later = _later(klass, document, start)
    runs = [(np.flatnonzero(later), np.zeros(int(later.sum()), np.int64), count[later])]
    # Records that differ in part: compare the strings in them.
    first = np.flatnonzero(~later)
    alone = np.bincount(group[first], minlength=int(group[-1]) + 1 if len(group) else 0) < 2
    first = first[~alone[group[first]]]
    for lo, hi in _steps(group[first], np.cumsum(count[first])):
        own = first[lo:hi]
        record = np.repeat(own, count[own])
        inside = ranges(np.zeros(len(own), np.int64), count[own])
        found = equal_strings(data, at[record] + inside, length, group[record])
        hit = np.flatnonzero(_later(found, document[record], start[record] + inside))
        if len(hit):
            begins = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (inside[hit] == 0))
            runs.append((record[hit[begins]], inside[hit[begins]], np.diff(begins, append=len(hit))))
    return tuple(np.concatenate(x) for x in zip(*runs))


def _steps(group: np.ndarray, total: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of whole groups with about ``SORTED`` strings each."""
    lo = 0
    while lo < len(group):
        hi = int(np.searchsorted(total, (total[lo - 1] if lo else 0) + SORTED))
        hi = int(np.searchsorted(group, group[min(hi, len(group) - 1)], side="right"))
        yield lo, hi
        lo = hi


# Steps of the distributed job. A block is one row: its number and its documents as a compressed Arrow stream.


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=_CODEC)) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(block: pa.Scalar) -> pa.RecordBatch:
    with pa.ipc.open_stream(block.as_buffer()) as stream:
        return stream.read_next_batch()


def _gather(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        _, offsets = text_buffer(batch.column(text))
        for first, end in row_blocks(offsets, BLOCK):
            own = pa.record_batch([c.slice(first, end - first) for c in batch.columns], schema=batch.schema)
            yield pa.record_batch({"block": pa.array([number]), "documents": pa.array([_packed(own)], pa.binary())})
            number += 1


def _send_anchors(batches: Iterator[pa.RecordBatch], text: str, length: int, tasks: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, documents in zip(batch.column("block"), batch.column("documents")):
            data, offsets = text_buffer(_unpacked(documents).column(text))
            keys = np.unique(anchored_runs(data, offsets, length)[0])
            task = (keys % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            begins = np.flatnonzero(np.diff(task[order], prepend=-1))
            parts = [x.tobytes() for x in np.split(keys[order], begins[1:])] if len(keys) else []
            yield pa.record_batch(
                {
                    "task": pa.array(task[order][begins], pa.int64()),
                    "block": pa.array([block.as_py()] * len(parts), pa.int64()),
                    "keys": pa.array(parts, pa.binary()),
                }
            )


def _answer_blocks(batches: Iterator[pa.RecordBatch], crowded: int) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its anchors other blocks have too, and which of those very many have."""
    for table in whole_groups(batches, "task"):
        parts = [np.frombuffer(k.as_buffer(), np.uint64) for k in table["keys"]]
        _, which, blocks = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        blocks = blocks[which]
        ends = np.cumsum([len(p) for p in parts])
        shared = [p[b > 1].tobytes() for p, b in zip(parts, np.split(blocks, ends[:-1]))]
        many = [p[b > crowded].tobytes() for p, b in zip(parts, np.split(blocks, ends[:-1]))]
        yield pa.record_batch(
            {"block": table["block"].combine_chunks(), "shared": pa.array(shared, pa.binary()), "many": pa.array(many, pa.binary())}
        )


def _keys(parts: pa.Scalar) -> np.ndarray:
    held = parts.values if parts.is_valid else None
    return np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(k.as_buffer(), np.uint64) for k in held or [])])


_PLACE = ("key", "block", "row", "document", "start")


def _earliest(places: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Split single strings into the earliest place of each and the later ones; unequal strings with one hash stay."""
    order = np.lexsort([places[n] for n in ("row", "block", "start", "document", "key")])
    places = {n: x[order] for n, x in places.items()}
    first = np.ones(len(order), bool)
    first[1:] = places["key"][1:] != places["key"][:-1]
    leader = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = ~first & (places["string"] == places["string"][leader]).all(axis=1)
    return {n: x[~later] for n, x in places.items()}, {n: x[later] for n, x in places.items()}


def _passed_on(block: np.ndarray) -> np.ndarray:
    """Key of what is decided already. Any task may pass it on; a block's rows stay together, where they compress well."""
    return _mix(block.astype(np.uint64), np.full(len(block), _A))


def _single_records(places: dict[str, np.ndarray], decided: bool) -> pa.RecordBatch:
    size = len(places["key"])
    if decided:
        places = places | {"key": _passed_on(places["block"])}
    columns = {n: pa.array(places[n].view(np.int64)) for n in _PLACE} | {"count": pa.array(np.ones(size, np.int64))}
    return pa.record_batch(columns | {"strings": pa.array([None] * size if decided else [x.tobytes() for x in places["string"]], pa.binary())})


def _send_records(batches: Iterator[pa.RecordBatch], name: str, text: str, length: int) -> Iterator[pa.RecordBatch]:
    singles: dict[str, np.ndarray] = {}  # the earliest places so far of strings that are sent one by one
    for batch in batches:
        for block, documents, shared, many in zip(*(batch.column(c) for c in ("block", "documents", "shared", "many"))):
            held = _unpacked(documents)
            data, offsets = text_buffer(held.column(text))
            ids = held.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
            data = np.concatenate([data, np.zeros(8, np.uint8)])
            key, start, count = anchored_runs(data[:-8], offsets, length)
            order = np.argsort(key, kind="stable")
            key, start, count = key[order], start[order], count[order]
            row = np.searchsorted(offsets, start, side="right") - 1
            # What repeats within the block is decided here.
            twice = np.zeros(len(key), bool)
            twice[1:] = key[1:] == key[:-1]
            twice[:-1] |= twice[1:]
            own = np.flatnonzero(twice)
            later = np.zeros(len(key), np.int64)
            out = {n: [] for n in ("key", "block", "row", "document", "start", "count")}
            texts: list[bytes | None] = []

            def add(k, r, s, c, strings, block=block, ids=ids, offsets=offsets, out=out, texts=texts):
                for n, x in zip(out, (k.view(np.int64), np.full(len(r), block.as_py()), r, ids[r], s - offsets[r], c)):
                    out[n].append(x)
                texts.extend(strings)

            if len(own):
                record, inside, size = repeated_runs(
                    key[own], ids[row[own]], start[own] - offsets[row[own]], count[own], data, start[own], length
                )
                record = own[record]
                np.add.at(later, record, size)
                add(_passed_on(np.full(len(record), block.as_py())), row[record], start[record] + inside, size, [None] * len(record))
            send = np.isin(key, _keys(shared)) & (later < count)
            one_by_one = send & np.isin(key, _keys(many))
            at = np.flatnonzero(send & ~one_by_one)
            view = memoryview(data)
            add(key[at], row[at], start[at], count[at], [bytes(view[s : s + c + length - 1]) for s, c in zip(start[at], count[at])])
            at = np.flatnonzero(one_by_one)
            if len(at):
                single = np.repeat(start[at], count[at]) + ranges(np.zeros(len(at), np.int64), count[at])
                word = _words(data, "<u8")
                own_key = np.zeros(len(single), np.uint64)
                for column in [*range(0, length - 7, 8), length - 8]:
                    own_key = _mix(own_key, word[single + column])
                own_row = np.repeat(row[at], count[at])
                windows = np.lib.stride_tricks.sliding_window_view(data, length)
                for low in range(0, len(single), SORTED):
                    r, s = own_row[low : low + SORTED], single[low : low + SORTED]
                    found = (own_key[low : low + SORTED], np.full(len(r), block.as_py()), r, ids[r], s - offsets[r])
                    places = dict(zip(_PLACE, found)) | {"string": windows[s]}
                    singles, later = _earliest({n: np.concatenate([singles[n], x]) if singles else x for n, x in places.items()})
                    yield _single_records(later, decided=True)
                    if len(singles["key"]) > SORTED:
                        yield _single_records(singles, decided=False)
                        singles = {}
            columns = {n: pa.array(np.concatenate(x), pa.int64()) for n, x in out.items()}
            yield pa.record_batch(columns | {"strings": pa.array(texts, pa.binary())})
    if singles:
        yield _single_records(singles, decided=False)


def _sort_records(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "key"):
        held = {n: table[n].to_numpy() for n in ("key", "block", "row", "document", "start", "count")}
        strings = table["strings"].combine_chunks()
        known = strings.is_null().to_numpy(zero_copy_only=False)
        found = {n: [held[n][known]] for n in ("block", "row", "start", "count")}
        ask = np.flatnonzero(~known)
        if len(ask):
            data, offsets = text_buffer_of(strings.take(pa.array(ask)))
            record, inside, size = repeated_runs(
                *(held[n][ask] for n in ("key", "document", "start", "count")), data, offsets[:-1], length
            )
            record = ask[record]
            for n, x in zip(found, (held["block"][record], held["row"][record], held["start"][record] + inside, size)):
                found[n].append(x)
        yield pa.record_batch({n: pa.array(np.concatenate(x), pa.int64()) for n, x in found.items()})


def text_buffer_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column with 8 spare ones, and the offset of each row."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0]


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Marks all bytes of each UTF-8 character that has a marked byte."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(leads):
        return gone
    return np.repeat(np.logical_or.reduceat(gone, leads), np.diff(leads, append=len(data)))


def _cut(
    batches: Iterator[pa.RecordBatch], text: str, length: int, whole_characters: bool, schema: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for documents, found in zip(batch.column("documents"), batch.column("found")):
            held = _unpacked(documents)
            data, offsets = text_buffer(held.column(text))
            change = np.zeros(len(data) + 1, np.int32)
            if found.is_valid:
                row, start, count = (found.values.field(n).to_numpy() for n in ("row", "start", "count"))
                np.add.at(change, offsets[row] + start, 1)
                np.add.at(change, offsets[row] + start + count + length - 1, -1)
            gone = np.cumsum(change[:-1], dtype=np.int32) > 0
            if whole_characters:
                gone = _whole_characters(data, gone)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = offsets[:-1][np.diff(offsets) > 0]
            begins[edges] = gone[edges]
            ends = gone.copy()
            ends[:-1] &= ~gone[1:] | begins[1:]
            first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            spans = np.searchsorted(first, offsets)
            row = np.searchsorted(offsets, first, side="right") - 1
            kept_before = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(held), [None, pa.py_buffer(kept_before.astype(np.int64)), pa.py_buffer(data[~gone])]
            ).cast(pa.binary())
            removed = pa.StructArray.from_arrays(
                [pa.array(first - offsets[row], pa.int64()), pa.array(last - first, pa.int64())], ["start", "length"]
            )
            removed = pa.ListArray.from_arrays(pa.array(spans, pa.int32()), removed)
            yield pa.record_batch([*held.columns, kept, removed], names=schema)


def cut_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 100,
    crowded: int = CROWDED,
    whole_characters: bool = False,
) -> DataFrame:
    """Add ``kept_bytes`` (the text's UTF-8 bytes that stay) and ``removed`` (spans of ``start``, ``length`` in bytes).

    All columns of ``documents`` pass through; one that is named like an added
    column is replaced. Strings never cross documents, and all are judged on the
    texts as given. With ``whole_characters``, a character that a cut runs
    through goes whole, so ``kept_bytes`` is valid UTF-8. Null text counts as empty. Rows with one id count as one
    place: of equal strings at the same start in them, one stays. A null id counts as
    the smallest. An empty table gives no rows.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    spark = documents.sparkSession
    documents = documents.drop("kept_bytes", "removed")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = documents.withColumns({"_place": F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))})
    schema = T.StructType(
        [
            *documents.schema.fields,
            T.StructField("_place", T.LongType()),
            T.StructField("kept_bytes", T.BinaryType()),
            T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))),
        ]
    )
    names = schema.fieldNames()
    blocks = stored(source.mapInArrow(lambda b: _gather(b, text_column), "block long, documents binary"), "blocks")
    groups = max(tasks * 4, blocks.count() // ANSWERED)
    anchors = blocks.mapInArrow(lambda b: _send_anchors(b, text_column, length, groups), "task long, block long, keys binary")
    answers = (
        anchors.repartition(tasks, "task")
        .sortWithinPartitions("task")
        .mapInArrow(lambda b: _answer_blocks(b, crowded), "block long, shared binary, many binary")
        .groupBy("block")
        .agg(F.collect_list("shared").alias("shared"), F.collect_list("many").alias("many"))
    )
    records = blocks.join(answers, "block", "left").mapInArrow(
        lambda b: _send_records(b, "_place", text_column, length),
        "key long, block long, row long, document long, start long, count long, strings binary",
    )
    found = (
        records.repartition(tasks, "key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda b: _sort_records(b, length), "block long, row long, start long, count long")
        .groupBy("block")
        .agg(F.collect_list(F.struct("row", "start", "count")).alias("found"))
    )
    return blocks.join(found, "block", "left").mapInArrow(lambda b: _cut(b, text_column, length, whole_characters, names), schema).drop("_place")
