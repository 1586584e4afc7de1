"""The trie of all conversation prefixes, with what each prefix would save if it were stored once.

Every turn has an id of fixed width: a digest of role and text, then the
text's length, so equal turns have equal ids. A conversation is the string of
its turns' ids. Strings are dealt by range in sorted order, with the
conversation's id as second key, so neither a popular opening nor a popular
conversation meets in one task. A task inserts its strings into adaptive radix
trees of bounded size and walks each from the leaves up. Only byte depths that
lie between two turns are nodes of the result.

A prefix that reaches over the border of two trees is counted in both. How
many turns neighbours share is known beforehand, so each part counts only what
is new in it, and adding the parts up gives the exact figures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.radix import Node, insert, shared_length
from orderlake.operators.joins import salted_join
from orderlake.session import shared_dir
from orderlake.sources.tables import stored

#: Bytes of a turn's id, and how many of them, at its end, hold the text's length.
WIDTH, LENGTH = 20, 4
#: Different conversations in one tree, and bytes of their ids, at most.
TREE_KEYS, TREE_BYTES = 20_000, 4 << 20
#: Bytes of conversation ids that a row holds while they wait to be hashed in order.
PIECE = 1 << 20
NOTHING = hashlib.sha256().hexdigest()

_KEYS = [("key", pa.binary()), ("parent_key", pa.binary())]
_COUNTS = [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
ARROW = pa.schema([*_KEYS, *_COUNTS, ("ends_sha256", pa.string()), ("ends", pa.binary())])
NODES = T.StructType(
    [T.StructField(n, T.BinaryType()) for n, _ in _KEYS]
    + [T.StructField(n, T.LongType()) for n, _ in _COUNTS]
    + [T.StructField("ends_sha256", T.StringType()), T.StructField("ends", T.BinaryType())]
)


def turn_paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as (``conv_id``, ``path``): the ids of its turns in a row.

    Turns are ordered by ``turn``, null first; those with equal numbers by role
    and then by id. Null roles and texts count as empty. Rows without a
    ``conv_id`` belong to no conversation and are left out. A conversation's ids
    must fit a row (up to 50 million turns).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    code = F.concat(F.substring(digest, 1, 2 * (WIDTH - LENGTH)), F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH, "0"))
    turns = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), code.alias("code")).alias("at"))
    ordered = F.array_sort(F.collect_list("at"), lambda a, b: _order(a, b))
    return turns.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda x: x["code"]), "")).alias("path"))


def _order(a, b):
    """Nulls first, unlike the default order of arrays."""
    less = F.lit(-1)
    return (
        F.when(a["turn"].isNull() & b["turn"].isNotNull(), less)
        .when(a["turn"].isNotNull() & b["turn"].isNull(), 1)
        .when(a["turn"] < b["turn"], less)
        .when(a["turn"] > b["turn"], 1)
        .when(a["role"] < b["role"], less)
        .when(a["role"] > b["role"], 1)
        .when(a["code"] < b["code"], less)
        .when(a["code"] > b["code"], 1)
        .otherwise(0)
    )


@dataclass
class _Ends:
    """The conversations that are equal to one path."""

    path: bytes
    least: int
    count: int
    digest: str | None


@dataclass
class _Below:
    """What a walk has found below a place in the tree."""

    path: bytes = b""  # of any conversation there
    least: int = 1 << 63
    count: int = 0
    leaves: int = 0
    saved: int = 0
    children: int = 0  # nearest nodes that no earlier tree has
    first: bool = False  # whether the tree's first and last paths are there
    last: bool = False
    waiting: list[dict] = field(default_factory=list)  # rows that lack their parent

    def add(self, other: _Below) -> None:
        self.path = self.path or other.path
        self.least = min(self.least, other.least)
        self.count += other.count
        self.leaves += other.leaves
        self.saved += other.saved
        self.children += other.children
        self.first |= other.first
        self.last |= other.last
        self.waiting += other.waiting


class _Tree:
    """A tree of consecutive paths; the one before shares ``before`` turns with it, the one after ``after``."""

    def __init__(self, before: int):
        self.before, self.root, self.size, self.keys = before, Node(b""), 0, 0
        self.first = self.last = b""

    def add(self, ends: _Ends) -> None:
        if not self.keys:
            self.first = ends.path
        self.last = ends.path
        insert(self.root, ends.path, ends)
        self.keys += 1
        self.size += len(ends.path)

    def rows(self, after: int) -> list[dict]:
        """All nodes of the tree; those that neighbours have too carry a key, to be added up."""
        keys = _prefix_keys(self.first, self.before), _prefix_keys(self.last, after)
        rows: list[dict] = []
        top = _Below()
        stack = [(self.root, 0, top, None)]  # node, bytes above its edge, what its parent has found, and itself
        while stack:
            node, above, parent, found = stack.pop()
            if found is None:
                found = _Below()
                stack.append((node, above, parent, found))
                stack += [(child, above + len(node.edge), found, None) for child in node.in_order()]
                continue
            end = above + len(node.edge)
            ends = node.value
            if ends is not None:
                last = ends.path == self.last
                goes_on = bool(node.children) or (last and after * WIDTH == len(ends.path))
                found.add(_Below(ends.path, ends.least, ends.count, int(not goes_on), 0, 0, ends.path == self.first, last))
            for depth in range(end // WIDTH, above // WIDTH, -1):
                self._emit(found, depth, after, keys, rows, ends if depth * WIDTH == end else None)
            if node is self.root and found.count:
                self._emit(found, 0, after, keys, rows, ends)
            parent.add(found)
        return rows

    def _emit(self, found: _Below, depth: int, after: int, keys: tuple[list[bytes], list[bytes]], rows: list[dict], ends: _Ends | None) -> None:
        known = found.first and depth <= self.before
        shared = known or (found.last and depth <= after)
        if depth:
            size = int.from_bytes(found.path[depth * WIDTH - LENGTH : depth * WIDTH], "big")
            found.saved += (found.count - (not known)) * size
        row = {
            "key": keys[not known][depth] if shared else None,
            "conv_id": found.least,
            "depth": depth,
            "n_convs": found.count,
            "n_children": found.children,
            "n_leaves": found.leaves,
            "saved_tokens": found.saved,
            "ends_sha256": ends.digest if ends else None,
        }
        for child in found.waiting:
            child["parent_key" if shared else "parent_conv_id"] = row["key"] if shared else found.least
        rows.append(row)
        found.waiting, found.children = [row], int(not known)


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each prefix of a path, from none to ``depth`` turns."""
    digest, keys = hashlib.sha256(), []
    for d in range(depth + 1):
        digest.update(path[max(0, d - 1) * WIDTH : d * WIDTH])
        keys.append(digest.digest())
    return keys


def _key(path: bytes) -> bytes:
    return hashlib.sha256(path).digest()


@dataclass
class _Shard:
    """What a task must know of its neighbours: turns shared with them (-1: no neighbour), paths that go on there."""

    before: int
    after: int
    split: frozenset[bytes]


def _shards(runs: DataFrame) -> dict[int, _Shard]:
    """Compare the first and last path of every partition with its neighbours': a row a partition, whatever their size."""
    order = Window.orderBy("shard")

    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([-1 if x is None or y is None else shared_length(x, y) // WIDTH for x, y in pairs], pa.int32())

    turns = F.arrow_udf(shared, "int")
    ends = runs.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    beside = ends.select("*", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    rows = beside.select(
        "shard",
        turns("first", "previous").alias("before"),
        turns("last", "next").alias("after"),
        F.when(F.col("first") == F.col("previous"), F.sha2("first", 256)).alias("came"),
        F.when(F.col("last") == F.col("next"), F.sha2("last", 256)).alias("goes"),
    ).collect()
    return {r.shard: _Shard(r.before, r.after, frozenset(bytes.fromhex(k) for k in (r.came, r.goes) if k)) for r in rows}


def _equal_paths(batches: Iterator[pa.RecordBatch], split: frozenset[bytes], pieces: list[dict]) -> Iterator[_Ends]:
    """Runs of equal paths, their ids hashed as they come; ids of paths that other tasks have too go to ``pieces``."""
    ends, digest, held = None, None, bytearray()
    start = 0

    def close() -> None:
        if digest is not None:
            ends.digest = digest.hexdigest()
        else:
            pieces.append({"key": _key(ends.path), "conv_id": start, "ends": bytes(held)})

    for batch in batches:
        for name, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = b"%d" % name
            if ends is None or path != ends.path:
                if ends is not None:
                    close()
                    yield ends
                ends, held, start = _Ends(path, name, 0, None), bytearray(text), name
                digest = None if split and _key(path) in split else hashlib.sha256(text)
            elif digest is not None:
                digest.update(b"," + text)
            elif len(held) > PIECE:
                close()
                held, start = bytearray(text), name
            else:
                held += b"," + text
            ends.count += 1
    if ends is not None:
        close()
        yield ends


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r.get(f.name) for r in rows], f.type) for f in ARROW], schema=ARROW)


def _joined_ends(pieces: DataFrame) -> DataFrame:
    """Digest of each split path's ids, its pieces hashed one after another in order."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, done = None, None, []
        for batch in batches:
            for own, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if own == key:
                    digest.update(b"," + piece)
                else:
                    done += [(key, digest.hexdigest())] if digest else []
                    key, digest = own, hashlib.sha256(piece)
        done += [(key, digest.hexdigest())] if digest else []
        yield pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["_ends_key", "_joined"])

    ordered = pieces.select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
    return ordered.mapInArrow(join, "_ends_key binary, _joined string")


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations in ``paths`` (``conv_id``, ``path``), each id once.

    Columns: ``conv_id``, the smallest id that starts with the prefix; ``depth``,
    its turns; ``parent_conv_id``, the smallest id of the prefix one turn shorter
    (null for the root, which has none); ``n_convs``, how many start with it;
    ``n_children``, the prefixes one turn longer; ``n_leaves``, the prefixes from
    here on that none continues; ``saved_tokens``, the bytes of text that storing
    every turn from here on once would save; ``ends_sha256``, a digest of the ids
    of the conversations that end here, rising and joined by commas. Without
    conversations there is no node, not even a root.
    """
    spark = paths.sparkSession
    shared_dir(spark)  # names the checkpoint folder
    runs = paths.select("conv_id", "path").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    shards = spark.sparkContext.broadcast(_shards(runs))  # a few numbers a partition

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = shards.value.get(TaskContext.get().partitionId())
        if shard is None:
            return
        pieces: list[dict] = []
        tree = _Tree(shard.before)
        for ends in _equal_paths(batches, shard.split, pieces):
            if tree.keys >= TREE_KEYS or tree.size >= TREE_BYTES:
                turns = shared_length(tree.last, ends.path) // WIDTH
                yield _batch(tree.rows(turns))
                tree = _Tree(turns)
            tree.add(ends)
            if pieces:
                yield _batch(pieces)
                pieces.clear()
        yield _batch(tree.rows(shard.after) + pieces)

    found = stored(runs.mapInArrow(walk, NODES), "prefixes")
    nodes = found.filter("ends is null")
    sums = [F.sum(n).alias(n) for n in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = nodes.filter("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    joined = _joined_ends(found.filter("ends is not null"))
    border = parts.join(joined, parts["key"] == joined["_ends_key"], "left").withColumn("ends_sha256", F.coalesce("_joined", "ends_sha256"))
    border = stored(border.drop("_ends_key", "_joined"), "border_prefixes")
    parents = border.select(F.col("key").alias("_parent"), F.col("conv_id").alias("_parent_conv"))
    rest = nodes.filter("key is null").drop("key", "ends")
    orphans = rest.filter("parent_key is not null").unionByName(border.drop("key").withColumn("parent_conv_id", F.lit(None).cast("long")))
    adopted = salted_join(orphans, parents, [("parent_key", "_parent")], "left").withColumn("parent_conv_id", F.col("_parent_conv"))
    return rest.filter("parent_key is null").unionByName(adopted.drop("_parent", "_parent_conv")).select(
        *[n for n, _ in _COUNTS], F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")
    )
