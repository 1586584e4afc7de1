"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A fingerprint has a bit set where more than half of the hashes of a text's
word shingles have it. Documents are linked when their fingerprints differ in
few bits, and linked documents form groups.

Fingerprints are searched in shards, each a BK-tree: a node's children are
keyed by their Hamming distance to it, and a search only follows the edges
within the radius around its own distance. Shards come from the pigeonhole
rule: two fingerprints at most r bits apart agree on one of r + 1 bands of
bits, so they share the shard of that band's value. A shard with too many
members is split again by bands of its remaining bits, which ends when those
bits can't tell more members apart than a shard may hold. So every tree has
a bounded size, and no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.textbatch import ranges, text_blocks, whole_groups
from orderlake.operators.components import components
from orderlake.sources.tables import stored

SEED = 42
#: Members of a shard's tree at most.
TREE_LIMIT = 16_384
#: Pairs of query and node that one step of a search handles at most.
STEP_PAIRS = 4_000_000
#: Shingles whose hashes are held at once.
_BLOCK = 16_384


def fingerprint(text: bytes, words: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words."""
    data = np.frombuffer(text.lower(), np.uint8)
    solid = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    keep = solid.copy()
    keep[1:] |= solid[:-1]  # of the blanks between two words, the first
    joined = np.where(solid, data, np.uint8(0x20))[keep].tobytes().rstrip(b" ")
    if not joined:
        return 0
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    shingles = max(1, len(blanks) + 2 - words)
    starts = np.concatenate([[0], blanks + 1])[:shingles]
    ends = np.concatenate([blanks, [len(joined)]])[-shingles:]
    counts = np.zeros(64, np.int64)
    for at in range(0, shingles, _BLOCK):
        cut = map(joined.__getitem__, map(slice, starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, cut, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<u8")[0])


def simhash(text: str | Column, words: int = 3) -> Column:
    """SimHash of a text column as a long with the fingerprint's bits; null and blank texts give 0."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = np.zeros(len(column), np.uint64)
            for first, end, data, offsets in text_blocks(column):
                for row, lo, hi in zip(range(first, end), offsets[:-1], offsets[1:]):
                    out[row] = fingerprint(data[lo:hi].tobytes(), words)
            yield pa.array(out.view(np.int64))

    return F.arrow_udf(hashed, "bigint", F.ArrowUDFType.SCALAR_ITER)(text)


class BKForest:
    """BK-trees over the fingerprints of several shards, built level by level for all of them at once."""

    def __init__(self, codes: np.ndarray, shard: np.ndarray):
        """``shard`` numbers the shard of each code, in ascending order."""
        self.codes = codes
        self.root = np.searchsorted(shard, shard)  # a shard's first code
        at = self.root.copy()
        waiting = np.flatnonzero(np.arange(len(codes)) != at)
        keys, children = [], []
        while len(waiting):
            key = at[waiting] * 65 + np.bitwise_count(codes[waiting] ^ codes[at[waiting]])
            order = np.argsort(key, kind="stable")
            key, waiting = key[order], waiting[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            keys.append(key[first])
            children.append(waiting[first])
            at[waiting] = np.repeat(waiting[first], np.diff(first, append=len(key)))
            waiting = waiting[at[waiting] != waiting]
        edges = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        order = np.argsort(edges)
        self.edges = edges[order]  # parent * 65 + distance
        self.children = (np.concatenate(children) if children else edges)[order]

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, other code of its shard) at most ``radius`` bits apart, in blocks."""
        steps = [(queries, self.root[queries])]
        while steps:
            query, node = steps.pop()
            if len(query) > STEP_PAIRS:
                half = len(query) // 2
                steps += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(np.int64)
            hit = (apart <= radius) & (node < query)
            if hit.any():
                yield query[hit], node[hit]
            lo = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
            hi = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), side="right")
            counts = hi - lo
            if counts.any():
                steps.append((np.repeat(query, counts), self.children[ranges(lo, counts)]))


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups in ``label`` (each row's smallest known partner) over the pairs (a, b)."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            jumped = label[label]
            if (jumped == label).all():
                break
            label[:] = jumped


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Search each shard's tree with its own members; link every member of a group to the group's first."""
    for table in whole_groups(batches, "shard"):
        codes = table["code"].to_numpy().view(np.uint64)
        nodes = table["node"].to_numpy()
        shard = np.cumsum(np.diff(table["shard"].to_numpy(), prepend=0) != 0)
        forest, label = BKForest(codes, shard), np.arange(len(codes))
        for a, b in forest.near(np.flatnonzero(forest.root != np.arange(len(codes))), radius):
            _joined(label, a, b)
        linked = np.flatnonzero(label != np.arange(len(codes)))
        yield pa.record_batch({"a": nodes[linked], "b": nodes[label[linked]]})


def shards(codes: DataFrame, radius: int, limit: int = TREE_LIMIT) -> DataFrame:
    """Rows (``shard``, ``code``, ``node``) in which any two codes within ``radius`` share a shard.

    Shards of more than ``limit`` codes are split again by bands of the bits
    that they haven't used. Shards are named by a hash of their bands' places
    and values; two that fall together only cost more comparisons.
    """
    bands, left = radius + 1, 64
    waiting = codes.select(F.lit(0).cast("long").alias("shard"), "code", "node", F.col("code").alias("rest"))
    ready: DataFrame | None = None
    while True:
        width = min(left // bands, 32)
        copies = []
        for at in range(0, bands * width, width):
            value = F.shiftrightunsigned("rest", at).bitwiseAND(F.lit((1 << width) - 1))
            above = F.shiftleft(F.shiftrightunsigned("rest", at + width), at) if at + width < 64 else F.lit(0).cast("long")
            rest = above.bitwiseOR(F.col("rest").bitwiseAND(F.lit((1 << at) - 1)))
            copies.append(F.struct(F.xxhash64("shard", F.lit(at), value).alias("shard"), rest.alias("rest")))
        rows = stored(waiting.select(F.explode(F.array(*copies)).alias("x"), "code", "node").select("x.shard", "code", "node", "x.rest"), "shards")
        left -= width
        crowded = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("codes")).filter(F.col("codes") > limit).select("shard")
        if 1 << left <= limit or left < bands or crowded.isEmpty():
            rows = rows.drop("rest")
            return rows if ready is None else ready.unionByName(rows)
        small = rows.join(crowded, "shard", "left_anti").drop("rest")
        ready = small if ready is None else ready.unionByName(small)
        waiting = rows.join(crowded, "shard", "left_semi")


def near_groups(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``component_id`` to rows of (``id``: long, ``code``: long): the smallest id that links lead to.

    Codes link at ``radius`` differing bits or fewer. Equal codes are searched
    once, as the smallest id that has them. A null id gets its code's
    component, but names none.
    """
    spark = prints.sparkSession
    codes = stored(prints.groupBy("code").agg(F.min("id").alias("node")), "codes")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _links(batches, radius)

    members = shards(codes.filter("node is not null"), radius)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = members.repartition(partitions, "shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")
    named = codes.join(components(links), "node", "left")
    named = stored(named.select("code", F.coalesce("component", "node").alias("component_id")), "components")
    return prints.join(named, "code")


def simhash_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id``, ``code`` (the fingerprint's 64 bits as a long) and
    ``component_id``. Shingles have ``words`` words; a shorter text is one
    shingle. Null and blank texts have fingerprint 0 and link like any other.
    Rows with the same id and text stay separate rows of one group. An empty
    table gives no rows.
    """
    prints = documents.select(F.col(id_column).cast("long").alias("id"), simhash(F.col(text_column), words).alias("code"))
    return near_groups(stored(prints, "fingerprints"), radius)
