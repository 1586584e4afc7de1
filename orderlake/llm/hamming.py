"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each indexed by its value. A query looks up its
own segments with growing radii: first equal values, then those one bit away,
and so on, one segment after the other. A code that has not been met by then
differs in more bits than all radii together. When the k-th best distance is
no larger than that bound, the k nearest are proven and the search stops.

The index is spread over tasks. Queries come in blocks of a fixed size, each
broadcast to all tasks; every task finds its k nearest, and those are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.textbatch import ranges
from orderlake.sources.tables import stored

SEGMENTS, WIDTH = 4, 16
#: Queries that are broadcast at once: two numbers each.
QUERY_BLOCK = 65_536
#: Codes that one index holds at most.
INDEX_CODES = 262_144
_STEP = 64


def sign_code(vector: str | Column) -> Column:
    """64-bit code of a vector: bit i is set where value i is positive; null for a null vector.

    In a longer vector, values 64 places apart are added up first, so all of them count.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    places = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.filter(vector, lambda _, j: F.pmod(j, F.lit(64)) == i))
    sums = F.transform(places, lambda own: F.aggregate(own, F.lit(0.0), lambda a, x: a + x))
    folded = F.when(F.size(vector) > 64, sums).otherwise(vector.cast("array<double>"))
    bits = F.transform(folded, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0)))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


@lru_cache(maxsize=WIDTH + 1)
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], np.int64)


def _segment(codes: np.ndarray, i: int) -> np.ndarray:
    return (codes >> np.uint64(i * WIDTH)).astype(np.int64) & (1 << WIDTH) - 1


class SegmentIndex:
    """Codes and their ids, findable by the value of each segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.order = [np.argsort(_segment(codes, i), kind="stable") for i in range(SEGMENTS)]
        self.starts = [np.searchsorted(_segment(codes, i)[o], np.arange((1 << WIDTH) + 1)) for i, o in enumerate(self.order)]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query's number, id, distance) of the ``k`` nearest codes of each query; ties go to the smaller id."""
        open_queries = np.arange(len(queries))
        held = [np.zeros(0, np.int64)] * 3
        done = []
        for radius in range(WIDTH + 1):
            for i in range(SEGMENTS):
                values = _segment(queries[open_queries], i)[:, None] ^ _flips(radius)
                lo = self.starts[i][values]
                counts = self.starts[i][values + 1] - lo
                at = self.order[i][ranges(lo.ravel(), counts.ravel())]
                query = np.repeat(open_queries, counts.sum(axis=1))
                differ = self.codes[at] ^ queries[query]
                new = np.ones(len(at), bool)  # not met in an earlier lookup
                for j in range(SEGMENTS):
                    if j != i and (radius or j < i):
                        new &= np.bitwise_count(_segment(differ, j)) > radius - (j > i)
                query, ids, apart = query[new], self.ids[at[new]], np.bitwise_count(differ[new]).astype(np.int64)
                query, ids, apart = (np.concatenate(x) for x in zip(held, (query, ids, apart)))
                order = np.lexsort((ids, apart, query))
                query, ids, apart = query[order], ids[order], apart[order]
                first = np.searchsorted(query, query)
                top = np.arange(len(query)) - first < k
                query, ids, apart = query[top], ids[top], apart[top]
                # Codes not met yet differ in more than ``radius`` bits of the segments so far, ``radius`` of the rest.
                covered = SEGMENTS * radius + i
                full = np.zeros(len(queries), np.int64)
                np.add.at(full, query, apart <= covered)
                closed = full[query] >= k
                done.append((query[closed], ids[closed], apart[closed]))
                held = [query[~closed], ids[~closed], apart[~closed]]
                open_queries = open_queries[full[open_queries] < k]
                if not len(open_queries):
                    return tuple(np.concatenate(x) for x in zip(*done))
        return tuple(np.concatenate(x) for x in zip(*done, held))


def nearest_codes(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``index`` for every row of ``queries``; both have ``id`` and ``code`` (long).

    Returns ``query_id``, ``rank`` from 1, ``neighbor_id`` and ``distance``. Ties go to the smaller id. A
    row that is in both finds itself. Null codes are neither searched nor found; repeated rows count as often as they occur.
    Of rows with one code only the ``k`` smallest ids can be among the nearest, so no more are searched.
    """
    spark = index.sparkSession
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    codes = stored(index.filter("code is not null").select("id", "code").withColumn("n", place).filter(F.col("n") <= k).drop("n"), "codes")
    queries = stored(queries.filter("code is not null and id is not null").select("id", "code").distinct(), "queries")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), codes.count() // INDEX_CODES + 1)
    codes = codes.repartition(tasks)
    blocks = queries.count() // QUERY_BLOCK + 1
    found = None
    for number in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas()
        shared = spark.sparkContext.broadcast((own["id"].to_numpy(np.int64), own["code"].to_numpy(np.int64).view(np.uint64)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if len(b)]
            if held:
                table = pa.Table.from_batches(held)
                tree = SegmentIndex(table["id"].to_numpy(), table["code"].to_numpy().view(np.uint64))
                names, wanted = shared.value
                for at in range(0, len(names), _STEP):
                    query, ids, apart = tree.nearest(wanted[at : at + _STEP], k)
                    yield pa.record_batch({"query_id": names[at + query], "neighbor_id": ids, "distance": apart})

        part = codes.mapInArrow(search, "query_id long, neighbor_id long, distance long")
        ranked = part.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id")))
        part = stored(ranked.filter(F.col("rank") <= k), "neighbors")
        found = part if found is None else found.unionByName(part)
    return found.select("query_id", "rank", "neighbor_id", "distance")
