"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors become fixed-point integers first. So copies are equal bit for bit, a
vector that many rows share is fitted once, and the sums behind the covariance
are exact in whatever order tasks add them. The covariance is one small matrix
(dimensions squared); its leading eigenvalues come from spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.spectrum import leading_eigenpairs
from orderlake.sources.tables import stored

#: Entries whose fixed-point value is larger than this can't be summed exactly and count as not finite.
LARGEST = 2.0**46
#: Rows that one step handles.
STEP = 1 << 13


def _fixed_point(column: pa.Array, scale: int, origin: int) -> pa.Array:
    """Every vector as the bytes of its entries' 64-bit fixed-point values; null where it isn't usable."""
    column = column.cast(pa.large_list(pa.float64()))
    flat, sizes = column.flatten(), pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = np.floor(flat.to_numpy(zero_copy_only=False) * scale)  # null entries are NaN here
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    with np.errstate(invalid="ignore"):
        bad = np.concatenate([[0], np.cumsum(~(np.abs(values) < LARGEST))])
    usable = (bad[bounds[1:]] == bad[bounds[:-1]]) & (sizes > 0)
    data = (np.where(np.isfinite(values) & (np.abs(values) < LARGEST), values, 0).astype("<i8") + origin).tobytes()
    offsets = pa.array(bounds * 8, pa.int64())
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, offsets.buffers()[1], pa.py_buffer(data)])
    return pc.if_else(pa.array(usable), packed.cast(pa.binary()), pa.scalar(None, pa.binary()))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, size)


def _sums(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], value: T.DataType) -> np.ndarray:
    """Sum of ``measure`` over blocks of vectors: added up in every task, then cell by cell in a small shuffle."""
    exact = isinstance(value, T.DecimalType)
    arrow = pa.schema([("cell", pa.int64()), ("value", pa.decimal128(38, 0) if exact else pa.float64())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = measure(_matrix(batch.column(0).slice(at, STEP), size))
                part = part.astype(object) if exact else part
                total = part if total is None else total + part
        if total is not None:
            cells = [Decimal(int(v)) for v in total.ravel()] if exact else total.ravel()
            yield pa.record_batch([pa.array(range(total.size), pa.int64()), pa.array(cells, arrow[1].type)], schema=arrow)

    schema = T.StructType([T.StructField("cell", T.LongType()), T.StructField("value", value)])
    rows = vectors.mapInArrow(add, schema).groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    return np.array([int(r.value) if exact else r.value for r in rows], object if exact else np.float64)


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows' rows`` for integers, exact: by floating point while every sum fits its digits."""
    if len(rows) and float(np.abs(rows).max()) ** 2 * len(rows) >= 2.0**53:
        rows = rows.astype(object)
        return rows.T @ rows
    rows = rows.astype(np.float64)
    return (rows.T @ rows).astype(np.int64)


@dataclass
class Whitening:
    """A fitted transformation of fixed-point vectors."""

    rows: int  # distinct vectors it was fitted to
    centre: np.ndarray  # whole part of the mean
    rest: np.ndarray  # sums less ``rows`` times the centre, from 0 to ``rows``
    values: np.ndarray  # leading variances, falling
    vectors: np.ndarray  # their unit vectors, as rows
    total: float  # the sum of all variances

    def apply(self, rows: np.ndarray) -> np.ndarray:
        away = (rows - self.centre) - self.rest / self.rows
        return away @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times ``rows`` squared, exact; null where 64 bits can't hold it."""
        away = rows - self.centre
        reach = (int(np.abs(away).max(initial=0)) + 1) * self.rows
        if reach**2 * rows.shape[1] < 2**63:
            return ((away * self.rows - self.rest) ** 2).sum(axis=1).tolist()
        exact = ((away.astype(object) * self.rows - self.rest.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in exact]


def _fit(vectors: DataFrame, size: int, components: int) -> Whitening:
    exact = T.DecimalType(38, 0)
    sums = _sums(vectors, size, lambda x: np.append(x.sum(axis=0), len(x)), exact)
    rows, sums = int(sums[-1]), sums[:-1]
    centre = np.array([int(s) // rows for s in sums], np.int64)
    rest = np.array([int(s) % rows for s in sums], np.int64)
    products = _sums(vectors, size, lambda x: _products(x - centre), exact).reshape(size, size)
    # Exact whole numbers up to the division, so nothing cancels.
    scaled = products * rows - np.outer(rest.astype(object), rest.astype(object))
    covariance = np.array([[int(v) / rows**2 for v in row] for row in scaled], np.float64)
    values, directions = leading_eigenpairs(covariance, components)
    return Whitening(rows, centre, rest, values, directions, float(np.trace(covariance)))


def _identity_error(vectors: DataFrame, size: int, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors departs from the identity."""

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = _sums(vectors, size, moments, T.DoubleType()).reshape(-1, len(model.values)) / model.rows
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    return float(np.abs(covariance - np.eye(len(model.values))).max())


def whiten(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 16,
    scale: int = 64,
    origin: int = 1_000_000,
) -> DataFrame:
    """One row per vector and component: its whitened value, with the figures of the fit.

    An entry ``c`` counts as the whole number ``floor(scale * c) + origin``. The
    mean and covariance are those of the distinct vectors; every row is
    transformed. Columns: the id column; ``component``, from 1 by falling
    variance; ``n``, the distinct vectors; ``deviation``, the squared distance
    from the mean times ``n`` squared (null beyond 64 bits); ``whitened``;
    ``explained``, the component's share of all variance; ``identity_error``, how
    far the whitened covariance is from the identity.

    Rows are left out whose vector is null, empty, holds null or non-finite
    entries or some beyond 2 ** 46 / ``scale``, or has another length than most.
    Components without variance don't exist, so a table whose vectors are all
    equal gives no rows, as does an empty one. Repeated rows and null ids are
    kept. Only the two named columns are read.
    """
    source = embeddings.select(F.col(id_column), F.col(vector_column).alias("_vector"))
    id_field = T.StructField(id_column, source.schema[0].dataType)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), _fixed_point(batch.column(1), scale, origin)], names=[id_column, "_x"])

    points = source.mapInArrow(convert, T.StructType([id_field, T.StructField("_x", T.BinaryType())])).filter("_x is not null")
    distinct = stored(points.select("_x").distinct(), "vectors")
    sizes = distinct.groupBy(F.octet_length("_x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    schema = T.StructType(
        [id_field, T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType())]
        + [T.StructField(n, T.DoubleType()) for n in ("whitened", "explained", "identity_error")]
    )
    if sizes is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = sizes.bytes // 8
    distinct = distinct.filter(F.octet_length("_x") == sizes.bytes)
    model = _fit(distinct, size, components)
    kinds = len(model.values)
    if not kinds:
        return embeddings.sparkSession.createDataFrame([], schema)
    error = _identity_error(distinct, size, model)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.slice(at, STEP)
                rows = _matrix(part.column(1), size)
                every, n = np.repeat(np.arange(len(rows)), kinds), len(rows) * kinds
                columns = [
                    part.column(0).take(pa.array(every)),
                    pa.array(np.tile(np.arange(1, kinds + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(n, model.rows, np.int64)),
                    pa.array(model.deviations(rows), pa.int64()).take(pa.array(every)),
                    pa.array(model.apply(rows).ravel()),
                    pa.array(np.tile(model.values / model.total, len(rows))),
                    pa.array(np.full(n, error)),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return points.filter(F.octet_length("_x") == sizes.bytes).mapInArrow(transform, schema)
