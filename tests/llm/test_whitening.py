"""Whitened embeddings against numpy over exact integers, and spectrum slicing against numpy."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from orderlake.llm.queries import whitened_embeddings
from orderlake.llm.spectrum import count_above, leading_eigenpairs
from orderlake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("kind", ["plain", "low_rank", "equal", "nearly_equal", "zero", "indefinite"])
def test_leading_eigenpairs_equal_numpy(kind):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(30, 24))
    matrix = {
        "plain": a.T @ a,
        "low_rank": a[:5].T @ a[:5],
        "equal": np.eye(24) * 3,
        "nearly_equal": np.diag(np.r_[np.full(12, 2.0), np.full(12, 2 - 1e-14)]),
        "zero": np.zeros((24, 24)),
        "indefinite": a[:24] + a[:24].T,
    }[kind]
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > 1e-9][:16]
    values, vectors = leading_eigenpairs(matrix, 16)
    assert np.allclose(values, want, rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-11)
    if kind != "equal":
        middle = float(want.mean()) if len(want) else 1.0
        assert count_above(matrix, middle) == (np.linalg.eigvalsh(matrix) > middle).sum()


def check(rows, found, components=16):
    """Compare with exact sums over the distinct fixed-point vectors."""
    points = {i: None if v is None or not all(x is not None and math.isfinite(x) for x in v) else tuple(math.floor(64 * float(np.float32(x))) + 1_000_000 for x in v) for i, v in rows}
    used = sorted({p for p in points.values() if p})
    n, size = len(used), len(used[0])
    sums = [sum(p[j] for p in used) for j in range(size)]
    away = np.array([[float(Fraction(n * p[j] - sums[j], n)) for j in range(size)] for p in used])
    covariance = away.T @ away / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    got = {(r.vec_id, r.component): r for r in found}
    assert {i for i, _ in got} == {i for i, p in points.items() if p}
    signs = {}
    for (i, c), r in got.items():
        point = points[i]
        want = float(np.array([float(Fraction(n * point[j] - sums[j], n)) for j in range(size)]) @ vectors[:, c - 1] / math.sqrt(values[c - 1]))
        if abs(want) > 1e-3:
            signs.setdefault(c, math.copysign(1, want * r.whitened))
            assert r.whitened == pytest.approx(want * signs[c], rel=1e-6)
        assert r.n == n and r.deviation == sum((n * point[j] - sums[j]) ** 2 for j in range(size))
        assert r.explained == pytest.approx(values[c - 1] / np.trace(covariance), rel=1e-6)
        assert r.identity_error < 1e-9
    return got


def test_whitening_equals_exact_sums(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) * np.arange(1, 7)).tolist()) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(40)]  # one vector that many rows share
    rows += [(200, None), (201, [1.0, None, 2.0, 3.0, 4.0, 5.0]), (202, [math.nan] * 6), (203, [math.inf] + [0.0] * 5), (204, [])]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect()
    rows.remove((204, []))
    assert len(check(rows, found, 4)) == 100 * 4


def test_registered_job_on_odd_tables(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()]
    check(rows, whitened_embeddings(spark, f"{data_root}/odd").collect())


def test_odd_inputs(spark):
    def ids(rows):
        return sorted(r.vec_id for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect())

    assert ids([]) == [] and ids([(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    assert ids([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [1.0]), (4, [1e30, 0.0])]) == [1, 2]
    large = whiten(spark.createDataFrame([(1, [1e9]), (2, [-1e9]), (2, [-1e9])], SCHEMA)).collect()
    assert sorted(round(r.whitened, 9) for r in large) == [-1, -1, 1] or sorted(round(r.whitened, 9) for r in large) == [-1, 1, 1]
    clash = spark.createDataFrame([(1, [1.0], 1), (2, [2.0], 2)], "vec_id long, embedding array<float>, component int")
    assert len(whiten(clash).collect()) == 2
