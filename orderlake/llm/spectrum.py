"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

A factorisation ``V - s I = L D L'`` has as many positive entries in ``D`` as
``V`` has eigenvalues above ``s``. Such counts isolate one eigenvalue after
another; Rayleigh quotient iteration then converges cubically to it, and two
further counts, just below and just above, certify its number.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: positive pivots of the shifted matrix.

    Pivots are single entries or 2 x 2 blocks, the larger kind of the two, so
    the factorisation stays stable for an indefinite matrix. A block has one
    eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(diagonal.argmax())
        beside = np.abs(a)
        np.fill_diagonal(beside, 0)
        p, q = divmod(int(beside.argmax()), len(a))
        if diagonal[i] == 0 and beside[p, q] == 0:
            return above
        if diagonal[i] >= 0.64 * beside[p, q]:
            rest = np.delete(np.arange(len(a)), i)
            above += a[i, i] > 0
            column = a[rest, i]
            a = a[np.ix_(rest, rest)] - np.outer(column, column / a[i, i])
        else:
            rest = np.delete(np.arange(len(a)), [p, q])
            above += 1
            columns = a[np.ix_(rest, [p, q])]
            a = a[np.ix_(rest, rest)] - columns @ np.linalg.solve(a[np.ix_([p, q], [p, q])], columns.T)
    return above


def _refine(matrix: np.ndarray, found: np.ndarray, shift: float, scale: float, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift`` whose vector is orthogonal to the rows of ``found``."""
    one = np.eye(len(matrix))
    vector = rng.normal(size=len(matrix))
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * one, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + EPS * scale) * one, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 4 * EPS * scale:
            break
        if step >= 2:  # the first steps keep the shift, so that the vector settles on the nearest eigenvalue
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit vectors as rows; at most ``most``.

    Eigenvalues that rounding can't tell from zero are left out. Where several
    are equal, any orthogonal vectors of their common space are returned.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    values, vectors = np.zeros(0), np.zeros((0, size))
    slack = 16 * max(size, 1) * EPS * scale
    if scale == 0:
        return values, vectors
    rng = np.random.default_rng(1)
    counts = {-slack: size, scale + slack: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    while len(values) < min(most, size):
        number = len(values) + 1
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number and s > low)
        while True:
            while high - low > slack and (above(low), above(high)) != (number, number - 1):
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
            value, vector = _refine(matrix, vectors, (low + high) / 2, scale, rng)
            if above(value - slack) >= number > above(value + slack):
                break
            if high - low <= slack:
                raise ArithmeticError(f"eigenvalue {number} could not be certified")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        if value <= slack:
            break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
