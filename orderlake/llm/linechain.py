"""Document quality from a linear-chain conditional random field over lines.

Every line of a text that has a word is good or bad. What speaks for either
are shares of its characters and words (capitals, digits, symbols, repeated
words, ...) and those of the lines before and after it; a learnt 2 x 2 table
says how readily the label changes from line to line. The forward-backward
recursion gives each line's probability of being good. A document's score is
their mean, weighted by the length of the lines.

Labels are known for whole documents only, so every line of a training
document carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.ngrams import STEP
from orderlake.llm.textbatch import text_blocks

#: Kinds of bytes whose share of a line is a feature.
KINDS = {
    "capital": [*range(0x41, 0x5B)],
    "small": [*range(0x61, 0x7B)],
    "digit": [*range(0x30, 0x3A)],
    "symbol": [*b"#*$%&<>^~_=+@\\/{}[]"],
    "bar": [*b"|"],
    "exclamation": [*b"!"],
    "mark": [*b".,;:?'\"()-"],
    "other": [*range(0x80, 0x100)],
}
_KIND = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(KINDS.values(), 1):
    _KIND[_bytes] = _number
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: What is counted of a line: bytes of each kind, all bytes, words, words equal to the one before.
COUNTS = len(KINDS) + 3
FEATURES = 2 * (len(KINDS) + 1) + 2
_POWERS = np.cumprod(np.full(1 << 10, 0x9E3779B97F4A7C15, np.uint64))


def _line_counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Counts of the lines that begin at ``starts`` (rising from 0) of a non-empty buffer."""
    kind = _KIND[data]
    counts = np.zeros((len(starts), COUNTS), np.float32)
    line = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(data)))
    counts[:, : len(KINDS)] = np.bincount(line * (len(KINDS) + 1) + kind, minlength=len(starts) * (len(KINDS) + 1)).reshape(len(starts), -1)[:, 1:]
    counts[:, -3] = np.diff(starts, append=len(data))
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[starts] = inside[starts]
    words = np.flatnonzero(begins)
    if len(words):
        at = np.flatnonzero(inside)
        first = np.searchsorted(at, words)
        place = at - np.repeat(words, np.diff(first, append=len(at)))
        code = np.add.reduceat(data[at] * _POWERS[place & 1023], first)
        own = line[words]
        again = (code[1:] == code[:-1]) & (own[1:] == own[:-1])
        counts[:, -2] = np.bincount(own, minlength=len(starts))
        counts[:, -1] = np.bincount(own[1:][again], minlength=len(starts))
    return counts


def _lines(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and counts of all lines that hold a word, in steps; a line longer than a step is added up."""
    held_row, held = -1, np.zeros(COUNTS, np.float32)
    for at in range(0, len(data), STEP):
        part = data[at : at + STEP]
        rows = offsets[(offsets >= at) & (offsets < at + len(part))] - at
        starts = np.unique(np.concatenate([[0], np.flatnonzero(part[:-1] == 0x0A) + 1, rows]))
        counts = _line_counts(part, starts)
        row = np.searchsorted(offsets, starts + at, side="right") - 1
        if held_row == row[0] and data[at - 1] != 0x0A:
            counts[0] += held
        elif held[-2]:
            yield np.array([held_row]), held[None]
        held_row, held = row[-1], counts[-1].copy()
        real = np.flatnonzero(counts[:-1, -2] > 0)
        yield row[:-1][real], counts[:-1][real]
    if held[-2]:
        yield np.array([held_row]), held[None]


def _features(counts: np.ndarray) -> np.ndarray:
    """Shares and their roots (so that few odd characters show), and sizes."""
    length, words = np.maximum(counts[:, -3:-2], 1), np.maximum(counts[:, -2:-1], 1)
    shares = np.hstack([counts[:, : len(KINDS)] / length, counts[:, -1:] / words])
    return np.hstack([shares, np.sqrt(shares), np.log1p(words) / 5, np.log(length / words) / 3]).astype(np.float32)


@dataclass
class ChainModel:
    """Weights of the line before, the line itself and the line after; a bias; how labels follow one another."""

    weights: np.ndarray  # 3 x FEATURES
    bias: float
    follow: np.ndarray  # 2 x 2, natural logarithms


def _evidence(parts: np.ndarray, bounds: np.ndarray, bias: float) -> np.ndarray:
    """Log-odds of every line by itself from the three products of its and its neighbours' features."""
    odds = parts[:, 1] + bias
    first, last = np.zeros(len(parts) + 1, bool), np.zeros(len(parts) + 1, bool)
    first[bounds[:-1]] = True
    last[bounds[1:] - 1] = True
    odds[1:] += np.where(first[1:-1], 0, parts[:-1, 0])
    odds[:-1] += np.where(last[: len(parts) - 1], 0, parts[1:, 2])
    return odds


def _forward_backward(evidence: np.ndarray, bounds: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Odds of good to bad: from the lines up to each one, of its own evidence, and from those after it."""
    own = np.exp(np.clip(evidence, -30, 30))
    (bb, bg), (gb, gg) = np.exp(follow).tolist()
    odds, before, after = own.tolist(), [1.0] * len(own), [1.0] * len(own)
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if lo == hi:
            continue
        x = before[lo] = odds[lo]
        for i in range(lo + 1, hi):
            x = before[i] = odds[i] * (gg * x + bg) / (gb * x + bb)
        x = 1.0
        for i in range(hi - 2, lo - 1, -1):
            x *= odds[i + 1]
            x = after[i] = (gg * x + gb) / (bg * x + bb)
    return np.array(before), own, np.array(after)


def score_column(column: pa.Array, model: ChainModel) -> np.ndarray:
    """Quality of every text; one without words is judged as a single line without features."""
    scores = np.full(len(column), 1 / (1 + np.exp(-model.bias)))
    for first, end, data, offsets in text_blocks(column, STEP):
        found = [(row, _features(counts) @ model.weights.T, counts[:, -3]) for row, counts in _lines(data, offsets)]
        if not found:
            continue
        row, parts, length = (np.concatenate(x) for x in zip(*found))
        bounds = np.searchsorted(row, np.arange(end - first + 1))
        before, _, after = _forward_backward(_evidence(parts, bounds, model.bias), bounds, model.follow)
        odds = before * after
        good = np.bincount(row, odds / (1 + odds) * length, end - first)
        total = np.bincount(row, length, end - first)
        has = total > 0
        scores[first:end][has] = good[has] / total[has]
    return scores


def train(texts: list[str], good: list[int], steps: int = 400, rate: float = 0.3, decay: float = 1e-5) -> ChainModel:
    """Fit the field to labelled texts by gradient steps on its likelihood, both labels weighing the same.

    Without both labels, every text gets the known one, or the score 0.5 if there is none.
    """
    labels = np.array(good, bool)
    if not len(labels) or labels.all() or not labels.any():
        return ChainModel(np.zeros((3, FEATURES)), 0.0 if not len(labels) else 5.0 if labels.all() else -5.0, np.zeros((2, 2)))
    rows, counts = [np.zeros(0, np.int64)], [np.zeros((0, COUNTS), np.float32)]
    for first, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        for row, own in _lines(data, offsets):
            rows.append(row + first)
            counts.append(own)
    row, features = np.concatenate(rows), _features(np.concatenate(counts))
    bounds = np.searchsorted(row, np.arange(len(labels) + 1))
    label = labels[row]
    share = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum()) / np.maximum(np.diff(bounds), 1)
    share = share[row]
    inner = np.setdiff1d(np.arange(1, len(row)), bounds)  # lines with one before them
    known = np.zeros((2, 2))
    np.add.at(known, (label[inner - 1].astype(int), label[inner].astype(int)), share[inner])

    model = ChainModel(np.zeros((3, FEATURES)), 0.0, np.zeros((2, 2)))
    squares = [np.full((3, FEATURES), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(steps):
        before, own, after = _forward_backward(_evidence(features @ model.weights.T, bounds, model.bias), bounds, model.follow)
        odds = before * after
        error = (label - odds / (1 + odds)) * share
        slope = np.zeros((3, FEATURES))
        slope[1] = error @ features
        slope[0] = error[inner] @ features[inner - 1]
        slope[2] = error[inner - 1] @ features[inner]
        left = np.stack([np.ones(len(inner)), before[inner - 1]], axis=1)
        right = np.stack([np.ones(len(inner)), own[inner] * after[inner]], axis=1)
        pairs = left[:, :, None] * right[:, None, :] * np.exp(model.follow)
        pairs = (pairs * (share[inner] / pairs.sum(axis=(1, 2)))[:, None, None]).sum(axis=0)
        slopes = [slope - decay * model.weights, error.sum(), known - pairs - decay * 10 * model.follow]
        moves = []
        for i, s in enumerate(slopes):
            squares[i] = squares[i] + s**2
            moves.append(rate * s / np.sqrt(squares[i]))
        model = ChainModel(model.weights + moves[0], model.bias + float(moves[1]), model.follow + moves[2])
    return model


def text_quality(spark: SparkSession, text: str | Column, model: ChainModel) -> Column:
    """Quality of a text column from 0 to 1, higher for better; null counts as an empty text."""
    shared = spark.sparkContext.broadcast(model)  # about a hundred numbers

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(score_column(column, shared.value), pa.float64())

    return F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR_ITER)(text)
