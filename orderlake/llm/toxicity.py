"""Toxicity scores from subword embeddings.

A word is a bag of character n-grams with its borders. Each n-gram has an
embedding; the embeddings of a short window of words are averaged and go
through a linear softmax. Embeddings and softmax are trained together in
numpy. Misspelt or inflected forms share most n-grams with the forms that
were seen, so they get nearly the same vector.

Labels hold for whole documents, though a few words decide them. Training
therefore alternates: windows that are most toxic under the present model
stand for the toxic documents, all windows for the clean ones.

A document's score is the mean of its most toxic windows, one in every
``ONE_IN`` (at least one). A single maximum would grow with the number of
windows, so that any book would be toxic in the end. So a text of some hundred
words is judged by its worst phrase, and a long one by whether such phrases
recur throughout it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.ngrams import Words, run_sums, word_steps
from orderlake.llm.textbatch import text_blocks, text_buffer

SIZES = (4, 6, 8)
BUCKETS = 1 << 18
WINDOW = 2
ONE_IN = 100


@dataclass
class ToxicityModel:
    """What scoring needs: each n-gram's embedding times the softmax's difference of classes, and its bias."""

    weight: np.ndarray
    bias: float


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of every text's windows in the buffer, and the number of windows before each text."""
    per_text = np.diff(words.of_text)
    windows = -(-per_text // WINDOW)
    before = np.concatenate([[0], np.cumsum(windows)])
    index = np.arange(before[-1]) - np.repeat(before[:-1], windows)
    first = np.repeat(words.of_text[:-1], windows) + index * WINDOW
    bounds = np.append(words.starts[first] - 1, words.ends[-1] if len(words.ends) else 0)
    return bounds, before


def _window_logits(words: Words, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds, before = _windows(words)
    total, count = np.zeros(len(words.bytes), np.float32), np.zeros(len(words.bytes), np.float32)
    for size in SIZES:
        code, whole = words.grams(size, len(weight))
        total[: len(code)] += weight[code] * whole
        count[: len(code)] += whole
    return run_sums(total, bounds) / np.maximum(run_sums(count, bounds), 1), before


def _worst(logits: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the highest windows of every text that has any, and which windows these are."""
    windows = np.diff(before)
    windows = windows[windows > 0]
    text = np.repeat(np.arange(len(windows)), windows)
    order = np.lexsort((-logits, text))
    place = np.arange(len(logits)) - np.repeat(np.cumsum(windows) - windows, windows)
    counted = -(-windows // ONE_IN)
    top = order[place < np.repeat(counted, windows)]
    chosen = np.zeros(len(logits), bool)
    chosen[top] = True
    return np.bincount(text[top], logits[top], len(windows)) / counted, chosen


def score_column(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability of the toxic class for every text; texts without a word get the bias alone."""
    logits = np.full(len(column), -np.inf)
    for first, _, data, offsets in text_blocks(column):
        for lo, _, words in word_steps(data, offsets):
            found, before = _window_logits(words, model.weight)
            has = np.flatnonzero(np.diff(before))
            if len(has):
                logits[first + lo + has] = _worst(found, before)[0]
    return 1 / (1 + np.exp(-np.clip(np.where(np.isfinite(logits), logits, 0) + model.bias, -30, 30)))


def train(texts: list[str], toxic: list[int], dimensions: int = 8, rounds: int = 4, steps: int = 40, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax to labelled texts; without both labels the model says "clean"."""
    labels = np.array(toxic, bool)
    if labels.all() or not labels.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 5.0 if len(labels) and labels.all() else -5.0)
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    words = Words(data, offsets)
    bounds, before = _windows(words)
    grams, owner = [], []
    for size in SIZES:
        code, whole = words.grams(size, BUCKETS)
        at = np.flatnonzero(whole)
        window = np.searchsorted(bounds, at, side="right") - 1
        inside = (window >= 0) & (window < len(bounds) - 1)
        grams.append(code[at[inside]])
        owner.append(window[inside])
    owner, gram = np.concatenate(owner), np.concatenate(grams)
    used, gram = np.unique(gram, return_inverse=True)
    windows = len(bounds) - 1
    share = (1 / np.maximum(np.bincount(owner, minlength=windows), 1))[owner]
    text_of = np.repeat(np.arange(len(labels)), np.diff(before))
    target = labels[text_of]

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (len(used), dimensions))
    softmax = rng.normal(0, 0.5, (dimensions, 2))
    bias = np.zeros(2)
    squares = [np.full_like(x, 1e-8) for x in (embedding, softmax, bias)]
    has = np.flatnonzero(np.diff(before))
    chosen = np.ones(windows, bool)
    for _ in range(rounds):
        weight = np.where(target, chosen / max(1, (chosen & target).sum()), 1 / max(1, (~target).sum())) / 2
        for _ in range(steps):
            change = softmax[:, 1] - softmax[:, 0]
            logit = np.bincount(owner, (embedding @ change)[gram] * share, windows) + bias[1] - bias[0]
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target) * weight
            per_gram = np.bincount(gram, error[owner] * share, len(used))
            toward = embedding.T @ per_gram
            slopes = (np.outer(per_gram, change), np.stack([-toward, toward], axis=1), np.array([-error.sum(), error.sum()]))
            for value, slope, square, rate in zip((embedding, softmax, bias), slopes, squares, (0.3, 0.1, 0.1)):
                square += slope**2
                value -= rate * slope / np.sqrt(square)
        logit = np.bincount(owner, (embedding @ (softmax[:, 1] - softmax[:, 0]))[gram] * share, windows)
        top = np.full(len(labels), -np.inf)
        top[has], chosen = _worst(logit, before)
    weight = np.zeros(BUCKETS, np.float32)
    weight[used] = embedding @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weight, -_parting(np.where(np.isfinite(top), top, 0), labels))


def _parting(top: np.ndarray, labels: np.ndarray) -> float:
    """The value that best parts toxic from clean documents by their highest windows, amid the widest gap."""
    order = np.argsort(top)
    toxic = np.concatenate([[0], np.cumsum(labels[order])])
    clean = np.arange(len(top) + 1) - toxic
    wrong = toxic / toxic[-1] + 1 - clean / clean[-1]
    edges = np.concatenate([[top.min() - 1], top[order], [top.max() + 1]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    at = best[np.argmax(edges[best + 1] - edges[best])]
    return float(edges[at] + edges[at + 1]) / 2


def toxicity(spark: SparkSession, text: str | Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; null, blank and letterless texts get the score of no evidence."""
    shared = spark.sparkContext.broadcast(model)  # 2 ** 18 numbers

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(score_column(column, shared.value), pa.float64())

    return F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR_ITER)(text)
