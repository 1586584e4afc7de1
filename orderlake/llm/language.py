"""Languages of a text as a mixture, from character n-gram likelihoods.

Every known language has the likelihoods of its n-grams. A word's likelihood
under a language is the product over its n-grams. A text is a mixture of
languages: expectation-maximisation estimates the share of its words that
each language wrote. More languages always fit better, so a set is chosen by
penalised likelihood: each further language must raise the log-likelihood by
more than a penalty that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.ngrams import Words, word_steps
from orderlake.llm.textbatch import ranges, text_blocks

SIZE = 3
BUCKETS = 1 << 16
UNKNOWN = "und"
ROUNDS = 12
#: Log-likelihood that a further language must add for each unit of log(words).
PENALTY = 2.0


@dataclass
class LanguageModel:
    names: list[str]
    #: Log-likelihood of every n-gram bucket (rows) in every language (columns).
    likelihood: np.ndarray


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    """Smoothed n-gram likelihoods of each language in a labelled sample."""
    names = sorted(set(langs))
    counts = np.full((BUCKETS, len(names)), 0.2)
    for i, name in enumerate(names):
        own = pa.array([t for t, lang in zip(texts, langs) if lang == name], pa.string())
        for _, _, data, offsets in text_blocks(own):
            code, whole = Words(data, offsets).grams(SIZE, BUCKETS)
            counts[:, i] += np.bincount(code[whole], minlength=BUCKETS)
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixture(odds: np.ndarray, bounds: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in every text, and the log-likelihood they reach.

    ``odds`` has every word's likelihood in each language, relative to its best one.
    """
    words = np.maximum(np.diff(bounds), 1)[:, None]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for _ in range(ROUNDS):
        part = share[text] * odds
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-30)
        share = np.add.reduceat(part, bounds[:-1], axis=0) / words
    total = np.einsum("ij,ij->i", share[text], odds)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-30)), bounds[:-1])


def _chosen(odds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shares of the languages in the set that penalised likelihood selects for every text."""
    texts, languages = len(bounds) - 1, odds.shape[1]
    lengths = np.diff(bounds)
    alone = np.add.reduceat(np.log(odds), bounds[:-1], axis=0)
    best = alone.argmax(axis=1)
    share = np.eye(languages)[best]
    value = alone[np.arange(texts), best]
    penalty = PENALTY * np.log(np.maximum(lengths, 2))
    # The likelihood is concave in the shares, so its slope at one language bounds what others could add.
    ratio = odds / np.take_along_axis(odds, np.repeat(best, lengths)[:, None], axis=1)
    gain = np.add.reduceat(ratio, bounds[:-1], axis=0).max(axis=1) - lengths
    mixed = np.flatnonzero(gain > penalty)
    if not len(mixed):
        return share
    odds, bounds = odds[ranges(bounds[mixed], lengths[mixed])], np.concatenate([[0], np.cumsum(lengths[mixed])])
    full, reach = _mixture(odds, bounds, np.ones((len(mixed), languages)))
    ranking = np.argsort(-full, axis=1, kind="stable")
    value, penalty, chosen = value[mixed], penalty[mixed], share[mixed]
    for size in range(2, languages + 1):
        open_texts = np.flatnonzero(reach - (size - 1) * penalty > value)
        if not len(open_texts):
            break
        allowed = np.zeros((len(open_texts), languages))
        np.put_along_axis(allowed, ranking[open_texts, :size], 1, axis=1)
        sizes = np.diff(bounds)[open_texts]
        own = odds[ranges(bounds[open_texts], sizes)]
        found, likely = _mixture(own, np.concatenate([[0], np.cumsum(sizes)]), allowed)
        likely = likely - (size - 1) * penalty[open_texts]
        better = likely > value[open_texts]
        chosen[open_texts[better]], value[open_texts[better]] = found[better], likely[better]
    share[mixed] = chosen
    return share


def shares_column(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """Share of every language in each text; rows of zeros where a text has no letter."""
    out = np.zeros((len(column), len(model.names)))
    if not model.names:
        return out
    for first, _, data, offsets in text_blocks(column):
        for lo, _, words in word_steps(data, offsets):
            if not len(words.starts):
                continue
            code, whole = words.grams(SIZE, BUCKETS)
            place = np.flatnonzero(whole)
            logs = np.add.reduceat(model.likelihood[code[place]], np.searchsorted(place, words.starts - 1), axis=0)
            odds = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -60.0))
            has = np.flatnonzero(np.diff(words.of_text))
            out[first + lo + has] = _chosen(odds, np.append(words.of_text[has], words.of_text[-1]))
            # Bytes other than ASCII letters may be signs or blanks.
            plain = np.logical_or.reduceat((words.bytes > 0) & (words.bytes < 0x80), words.text_at[:-1])
            for i in has[~plain[has]]:
                if not any(c.isalpha() for c in column[int(first + lo + i)].as_py()):
                    out[first + lo + i] = 0
    return out


def languages(spark: SparkSession, text: str | Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` (the largest share), ``share`` and ``mixture`` (every language found, largest first).

    Null texts and texts without a letter get ``und`` with share 0 and no mixture, and
    so do all texts when the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [*shared.value.names, UNKNOWN]
        for column in batches:
            share = shares_column(column, shared.value)
            best = np.where(share.sum(axis=1) > 0, share.argmax(axis=1) if share.shape[1] else 0, len(names) - 1)
            order = np.argsort(-share, axis=1, kind="stable")
            ranked = np.take_along_axis(share, order, axis=1)
            held = ranked > 0
            mixture = pa.StructArray.from_arrays(
                [pa.array(np.array(names, object)[order[held]], pa.string()), pa.array(ranked[held], pa.float64())], ["lang", "share"]
            )
            ends = np.concatenate([[0], np.cumsum(held.sum(axis=1))])
            yield pa.StructArray.from_arrays(
                [
                    pa.array(np.array(names, object)[best], pa.string()),
                    pa.array(np.minimum(share.max(axis=1, initial=0), 1.0), pa.float64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), mixture),
                ],
                ["lang", "share", "mixture"],
            )

    kind = "lang string, share double, mixture array<struct<lang: string, share: double>>"
    return F.arrow_udf(identify, kind, F.ArrowUDFType.SCALAR_ITER)(text)
