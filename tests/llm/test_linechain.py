"""The line field against all labellings of short chains, and its accuracy on documents it hasn't seen."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import linechain
from orderlake.llm.queries import document_quality


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(2)
    follow, bounds = rng.normal(size=(2, 2)), np.array([0, 1, 1, 5, 7])
    evidence = rng.normal(size=7) * 2
    before, _, after = linechain._forward_backward(evidence, bounds, follow)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        total, good = 0.0, np.zeros(hi - lo)
        for labels in itertools.product((0, 1), repeat=hi - lo):
            weight = np.exp(sum(e for e, y in zip(evidence[lo:hi], labels) if y) + sum(follow[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        odds = (before * after)[lo:hi]
        assert np.allclose(odds / (1 + odds), good / total)


def test_evidence_joins_neighbours_of_the_same_text_only():
    parts = np.arange(12.0).reshape(4, 3)
    assert linechain._evidence(parts, np.array([0, 1, 4]), 0.5).tolist() == [1.5, 4 + 8 + 0.5, 7 + 3 + 11 + 0.5, 10 + 6 + 0.5]


def made_up(good: bool, lines: int, rng) -> str:
    """Made-up text: sentences, or shouted rows of symbols."""
    out = []
    for _ in range(lines):
        words = ["".join(rng.choice(list("aeinorst"), int(rng.integers(2, 9)))) for _ in range(int(rng.integers(4, 12)))]
        out.append((" ".join(words) + ".").capitalize() if good else " ".join(w.upper() + "###" for w in words))
    return "\n".join(out)


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(4)
    return linechain.train([made_up(i % 2 == 0, 1 + i % 9, rng) for i in range(120)], [int(i % 2 == 0) for i in range(120)])


def test_lines_and_documents_of_new_texts(model):
    rng = np.random.default_rng(9)
    good, bad = made_up(True, 6, rng), made_up(False, 6, rng)
    scores = linechain.score_column(pa.array([good, bad, f"{good}\n{bad}", good, "", None, " \n\t\n"]), model)
    assert scores[0] > 0.9 and scores[1] < 0.1 and 0.2 < scores[2] < 0.8
    assert scores[3] == scores[0] and scores[4] == scores[5] == scores[6]
    assert len(linechain.score_column(pa.array([], pa.string()), model)) == 0


def test_steps_change_nothing(model, monkeypatch):
    rng = np.random.default_rng(9)
    texts = pa.array([made_up(i % 2 == 0, i, rng) for i in range(1, 12)] + [made_up(True, 1, rng) * 40])
    whole = linechain.score_column(texts, model)
    monkeypatch.setattr(linechain, "STEP", 97)
    assert np.allclose(linechain.score_column(texts, model), whole, atol=0.05)


def test_one_label_or_none():
    assert linechain.score_column(pa.array(["a b"]), linechain.train(["x"], [1]))[0] > 0.9
    assert linechain.score_column(pa.array(["a b"]), linechain.train([], []))[0] == 0.5


def test_registered_job_on_held_out_documents(spark, small_tables, data_root):
    rows = document_quality(spark, small_tables).collect()
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_tables}/labels.parquet").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(r.predicted, quality[r.doc_id]) for r in rows if r.held_out and r.doc_id in quality]
    assert np.mean([p == q for p, q in held]) >= 0.95
    assert document_quality(spark, f"{data_root}/odd").count() == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
