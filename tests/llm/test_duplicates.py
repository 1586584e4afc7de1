"""SimHash groups, components, repeated strings and nearest codes against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_one_of_each_group
from orderlake.llm import hamming, repeats, simhash
from orderlake.llm.repeats import cut_repeats
from orderlake.operators.components import components


def _smallest_reachable(count: int, links: list[tuple[int, int]]) -> list[int]:
    root = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_single_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(40)]
    want = _smallest_reachable(160, links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: want[n] for n in {x for a, b in links if a != b for x in (a, b)}}


@pytest.mark.parametrize("limit", [10, 10_000])
def test_near_groups_equal_all_pairs(spark, monkeypatch, limit):
    rng = np.random.default_rng(5)
    codes = np.repeat(rng.integers(0, 1 << 63, 12, dtype=np.uint64), 25)
    for _ in range(5):
        codes ^= np.uint64(1) << rng.integers(0, 64, len(codes)).astype(np.uint64)
    split = simhash.shards
    monkeypatch.setattr(simhash, "shards", lambda rows, radius: split(rows, radius, limit))
    links = [(i, j) for i in range(len(codes)) for j in range(i) if np.bitwise_count(codes[i] ^ codes[j]) <= 3]
    rows = spark.createDataFrame(list(enumerate(codes.view(np.int64).tolist())), "id long, code long")
    got = {r.id: r.component_id for r in simhash.near_groups(rows).collect()}
    assert got == dict(enumerate(_smallest_reachable(len(codes), links)))


def test_simhash_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One  two"), (5, "one two"), (5, "one two"), (None, "one two")]
    got = sorted(simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=str)
    assert {(r.id, r.component_id) for r in got} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (None, 4)}
    assert len(got) == 7 and {r.code for r in got if r.component_id == 1} == {0}
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id_of_their_own_are_kept_unless_their_text_is_repeated(spark):
    text = lambda seed: " ".join(random.Random(seed).choices("abcdefghijklmnop", k=60))
    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (7, text(3)), (7, text(4)), (7, text(4)), (8, text(4)), (5, text(5)), (None, text(5)), (9, text(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(((r.doc_id, r.text) for r in keep_one_of_each_group(spark, docs, "").collect()), key=str)
    assert got == sorted([(None, text(1)), (None, text(2)), (7, text(3)), (7, text(4)), (5, text(5))], key=str)


def _cut(rows: list[tuple[int, str | None]], length: int) -> dict[int, bytes]:
    seen: set[bytes] = set()
    out = {}
    for name, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            own = data[at : at + length]
            if own in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(own)
        out[name] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("crowded", [0, 20_000])
def test_repeated_strings_equal_brute_force(spark, crowded):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(2, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(15, 60))) for _ in range(6)]
    texts = [None, "", "x" * 99, "x" * 350, "y" * 100, "y" * 100]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(3)]
        texts.append(f" {rng.choice(passages)} ".join(parts))
    texts += [texts[-1], texts[10], passages[0][:105]]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, removed string").repartition(5)
    got = {r.doc_id: bytes(r.kept_bytes) for r in cut_repeats(frame, crowded=crowded).collect()}
    assert got == _cut(rows, 100)
    assert cut_repeats(frame.limit(0)).count() == 0


def test_a_string_in_every_block_arrives_once_a_task(monkeypatch):
    monkeypatch.setattr(repeats, "SORTED", 5000)  # sends what it holds after some 15 blocks
    rng = random.Random(2)
    footer = "".join(rng.choices("abcdefgh ", k=150))
    rows = [(i, "".join(rng.choices("abcdefgh ", k=300)) + footer) for i in range(40)]
    documents = pa.table({"_place": [i for i, _ in rows], "text": [t for _, t in rows]}).to_batches()[0]
    data, offsets = repeats.text_buffer(documents.column("text"))
    anchors = np.unique(repeats.anchored_runs(data, offsets, 100)[0]).tobytes()
    blocks = [
        {"block": i, "documents": repeats._packed(documents.slice(i, 1)), "shared": [anchors], "many": [anchors]} for i in rng.sample(range(40), 40)
    ]
    sent = pa.Table.from_batches(repeats._send_records(iter(pa.Table.from_pylist(blocks).to_batches()), "_place", "text", 100)).to_pylist()
    strings = [bytes(footer[i : i + 100], "utf-8") for i in range(51)]
    arrived = [r for r in sent if r["strings"] in strings]
    assert len(sent) == 40 * 351 and 51 <= len(arrived) <= 51 * 4
    decided = [r for r in sent if r["strings"] is None]
    assert decided and all(r["start"] >= 290 and r["document"] > 0 for r in decided)


def test_cuts_through_characters_take_them_whole(spark):
    same = "x" * 120
    # The letters around the passage share their first and last bytes, so the repeated string begins and ends within them.
    rows = [(1, f"a\u1ec1{same}\u1ec1b"), (2, f"c\u1ac1{same}\u1ac1d"), (3, None), (4, "\u1ec1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    exact = {r.doc_id: bytes(r.kept_bytes) for r in cut_repeats(frame).collect()}
    whole = {r.doc_id: bytes(r.kept_bytes).decode() for r in cut_repeats(frame, whole_characters=True).collect()}
    assert exact == _cut(rows, 100) and exact[2] == b"c\xe1\xab\xab\x81d"
    assert whole == {1: "a\u1ec1x\u1ec1b", 2: "cd", 3: "", 4: "\u1ec1"}


def test_nearest_codes_are_exact_with_ties_and_copies(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    codes[50:120] = codes[3]
    rows = spark.createDataFrame([*enumerate(codes.view(np.int64).tolist()), (900, None)], "id long, code long")
    got: dict[int, list] = {}
    for r in hamming.nearest_codes(rows, rows.filter("id % 50 = 0 or id = 900"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbor_id))
    for q in range(0, 300, 50):
        assert got.pop(q) == sorted((int(np.bitwise_count(codes[q] ^ c)), i) for i, c in enumerate(codes))[:7]
    assert not got
