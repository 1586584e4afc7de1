"""Prefix nodes against a plain dictionary of prefixes, and the radix tree against a sorted list."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from orderlake.llm import prefixes
from orderlake.llm.queries import conversation_prefixes
from orderlake.llm.radix import Node, insert

SCHEMA = "conv_id long, turn int, role string, text string"


def test_radix_tree_holds_all_keys_in_order():
    rng = random.Random(3)
    keys = {bytes(rng.choices(range(256 if n % 2 else 3), k=rng.randrange(6))) for n in range(4000)}
    root = Node(b"")
    for key in rng.sample(sorted(keys), len(keys)):
        insert(root, key, key)
    insert(root, b"\1\1", b"again")

    def walk(node, above):
        path = above + node.edge
        if node.value is not None:
            yield path, node.value
        for child in node.in_order():
            yield from walk(child, path)

    want = sorted(keys | {b"\1\1"})
    assert list(walk(root, b"")) == [(k, b"again" if k == b"\1\1" else k) for k in want]


def expected(rows) -> dict:
    """Nodes by brute force: {(smallest id, depth): the other columns}."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        path = tuple(own.get(c - c % 5, [])[:h] + own[c][h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = sum(saved[p] for p in children[path]) + (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
    return {
        (min(m), len(p)): (
            min(members[p[:-1]]) if p else None,
            len(m),
            len(children[p]),
            leaves[p],
            saved[p],
            hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


def nodes(spark, rows, tmp_path, partitions=4) -> dict:
    frame = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    frame.write.parquet(f"{tmp_path}/conversations.parquet")
    found = conversation_prefixes(spark, str(tmp_path)).collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in found}
    assert len(out) == len(found)
    return out


@pytest.mark.parametrize("tree_keys", [20_000, 3])
def test_prefixes_equal_brute_force(spark, tmp_path, monkeypatch, tree_keys):
    """Made-up turns from a few texts, so openings, whole conversations and endings repeat."""
    monkeypatch.setattr(prefixes, "TREE_KEYS", tree_keys)
    monkeypatch.setattr(prefixes, "PIECE", 10)
    rng = random.Random(5)
    rows = []
    for c in rng.sample(range(2000), 300):
        for t in range(rng.choice([1, 2, 3, 9, 12])):
            rows.append((c, t, "user" if t % 2 else "", rng.choice(["á", "", "bb", "c" * 300])))
    for c in range(3000, 3400):  # one conversation that many share
        rows += [(c, t, "user", "same") for t in range(10)]
    rows += [(5000, None, None, None), (5000, 1, "user", "x"), (5001, 0, "user", "x"), (5001, 0, "user", "x"), (None, 1, "user", "x")]
    assert nodes(spark, rows, tmp_path) == expected(rows)


def test_registered_job_on_stored_tables(spark, small_tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_tables}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in conversation_prefixes(spark, small_tables).collect()}
    assert found == expected(rows)


def test_few_conversations(spark, tmp_path):
    assert nodes(spark, [], tmp_path / "none", 1) == {}
    one = [(7, 1, "user", "hello")]
    assert nodes(spark, one, tmp_path / "one", 1) == expected(one)
