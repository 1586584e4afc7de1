"""Accounts of one person, and erasing customers from every stored table."""

from __future__ import annotations

import random

from orderlake.operators.accounts import account_groups
from orderlake.schemas import CUSTOMER_SCHEMA


def _customers(spark, rows):
    """Made-up (id, email, phone) rows."""
    return spark.createDataFrame([(i, None, e, p, None, None, None, None) for i, e, p in rows], CUSTOMER_SCHEMA)


def test_account_groups_equal_union_find(spark):
    rng = random.Random(4)
    rows = [(f"s{i:03}", " Shared@Example.org\t", None) for i in range(120)]  # one contact of very many accounts
    rows += [(f"c{i:02}", f"c{i}@example.org", f"0{i + 1}-00 1") for i in range(40)]  # a chain through phones
    rows += [(f"c{i + 1:02}", None, f"(0{i + 1}) 001") for i in range(40)]
    rows += [(f"r{rng.randrange(60)}", rng.choice([None, "", " ", f"R{rng.randrange(50)}@x"]), rng.choice(["ext.", f"9{rng.randrange(50)}"])) for _ in range(80)]
    parent = {i: i for i, _, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen = {}
    for i, email, phone in rows:
        for contact in ("e" + (email or "").strip().lower(), "p" + "".join(c for c in phone or "" if c.isdigit())):
            if len(contact) > 1:
                a, b = sorted((root(i), root(seen.setdefault(contact, i))))
                parent[b] = a
    groups = {i: root(i) for i in parent}
    sizes = {g: list(groups.values()).count(g) for g in groups.values()}
    got = account_groups(_customers(spark, rows + rows[:9])).collect()
    assert sorted(map(tuple, got)) == sorted((i, g, sizes[g]) for i, g in groups.items())
    assert sizes["s000"] == 120 and sizes["c00"] == 41
