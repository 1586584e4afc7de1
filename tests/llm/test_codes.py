"""Sign codes of vectors of several lengths, and the stored embeddings' nearest codes by brute force."""

from __future__ import annotations

import random

from orderlake.llm.hamming import sign_code
from orderlake.llm.queries import nearest_embeddings


def by_hand(vector) -> int:
    sums = [sum(vector[i::64]) for i in range(min(64, len(vector)))]
    return sum(1 << i for i, x in enumerate(sums) if x > 0)


def test_every_value_of_a_vector_counts(spark):
    rng = random.Random(2)
    vectors = [[float(rng.randint(-9, 9)) for _ in range(n)] for n in (0, 3, 64, 64, 65, 128, 200)]
    rows = spark.createDataFrame(list(enumerate([*vectors, None])), "i int, v array<float>").select("i", sign_code("v").alias("code")).collect()
    got = {r.i: r.code if r.code is None else r.code & (1 << 64) - 1 for r in rows}
    assert got == {i: by_hand(v) for i, v in enumerate(vectors)} | {len(vectors): None}


def test_stored_embeddings_find_their_nearest_codes(spark, tiny_tables):
    rows = spark.read.parquet(f"{tiny_tables}/embeddings.parquet").collect()
    codes = {r.vec_id: by_hand(r.embedding) for r in rows if r.embedding is not None}
    found: dict[int, list] = {}
    for r in nearest_embeddings(spark, tiny_tables, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.neighbor_id))
    want = {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items())[:5] for q in codes if q % 50 == 0}
    assert found == want
