"""BPE coding and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.bpe import WordBPE, bpe_decode, bpe_encode
from orderlake.llm.packing import pack_sequences
from orderlake.llm.queries import encoded_documents, packed_documents

# Made-up texts with odd characters, special tokens, long words and blanks.
TEXTS = [
    None,
    "",
    " ",
    "Hello WORLD's 123 <|endoftext|> x<|startoftext|>y",
    "ΑΣ ΟΔΟΣ İstanbul \x1c a\x85b  c\n\n d e",
    "a" * 2000 + " " + "ab" * 700,
    "日本語テキスト" * 50,
    "don't we'll  \n\t it's\n fine. ",
    "the same text again",
    "the same text again",
    "word " * 3000,
]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("clash"))


def test_bpe_equals_the_library_both_ways(spark, texts):
    path = _file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    coded = texts.select("doc_id", bpe_encode(spark, "text", path).alias("ids"))
    for row in coded.select("doc_id", "ids", bpe_decode(spark, "ids", path).alias("text")).collect():
        want = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.text == library.decode(want, skip_special_tokens=False)


def test_packing_places_every_id_once_and_leaves_no_gap(texts):
    path = _file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = pack_sequences(texts, path, window=64, open_windows=2).collect()
    wanted = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(TEXTS)}
    seen, places = defaultdict(int), defaultdict(list)
    for r in rows:
        own = wanted[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(r.ids) == zlib.crc32(own.tobytes()) and r.doc_tokens == len(wanted[r.doc_id])
        seen[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert seen == {i: len(ids) for i, ids in wanted.items()}
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) <= 64


def test_packing_an_empty_table(texts):
    assert pack_sequences(texts.limit(0), _file("byte_bpe_50k.json")).count() == 0


def test_a_word_of_a_megabyte_is_coded_in_seconds():
    word = "".join(np.random.default_rng(0).choice(list("etaoinshr"), 1 << 20))
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as f:
        coder = WordBPE(f.read())
    begin = time.process_time()
    _, ids = coder.encode_words([word.encode()])
    assert time.process_time() - begin < 10
    assert ids.tolist() == Tokenizer.from_file(_file("word_bpe_49k.json")).encode(word, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def stored_texts(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("texts"))
    texts.drop("ids").withColumn("n_tokens", F.lit("clash")).write.parquet(f"{root}/documents.parquet")
    texts.drop("ids").limit(0).write.parquet(f"{root}/none/documents.parquet")
    return root


def test_stored_documents_get_the_digests_of_the_library(spark, stored_texts):
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    want = {}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[i] = (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r)[1:] for r in encoded_documents(spark, stored_texts).collect()} == want
    assert encoded_documents(spark, f"{stored_texts}/none").collect() == []


def test_stored_documents_are_packed_with_checksums(spark, stored_texts):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(TEXTS)}
    rows = packed_documents(spark, stored_texts).collect()
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) for r in rows)
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
