import hashlib
import os
import random

import pytest
import tiktoken

from quotaflow.llm.bpe import PATTERN, Coder, decode_column, document_tokens, merge, read_ranks, tokenize
from quotaflow.llm.texts import read_documents


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_match_the_library(ranks, reference):
    rng, coder = random.Random(3), Coder(ranks)
    signs = "aab e\n\t 's1!?é漢\U0001F600\x1c\x1d\x85​ \xa0᠎́²Ⅷ"
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(60)))
        assert coder.encode(text) == reference.encode_ordinary(text), repr(text)


def test_pieces_are_dropped_and_met_again(ranks, reference, monkeypatch):
    monkeypatch.setattr("quotaflow.llm.bpe.KEPT_PIECES", 3)
    coder = Coder(ranks)
    for text in ("qxa qxb qxc qxd", "qxa qxe qxf", "qxg qxh qxa qxb"):
        assert coder.encode(text) == reference.encode_ordinary(text)
        assert len(coder) <= 3


def test_long_pieces(ranks, reference):
    for text in ("x" * 30_000, "abcdefgh" * 3000, " " * 5000):
        assert merge(text.encode(), ranks) == reference.encode_ordinary(text)


def test_documents_round_trip(spark, folders, reference):
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, folders["small"]).collect()}
    for row in document_tokens(spark, folders["small"]).collect():
        text = texts[row.doc_id]
        ids = reference.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_stored_ids_decode(spark, ranks):
    texts = ["", "naïve  text\n", "漢字 and more"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = tokenize(docs, ranks).select("doc_id", decode_column(ranks, "ids").alias("back")).collect()
    assert {r.doc_id: bytes(r.back).decode() for r in rows} == dict(enumerate(texts))


def test_results_stay_with_their_rows(spark, ranks):
    docs = spark.range(0, 2300, 1, 1).selectExpr("id as doc_id", "concat('text ', id) as text")
    rows = tokenize(docs, ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: f"text {i}" for i in range(2300)}


def test_odd_rows(odd, no_rows, ranks):
    rows = tokenize(odd, ranks).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((r.text or "").encode() for r in odd.collect())
    assert tokenize(no_rows, ranks).count() == 0
