import hashlib
import os
import random

import pytest
import sentencepiece

from quotaflow.llm.sentencepieces import PieceCoder, document_pieces, encode_pieces, read_pieces
from quotaflow.llm.texts import read_documents

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def same_as_library(coder, library, texts):
    ids, ends = coder.encode(texts)
    back = coder.decode(ids, ends).to_pylist()
    for i, text in enumerate(texts):
        expected = library.encode(text)
        assert ids[ends[i]:ends[i + 1]].tolist() == expected, repr(text[:80])
        assert back[i] == library.decode(expected), repr(text[:80])


@pytest.mark.parametrize("signs", ["ab", "an", "the r", " ", "  a", "xo", "=-", "0 1.", "在的 一",
                                   "ab\n\t 's1!é漢\U0001F600\x1c\x1d\x85​\xa0᠎́▁ "])
def test_random_texts_match_the_library(pieces, library, signs):
    rng = random.Random(5)
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(1500)]
    same_as_library(PieceCoder(pieces), library, texts)


def test_long_words_and_runs_of_blanks(pieces, library):
    rng = random.Random(6)
    texts = ["x" * 30_000, "the" * 5000, "".join(rng.choice("etaoin") for _ in range(9000))]
    texts += [f"b{' ' * n}{end}" for n in (14, 15, 16, 17, 18, 33, 4000) for end in ("a", "", "漢", "\n")]
    same_as_library(PieceCoder(pieces), library, texts)


def test_words_are_forgotten_and_met_again(pieces, library, monkeypatch):
    monkeypatch.setattr("quotaflow.llm.sentencepieces.KEPT_SYMBOLS", 5)
    coder = PieceCoder(pieces)
    for texts in (["one two three", "two"], ["three four"], ["one four five"]):
        same_as_library(coder, library, texts)


def test_bytes_that_are_no_text(pieces):
    import numpy as np
    coder = PieceCoder(pieces)
    ids, ends = coder.encode(["漢"])
    assert coder.decode(ids[:-1], np.array([0, len(ids) - 1])).to_pylist() == ["�"]


def test_documents_match_the_library(spark, folders, library):
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, folders["small"]).collect()}
    for row in document_pieces(spark, folders["small"]).collect():
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_results_stay_with_their_rows(spark, pieces):
    rows = spark.range(0, 2300, 1, 1).selectExpr("id as doc_id", "concat('text ', id) as text")
    assert {r.doc_id: r.decoded for r in encode_pieces(rows, pieces).collect()} == {
        i: f"text {i}" for i in range(2300)}


def test_odd_rows(odd, no_rows, pieces):
    rows = encode_pieces(odd, pieces).collect()
    assert sorted(r.decoded for r in rows) == sorted(r.text or "" for r in odd.collect())
    assert {len(r.ids) for r in rows if not r.decoded} == {0}
    assert encode_pieces(no_rows, pieces).count() == 0


def test_other_models_are_refused(tmp_path):
    other = tmp_path / "unigram.model"
    other.write_bytes(b"\x12\x02\x18\x01\x1a\x00")   # a trainer of another kind, no normaliser settings
    with pytest.raises(ValueError):
        read_pieces(str(other))
