import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotaflow.llm import bitmix, likelihood
from quotaflow.llm.texts import read_documents


def plain_base(rows):
    """rows: (doc_id, text, held_out); gives {doc_id: (tokens, known, all training tokens, base)}."""
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, _ in rows}
    counts = Counter(w for i, _, held in rows if not held for w in tokens[i])
    total, below = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    return {i: (len(w), sum(counts[x] > 0 for x in w), total,
                sum(math.log10((counts[x] + 0.1) / below) for x in w)) for i, w in tokens.items()}


def test_documents_match_brute_force(spark, folders, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT", 500)  # so that both ways of adding up are used
    rows = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
            for r in read_documents(spark, folders["medium"]).collect()]
    want, got = plain_base(rows), likelihood.document_likelihoods(spark, folders["medium"]).collect()
    assert len(got) == len(rows)
    for r in got:
        n, known, total, base = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in got if r.held_out]
    # Better than a plain guess of eight bits a byte by far, on texts that it has not seen.
    sizes = {i: len(" ".join((t or "").split()).encode()) + 1 for i, t, _ in rows}
    assert sum(r.total_bits for r in held) / sum(sizes[r.doc_id] for r in held) < 3.5


def counted(texts, trained):
    """All different grams of both, how often ``trained`` holds each, and the same as shared contexts."""
    known = Counter(g for t in trained for g in bitmix.text_grams(t).tolist())
    grams = np.unique(np.concatenate([bitmix.text_grams(t) for t in [*texts, *trained]]))
    times = np.array([known[g] for g in grams.tolist()])
    return grams, times, (grams & bitmix.context_mask(bitmix.SHARED), times)


def fitted(grams, times, shared):
    return bitmix.fit(lambda weights: bitmix.find_misses(weights, grams, times, shared))


def plain_scores(texts, trained):
    """log10 probability of texts after ``trained``, bit by bit from contexts counted one by one."""
    def bits(text):
        data = b"\t" * 7 + b" ".join(text.lower().encode().split()) + b"\n"
        for i in range(7, len(data)):
            for bit in range(8):
                contexts = [(data[i - n:i], bit, data[i] >> (8 - bit)) for n in range(1, 6)]
                yield contexts, data[i] >> (7 - bit) & 1
    blend, followed = fitted(*counted([], [t.lower().encode().split() for t in trained])), Counter()
    for t in trained:
        followed.update((c, one) for contexts, one in bits(t) for c in contexts)

    def chance(contexts):
        counts = [(followed[c, 0], followed[c, 1]) for c in contexts]
        odds = np.array([[math.log((one + 0.4) / (zero + 0.4))] for zero, one in counts])
        return blend.chance(odds, np.array([min(int(math.log2(sum(counts[-1]) + 1)), 11)]))[0]
    return [sum(math.log10(chance(c) if one else 1 - chance(c)) for c, one in bits(t)) for t in texts]


def model_scores(spark, trained, asked):
    rows = [(k, t, False) for k, t in enumerate(trained)] + [(1000 + k, t, True) for k, t in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(4)
    return {r.doc_id: r.model for r in likelihood.score_documents(docs, F.col("held")).collect()}


def test_scores_match_a_plain_count_and_depend_on_word_order(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT_GRAMS", 40)  # so that both ways of adding up are used
    trained = ["the cat sat on the mat", "a dog sat on the cat", "On the mat a dog", "on the hill"] * 20 + ["once a hill"]
    asked = ["a dog sat on the mat", "mat the on sat dog a", "once on the hill"]
    got = model_scores(spark, trained, asked)
    assert [got[1000 + k] for k in range(3)] == pytest.approx(plain_scores(asked, trained), rel=1e-5)
    assert got[1000] > got[1001] + 2  # the same words, but nothing like them follows one another


def test_scores_do_not_depend_on_how_grams_are_dealt(spark, folders, monkeypatch):
    docs = read_documents(spark, folders["medium"]).select("text", F.lit(False).alias("held_out"))
    grams = likelihood.count_grams(docs.select(F.encode("text", "utf-8").alias("text"), "held_out")
                                   .where("text is not null")).localCheckpoint()
    found = []
    for block in (1 << 40, 5000):
        monkeypatch.setattr(likelihood, "BLOCK", block)
        found.append({r.gram: r.model for r in likelihood.score_grams(grams).collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-3)


def test_words_depend_on_more_than_the_word_before(spark):
    got = model_scores(spark, ["x a b", "y a c"] * 50, ["x a b", "x a c"])
    assert got[1000] > got[1001] + 0.5


def test_chances_of_the_next_code_add_up():
    pairs = np.random.default_rng(3).poisson(0.2, (64, 256))
    pairs[5, 7] = 1000
    grams = np.arange(pairs.size)  # 64 bytes before, each with every byte after it

    def chances(counts):
        shared = grams, counts
        return 10 ** bitmix.gram_log10(grams, counts, shared, fitted(grams, counts, shared)).reshape(pairs.shape)
    found = chances(pairs.ravel())
    assert found.sum(axis=1) == pytest.approx(np.ones(64))
    assert found[5, 7] > 10 * found[6, 7]
    assert chances(np.zeros(pairs.size, int)) == pytest.approx(np.full(pairs.shape, 1 / 256))


def test_spelling_chances_add_up():
    """The chances of all spellings that share a beginning stay below one."""
    tokens = [[b"alpha"], [b"alpine"], [b"beta"], []]
    asked = [[b"alp" + bytes([b])] for b in range(256) if b != 32] + [[b"alp"], [b"alpha"], [b"alphq"]]
    grams, times, shared = counted(asked, tokens)
    logs = bitmix.gram_log10(grams, times, shared, fitted(grams, times, shared))
    *closed, right, wrong = (logs[np.searchsorted(grams, bitmix.text_grams(t))].sum() for t in asked)
    assert np.isfinite(closed).all() and (10 ** np.array(closed)).sum() < 1
    assert right > wrong


def test_odd_rows(odd, no_rows):
    held_out = F.coalesce(F.col("doc_id") == 2, F.lit(False))
    got = likelihood.score_documents(odd, held_out).collect()
    assert sorted(r.n_tokens for r in got) == sorted(len((r.text or "").encode().split()) + 1 for r in odd.collect())
    assert all(r.model < 0 for r in got)
    assert likelihood.score_documents(no_rows, held_out).count() == 0
    assert likelihood.score_documents(odd, F.lit(True)).count() == odd.count()
