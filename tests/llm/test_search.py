import math
import re
from collections import Counter

import numpy as np
import pytest

from quotaflow.llm import search as S
from quotaflow.llm.texts import read_documents


def plain_search(docs, queries, k=10):
    terms = [(i, Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower())))
             for i, t in docs if i is not None]
    frequency = Counter(w for _, t in terms for w in t)
    mean = sum(t.total() for _, t in terms) / len(terms)
    out = {}
    for q, text in queries:
        scored = []
        for i, t in terms:
            norm = S.K1 * (1 - S.B + S.B * t.total() / mean)
            score = sum(n * math.log(1 + (len(terms) - frequency[w] + 0.5) / (frequency[w] + 0.5))
                        * t[w] * (S.K1 + 1) / (t[w] + norm)
                        for w, n in Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())).items()
                        if t[w])
            if score > 0:
                scored.append((-round(score, 7), i))
        out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def compare(got, want):
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.doc_id, r.score))
    assert found.keys() == {q for q, rows in want.items() if rows}
    for q, rows in found.items():
        assert [s for _, s in rows] == pytest.approx([s for _, s in want[q]], rel=1e-6)
        last = rows[-1][1] * (1 + 1e-6)  # scores that differ by rounding alone may swap places
        assert {i for i, s in rows if s > last} == {i for i, s in want[q] if s > last}


def test_documents_match_brute_force(spark, folders, monkeypatch):
    monkeypatch.setattr(S, "QUERY_TERMS", 1500)  # several query blocks
    docs = [(r.doc_id, r.text) for r in read_documents(spark, folders["medium"]).collect()]
    compare(S.similar_documents(spark, folders["medium"]).collect(),
            plain_search(docs, [d for d in docs if d[0] % 100 == 0]))


def test_short_queries_and_many_blocks(spark):
    docs = [(i, " ".join(f"w{i * p % 97}" for p in range(1, 3 + i % 40))) for i in range(5000)]
    queries = [(1, "w5 w7 w5"), (2, "W96"), (3, "nothing here"), (4, None), (5, "w1 w2 w3 w4 w6 w8")]
    df = spark.createDataFrame(docs, "doc_id int, text string").coalesce(1)
    compare(S.search(df, spark.createDataFrame(queries, "query_id int, text string")).collect(),
            plain_search(docs, queries))


def test_a_shard_is_searched_by_many_queries_at_once(spark, monkeypatch):
    monkeypatch.setattr(S, "COMMON", 3)  # so that both ways of adding up are used
    docs = [(i, " ".join(f"w{i % 50 * p % 97}" for p in range(1, 4 + i % 25))) for i in range(400)]  # eight copies each
    row = S.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
                        .selectExpr("doc_id", "cast(text as binary) text")).first().asDict()
    found = [S.text_terms(t.encode()) for _, t in docs]
    block = S.QueryBlock([i for i, _ in docs[:60]], [t for t, *_ in found[:60]], [c for _, c, _ in found[:60]])
    frequency = np.array([sum(term in t for t, *_ in found) for term in block.distinct()])
    shard_queries = S.Weights.of(block, frequency, len(docs))
    shard = S.Shard(row, np.mean([n for *_, n in found]), shard_queries)
    query, ids, scores = shard.search(shard_queries, 0, 60, 10, np.zeros(60))
    want = plain_search(docs, docs[:60])
    for q in range(60):
        best = S.best_of(ids[query == q], scores[query == q], 10)
        assert best[0].tolist() == [i for i, _ in want[q]]  # copies tie exactly: the smaller ids stay
        assert best[1] == pytest.approx([s for _, s in want[q]])
    assert len(shard.search(shard_queries, 0, 60, 10, np.full(60, 1e6))[0]) == 0


def test_odd_rows(spark, odd, no_rows):
    queries = spark.createDataFrame([(1, "plain text about"), (2, "row"), (None, "row")], "query_id int, text string")
    docs = [(r.doc_id, r.text) for r in odd.collect()]
    compare(S.search(odd, queries).collect(), plain_search(docs, [(1, "plain text about"), (2, "row")]))
    assert S.search(no_rows, queries).count() == 0 and S.search(odd, queries.limit(0)).count() == 0
