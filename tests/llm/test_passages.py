import hashlib
import random

from quotaflow.llm.passages import remove_shared_passages, unshared_texts
from quotaflow.llm.texts import read_documents


def plain_removal(rows, length=13):
    """rows: (doc_id, text); gives (doc_id, words, removed words, kept text)."""
    first = {}
    words = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in words:
        for k in range(len(w) - length + 1 if i is not None else 0):
            run = tuple(w[k:k + length])
            first[run] = min(first.get(run, i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - length + 1 if i is not None else 0):
            if first[tuple(w[k:k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=repr)


def test_documents_match_brute_force(spark, folders):
    rows = [(r.doc_id, r.text) for r in read_documents(spark, folders["medium"]).collect()]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in plain_removal(rows)]
    got = sorted(map(tuple, unshared_texts(spark, folders["medium"]).collect()), key=repr)
    assert got == sorted(want, key=repr) and any(r[2] for r in got)


def test_overlapping_and_repeated_passages(spark):
    rng = random.Random(9)
    parts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(5, 30))) for _ in range(12)]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(6)))) for i in range(150)]
    rows += [(200, "q " * 40), (201, "q " * 20), (7, "a repeated id")]
    df = spark.createDataFrame(rows, "doc_id int, text string").repartition(5)
    for length in (13, 3, 20):
        got = sorted(map(tuple, remove_shared_passages(df, length).collect()), key=repr)
        assert got == plain_removal(rows, length)


def test_odd_rows(odd, no_rows):
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    assert sorted(map(tuple, remove_shared_passages(odd).collect()), key=repr) == plain_removal(rows)
    assert remove_shared_passages(no_rows).count() == 0
