import hashlib

from quotaflow.llm.exact import CHUNK, chunks, drop_exact_copies, exact_copies, mark_exact_copies
from quotaflow.llm.texts import read_documents
from tests.llm.conftest import LONG


def lowered(text):
    return (text or "").encode().lower()


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[lowered(text)]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(lowered(text)).hexdigest()))
    return sorted(out, key=repr)


def test_documents_match_brute_force(spark, folders):
    rows = [(r.doc_id, r.text) for r in read_documents(spark, folders["medium"]).collect()]
    got = sorted(map(tuple, exact_copies(spark, folders["medium"]).collect()), key=repr)
    assert got == brute_force(rows)


def test_odd_rows(odd):
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    assert sorted(map(tuple, mark_exact_copies(odd).collect()), key=repr) == brute_force(rows)


def test_chunks_give_the_text_back(spark):
    texts = [LONG, "x" * 9000, "a\nb", "é. " * 4000, ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in df.select("text", chunks(df.text).alias("c")).collect():
        assert "".join(row.c) == row.text
        assert all(len(c) <= 4098 for c in row.c), CHUNK


def test_one_row_stays_for_each_text(odd, no_rows):
    kept = drop_exact_copies(odd)
    assert kept.columns == odd.columns
    texts = [lowered(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({lowered(r.text) for r in odd.collect()})
    assert drop_exact_copies(no_rows).count() == 0 and mark_exact_copies(no_rows).count() == 0
