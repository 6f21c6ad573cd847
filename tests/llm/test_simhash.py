import numpy as np
import xxhash

from quotaflow.llm.components import connected_components
from quotaflow.llm.simhash import (drop_near_copies, fingerprint, near_copies, near_copy_groups,
                                   near_links)
from quotaflow.llm.texts import read_documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=3):
    """Smallest id reachable over links between all pairs; prints: list of (id, fingerprint)."""
    values = np.array([p for _, p in prints], dtype=np.uint64)
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ v) <= max_bits):
            root[find(int(j))] = find(i)
    low = {}
    for i, (doc_id, _) in enumerate(prints):
        if doc_id is not None:
            low[find(i)] = min(low.get(find(i), doc_id), doc_id)
    return [low.get(find(i)) for i in range(len(prints))]


def check(docs, result):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    want = [(d, f"{p:016x}", g) for (d, p), g in zip(rows, plain_groups(rows))]
    assert sorted(map(tuple, result), key=repr) == sorted(want, key=repr)


def test_documents_match_brute_force(spark, folders):
    check(read_documents(spark, folders["medium"]), near_copy_groups(spark, folders["medium"]).collect())


def test_odd_rows(odd, no_rows):
    got = [(r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id) for r in near_copies(odd).collect()]
    check(odd, got)
    assert near_copies(no_rows).count() == 0 and drop_near_copies(no_rows).count() == 0
    kept = drop_near_copies(odd)
    groups = plain_groups([(i, int(p, 16)) for i, (_, p, _) in enumerate(got)])
    assert kept.columns == odd.columns and kept.count() == len(set(groups))


def test_unlike_texts_stay_whatever_their_ids(spark):
    texts = ["one two three four", "red green blue yellow", "north east south west"]
    rows = [(None, t) for t in texts * 2] + [(7, "iron copper silver gold"), (7, "oak ash elm birch"), (8, texts[0])]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(
        [(8, texts[0]), (None, texts[1]), (None, texts[2]), *rows[6:8]], key=repr)


def test_long_text_blocks():
    assert fingerprint(b"a b " * 40_000) == plain_fingerprint("a b " * 40_000) - 2**64 * (
        plain_fingerprint("a b " * 40_000) >> 63)


def test_links_join_dense_groups(spark):
    rng = np.random.default_rng(5)
    prints = []
    for centre in rng.integers(0, 2**63, 6, dtype=np.uint64):
        for _ in range(300):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            prints.append(int(centre) ^ sum(1 << int(b) for b in flips))
    prints = sorted(set(prints))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_groups(list(zip(signed, prints)))
    assert [roots.get(p, p) for p in signed] == want


def test_components_of_paths_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100), (5, 5), (7, 3)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {i: 1 for i in range(2, 61)} | {100: 90}
