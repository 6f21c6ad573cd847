import pytest

from quotaflow.llm.mixing import mix_sources, plan_mix, source_mix, water_fill
from quotaflow.llm.texts import read_documents


def filled_by_rounds(sizes, weights, share, epochs):
    """Clamps and shares out anew until no source is above its cap."""
    left, targets = share * sum(sizes.values()), {}
    free = dict(weights)
    while free:
        level = left / sum(free.values())
        over = [s for s in free if level * free[s] >= epochs * sizes[s]]
        if not over:
            return targets | {s: level * w for s, w in free.items()}
        for s in over:
            targets[s] = epochs * sizes[s]
            left -= targets[s]
            del free[s]
    return targets


@pytest.mark.parametrize("share", [0.1, 1.0, 1.5, 1.9, 2.0, 5.0])
def test_water_fill_matches_rounds(spark, share):
    sizes = {"a": 1000, "b": 10, "c": 300, "d": 0, "e": 300, None: 77}
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, "d": 3.0, "e": 1.0, None: 2.0}
    df = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes],
                               "source string, source_size bigint, weight double")
    got = {r.source: r.target for r in water_fill(df, share, 2.0).collect()}
    assert got == pytest.approx(filled_by_rounds(sizes, weights, share, 2.0))


def test_documents_meet_their_targets(spark, folders):
    rows = source_mix(spark, folders["medium"]).collect()
    sizes = {r.doc_id: len((r.text or "").encode().split())
             for r in read_documents(spark, folders["medium"]).collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = {s: [r for r in rows if r.source == s] for s in {r.source for r in rows}}
    order = sorted(by_source, key=lambda s: (s is None, s))
    source_sizes = {s: sum(r["size"] for r in by_source[s]) for s in order}
    want = filled_by_rounds(source_sizes, {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for s in order:
        assert by_source[s][0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in by_source[s]) - want[s]) <= 1
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(source_mix(spark, folders["medium"]).collect())


def test_mixed_rows_are_whole_and_near_the_plan(odd, no_rows):
    docs = odd.where("doc_id is distinct from 10")
    planned, mixed = plan_mix(docs, [3, 1, 2]).collect(), mix_sources(docs, [3, 1, 2])
    assert mixed.columns == odd.columns
    rows = mixed.collect()
    assert {r.text for r in rows} <= {r.text for r in docs.collect()}
    for source in {r.source for r in planned}:
        plan = [r for r in planned if r.source == source]
        cut = {r.doc_id for r in plan if 0 < r.extra < r["size"]}
        words = sum(len(r.text.encode().split()) for r in rows if r.source == source)
        assert 2 * abs(words - sum(r.taken for r in plan)) <= sum(r["size"] for r in plan if r.doc_id in cut)
    assert mix_sources(odd, [1]).count() > 0
    assert mix_sources(no_rows, [1]).count() == 0 and plan_mix(no_rows, [1]).count() == 0
