import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotaflow.llm import trie
from quotaflow.llm.turns import numbered

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(rows, ids):
    """Every node by comparing whole sequences of turns."""
    paths = {c: [] for c in ids}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parts = [below(child) for child in children[node]]
        return (sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts))

    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                   len(children[node]), *below(node),
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
                                  .encode()).hexdigest())
                  for node, convs in list(members.items()))


def test_matches_comparison_of_whole_sequences(spark, monkeypatch):
    """Made-up chats from few sentences, some long, some equal, some without turns."""
    monkeypatch.setattr(trie, "PIECE", 4)
    rng = random.Random(4)
    rows, ids = [], list(range(-3, 90))
    for conv in ids:
        for turn in range(rng.choice([0, 1, 2, 3, 3, 5, 17])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "a b  c", None])))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    convs = spark.createDataFrame([(c,) for c in ids], "conv_id bigint")
    found = trie.prefix_trie(turns, convs).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_trie(rows, ids), key=repr)


def test_slots_are_dense_and_compare_whole_digests():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 40, 3000), rng.integers(0, 40, 3000)
    slot, size = trie.assign_slots(a, b)
    assert size == len(set(zip(a, b))) == len(set(slot)) == slot.max() + 1
    assert len(set(zip(a, b, slot))) == size


def test_positions_count_across_tasks(spark):
    rows = spark.range(0, 4000, 1, 7).select(
        F.expr("if(id % 10 < 8, 5, id % 100)").alias("conv_id"), F.expr("id div 3").alias("turn"))
    for row in (numbered(rows, "conv_id", ["turn"]).groupBy("conv_id")
                .agg(F.sort_array(F.collect_list(F.struct("position", "turn"))).alias("t")).collect()):
        assert [t.position for t in row.t] == list(range(1, len(row.t) + 1))
        assert [t.turn for t in row.t] == sorted(t.turn for t in row.t)


def test_odd_rows(spark):
    rows = [(1, 1, "user", "hi"), (1, 1, "user", "hi"), (None, 1, "user", "lost"), (2, None, None, None)]
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], f"{SCHEMA}, _part int, a int")
    found = {(r.conv_id, r.depth): r for r in trie.prefix_trie(turns).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (2, 1)} and found[1, 0].n_convs == 2
    assert trie.prefix_trie(turns.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["odd", "small"])
def test_given_conversations(spark, folders, which):
    turns = spark.read.parquet(f"{folders[which]}/conversations.parquet")
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").distinct().collect()]
    keys = [r[:2] for r in rows]
    rows = [r for r in rows if keys.count(r[:2]) == 1]
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_trie(rows, {r[0] for r in rows}), key=repr)
