import hashlib
import heapq
import random
import re

import pytest

from quotaflow.llm import repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FIT = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """Cheapest edits by trying all of them in order of cost, then of the audit's letters."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, best = [(0, "", 0, "", ())], {}
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and FIT.fullmatch(roles):
            break
        # All that matters from here on is how the roles end.
        possible = FIT.fullmatch(roles + "ua") or FIT.fullmatch(roles + "a")
        if not possible or cost > best.setdefault((at, roles[-1:]), cost):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
            if faults[at] in ("", "truncated"):
                more = cost + 5 * (faults[at] == "truncated")
                heapq.heappush(heap, (more, audit + "K", at + 1, roles + (role[:1] or "-"), (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (more + 1, audit + "R", at + 1, roles + other[0], (*lines, f"{other}:{text}")))
    initials = "".join(role[:1] or "-" for role, _ in turns)
    illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(turns) - 1))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def some_turns(rng, length):
    """Made-up turns, mostly in order, with all kinds of faults."""
    start = rng.choice(["system", "user"])
    roles = [start] + ["user" if (start == "system") == (i % 2 == 0) else "assistant" for i in range(length)]
    return [(r if rng.random() < 0.8 else rng.choice(["user", "assistant", "system", "tool", ""]),
             rng.choice([f"Text {i}.", f"Text {i}!\n ", f"Text {i}.", f"Text {i}", "Again.", " \t", ""]))
            for i, r in enumerate(roles[:length])]


def check(spark, chats):
    rows = [(conv, turn, *t) for conv, turns in chats.items() for turn, t in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    found = repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()
    assert len(found) == len(chats)
    for row in found:
        assert row.gaps == 0 and tuple(row)[2:] == plain_repair(chats[row.conv_id]), chats[row.conv_id]


def test_matches_trying_all_edits(spark):
    rng = random.Random(8)
    check(spark, {conv: some_turns(rng, rng.randrange(9)) for conv in range(400)})


@pytest.mark.parametrize("chunk", [1, 2, 3, 7])
def test_chunks_do_not_change_the_repair(spark, monkeypatch, chunk):
    monkeypatch.setattr(repair, "CHUNK", chunk)
    rng = random.Random(chunk)
    check(spark, {conv: some_turns(rng, rng.randrange(20)) for conv in range(40)})


def test_gaps_and_odd_rows(spark):
    """Made-up turns without numbers, roles, texts or conversations."""
    rows = [(1, 2, "user", "Hi."), (1, 5, "assistant", "Yes."), (1, 5, "assistant", "Yes."),
            (2, None, None, None), (2, None, "user", "One."), (None, 1, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], f"{SCHEMA}, chunk int")
    found = {r.conv_id: r for r in repair.repair_report(turns, turns).collect()}
    assert set(found) == {1, 2}
    assert (found[1].gaps, found[1].duplicate, found[1].audit, found[1].cost) == (2, 1, "KKD", 2)
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].cost) == (0, 1, "DD", 4)
    assert repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0
