"""Cheapest repair of conversations whose turns are missing, repeated, empty or out of order.

A conversation should have at most one system turn, then user and assistant in turns, the
assistant last.  Keeping a turn is free, giving it another role costs 1, deleting it 2, adding
an empty turn 5, and keeping a turn that breaks off 5 more; blank and repeated turns have to go.
The cheapest edits are a shortest path through four states: nothing yet, and after a system,
user or assistant turn.

Long conversations are cut into chunks that are solved side by side.  Costs run backwards, each
chunk from a guess of what follows it.  Then chunks are solved again from what their neighbour
found, until the costs that they are given differ from those they used only by a constant, which
does not change the edits.  That takes few passes, because after a few turns the best edits hardly
depend on what lies far behind.  The edits are read off forwards in the same way, from guessed
states.  Only chunks' borders travel between tasks, never a whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.llm.texts import whole_text
from quotaflow.llm.trie import EMPTY_SHA256
from quotaflow.llm.turns import joined_sha256, numbered
from quotaflow.session import stored

CHUNK = 256
BLANKS = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}   # by a user or assistant turn
AT_END = (0, 2 * INSERT, INSERT, 0)   # costs of completing a conversation, by state
# A turn is one letter: four for each role (system, user, assistant, other), in the order fine,
# blank, repeated, broken off.
ROLES, FAULTS = "suax", ("fine", "blank", "duplicate", "truncated")
CODES = "ABCDEFGHIJKLMNOP"
# Edits in a trace: D and K delete and keep a turn, u and a give it the role user or assistant,
# U and A add such a turn before it.
ADDED, RETYPED = {USER: "U", ASSISTANT: "A"}, {USER: "u", ASSISTANT: "a"}


@lru_cache(100_000)
def _edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: edit, cost and next state, in the order of the audit's letters."""
    role, fault = divmod(CODES.index(code), 4)
    found = [("D", DELETE, state)]
    if FAULTS[fault] in ("fine", "truncated"):
        extra = BROKEN_OFF if FAULTS[fault] == "truncated" else 0
        after = {0: SYSTEM if state == START else None, 1: USER, 2: ASSISTANT}.get(role)
        if after == SYSTEM or after == FOLLOWS[state]:
            found.append(("K", extra, after))
        found.append((RETYPED[FOLLOWS[state]], RETYPE + extra, FOLLOWS[state]))
    return found


@lru_cache(100_000)
def _before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest costs from each state before a turn, given those after it."""
    edit = [min(cost + after[to] for _, cost, to in _edits(code, state)) for state in range(4)]
    return tuple(min(edit[s], INSERT + edit[FOLLOWS[s]], 2 * INSERT + edit[FOLLOWS[FOLLOWS[s]]])
                 for s in range(4))


@lru_cache(100_000)
def _without_constant(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(100_000)
def _first_best(code: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """Edits up to and with this turn, least letters first among the cheapest, and the next state."""
    costs, trace = _before(code, after), ""
    while True:
        edits = _edits(code, state)
        best = [(e, to) for e, cost, to in edits if cost + after[to] == costs[state]]
        adds = INSERT + costs[FOLLOWS[state]] == costs[state]
        if best and (best[0][0] == "D" or not adds):
            return trace + best[0][0], best[0][1]
        state = FOLLOWS[state]
        trace += ADDED[state]


def solve_backwards(codes: str, after: tuple[int, ...]) -> tuple[list[tuple[int, ...]], int]:
    """Costs before each turn and after the last, each less a constant, and the constants' sum."""
    costs, total = [after], 0
    for code in reversed(codes):
        after, least = _without_constant(_before(code, after))
        costs.append(after)
        total += least
    return costs[::-1], total


def trace_edits(codes: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """Trace of the edits from ``state``, and the state they lead to."""
    trace = []
    for code, costs in zip(codes, solve_backwards(codes, after)[0][1:]):
        edits, state = _first_best(code, costs, state)
        trace.append(edits)
    return "".join(trace), state


def _costs(codes: pd.Series, after: pd.Series) -> pd.DataFrame:
    found = [solve_backwards(c, tuple(map(int, a))) for c, a in zip(codes, after)]
    return pd.DataFrame({"given": [list(costs[0]) for costs, _ in found], "cost": [t for _, t in found]})


def _traces(codes: pd.Series, after: pd.Series, state: pd.Series) -> pd.DataFrame:
    found = [trace_edits(c, tuple(map(int, a)), int(s)) for c, a, s in zip(codes, after, state)]
    return pd.DataFrame({"given": [s for _, s in found], "trace": [t for t, _ in found]})


def _settle(chunks: DataFrame, taken: str, solve: Column, edge: Column, guess: Column,
            neighbour: Callable) -> DataFrame:
    """``chunks`` with ``taken``, what each takes over from its neighbour, and the struct ``solved``.

    ``solve`` computes from ``taken`` what the next chunk is given.  Chunks without a neighbour
    take ``edge``; others start from ``guess``.
    """
    order = Window.partitionBy("conv_id").orderBy("chunk")
    current = chunks.withColumn(taken, F.when(neighbour("chunk").over(order).isNull(), edge).otherwise(guess))
    while True:
        current = stored(current.withColumn("solved", solve), "repair-chunks")
        right = F.coalesce(neighbour("solved.given").over(order), edge)
        checked = current.withColumn("_right", right)
        if checked.where(F.col("_right") != F.col(taken)).isEmpty():
            return current
        current = checked.withColumn(taken, F.col("_right")).drop("_right", "solved")


def _with_codes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered turns, once with their texts and once with their codes."""
    role, text = whole_text("role"), whole_text("text")
    end = F.rtrim(text, F.lit(BLANKS))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), text, role).alias("y"),
        F.position(F.substring(role, 1, 1), F.lit(ROLES[:3])).alias("kind"),
        F.when(end == "", 1).when(~F.substring(end, -1, 1).isin(".", "!", "?"), 3).otherwise(0).alias("fault"))
    rows = numbered(rows, "conv_id", ["turn", "role", "x"])
    # A turn is a repeat unless it is the first of its kind in the conversation.
    first = (rows.groupBy("conv_id", "x", "y").agg(F.min("position").alias("position"))
             .select("conv_id", "position", F.lit(True).alias("first")))
    kind = F.when((F.col("kind") == 0) | (role == ""), 4).otherwise(F.col("kind")) - 1
    fault = F.when(F.col("fault") == 1, 1).when(F.col("first").isNull(), 2).otherwise(F.col("fault"))
    short = rows.select("conv_id", "position", "turn", "kind", "fault", "role")
    codes = (short.join(first, ["conv_id", "position"], "left")
             .select("conv_id", "position", "turn", F.substring(F.lit(CODES), kind * 4 + fault + 1, 1).alias("code")))
    chunk = F.expr(f"(position - 1) div {CHUNK}").alias("chunk")
    return rows.select("conv_id", "position", chunk, "role", "text"), codes.select("*", chunk)


def _solved_chunks(codes: DataFrame) -> DataFrame:
    chunks = codes.groupBy("conv_id", "chunk").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("position", "code"))), lambda t: t.code), "").alias("codes"))
    end = F.array(*map(F.lit, AT_END))
    solve = F.pandas_udf(_costs, "given array<int>, cost bigint")
    costs = _settle(chunks, "after", solve("codes", "after"), end, end, F.lead)
    costs = costs.select("conv_id", "chunk", "codes", "after", F.col("solved.cost").alias("cost"),
                         F.col("solved.given").alias("costs"))
    solve = F.pandas_udf(_traces, "given int, trace string")
    return _settle(costs, "state", solve("codes", "after", "state"), F.lit(START), F.lit(ASSISTANT), F.lag)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and a report with one row per conversation.

    ``turns`` has conv_id, turn, role and text, taken in ascending order of turn, nulls first.  A
    role counts by its first letter: s, u or a.

    The repaired turns are conv_id, position (of the given turn, from 1), and lines: the texts
    ``role:text`` that stand in its place, joined by line feeds; a deleted turn has no row.

    The report has gaps (turn numbers missing between the first and the last), the turns that are
    blank, else duplicate (role and text seen before), else truncated (without . ! or ? at the
    end), illegal (neighbours whose roles do not follow each other), cost, and audit, the edits in
    order: Keep, Rerole, Delete, Insert.  Of equally cheap audits it is the first by its letters.

    Rows without a conv_id are left out, null roles and texts count as empty, an empty role as
    none of the three, texts count whole however long they are, other columns are ignored, and an
    empty table gives no rows.
    """
    rows, codes = _with_codes(turns)
    codes = stored(codes, "turn-codes")
    solved = _solved_chunks(codes)
    last = F.lead("chunk").over(Window.partitionBy("conv_id").orderBy("chunk")).isNull()
    tail = F.when(last & (F.col("solved.given") == SYSTEM), "UA").when(
        last & (F.col("solved.given") == USER), "A").otherwise("")
    solved = stored(solved.select("*", F.col("solved.trace").alias("trace"), tail.alias("tail")), "repair-chunks")
    return _repaired_turns(rows, solved), _report(codes, solved)


def _repaired_turns(rows: DataFrame, solved: DataFrame) -> DataFrame:
    """Turns with their edits: every edit of a trace ends with the letter of a given turn."""
    edits = solved.select("conv_id", "chunk", "tail", F.length("codes").alias("size"),
                          F.regexp_extract_all("trace", F.lit("[UA]*[DKua]"), F.lit(0)).alias("edits"))
    place = (F.expr(f"(position - 1) % {CHUNK}") + 1).cast("int")

    def added(letters: Column) -> Column:
        return F.transform(F.filter(F.split(letters, ""), lambda e: e.isin("U", "A")),
                           lambda e: F.when(e == "U", "user:").otherwise("assistant:"))

    edit = F.element_at("edits", place)
    own = F.right(edit, F.lit(1))
    role = F.when(own == "u", "user").when(own == "a", "assistant").otherwise(F.col("role"))
    kept = F.when(own == "D", F.array().cast("array<string>")).otherwise(
        F.array(F.concat(role, F.lit(":"), F.col("text"))))
    tail = F.when(place == F.col("size"), F.col("tail")).otherwise("")
    lines = F.concat(added(edit), kept, added(tail))
    return (rows.join(edits, ["conv_id", "chunk"]).where(F.size(lines) > 0)
            .select("conv_id", "position", F.array_join(lines, "\n").alias("lines")))


def _report(codes: DataFrame, solved: DataFrame) -> DataFrame:
    order = Window.partitionBy("conv_id").orderBy("chunk")
    roles = F.translate("codes", CODES, "".join(r * 4 for r in ROLES))
    joined = F.concat(F.coalesce(F.right(F.lag(roles).over(order), F.lit(1)), F.lit("")), roles)
    illegal = F.length(joined) - 1 - F.regexp_count(joined, F.lit("(?=su|ua|au)"))
    faults = [F.regexp_count("codes", F.lit(f"[{CODES[k::4]}]")).alias(FAULTS[k]) for k in (1, 2, 3)]
    audit = F.translate(F.concat("trace", "tail"), "uaUA", "RRII")
    first = F.when(F.col("chunk") == 0, F.get("costs", F.lit(START))).otherwise(0)
    report = (solved.select("conv_id", "chunk", *faults, illegal.alias("illegal"),
                            (F.col("cost") + first).alias("cost"), audit.alias("audit"))
              .groupBy("conv_id").agg(
                  *(F.sum(c).alias(c) for c in [*FAULTS[1:], "illegal", "cost"]),
                  F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "audit"))),
                                           lambda a: a.audit), "").alias("audit")))
    gaps = codes.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    return gaps.join(report, "conv_id")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report for every conv_id in ``conversations``, with the digest of the repaired turns.

    Conversations without turns have counts of 0, an empty audit and the digest of nothing.
    """
    lines, report = repair_conversations(turns)
    digests = joined_sha256(lines, ["conv_id"], "position", "lines", "\n")
    counts = ["gaps", *FAULTS[1:], "illegal", "cost"]
    return (conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
            .join(report, "conv_id", "left").join(digests, "conv_id", "left")
            .fillna(0, counts).fillna({"audit": "", "sha256": EMPTY_SHA256})
            .select("conv_id", *counts, "audit", F.col("sha256").alias("repaired_sha256")))
