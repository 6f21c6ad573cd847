"""The tree of conversation beginnings: what many conversations share, and what sharing saves.

Every sequence of first turns that some conversation starts with is a node.  A node's name is
a 128-bit digest of its turns, the XOR of one digest for each turn and its position, so the
names of a whole path are one running XOR.  Conversations are cut into pieces of limited length
and gathered into shards.  A shard gives each distinct digest a slot of flat numpy arrays, by a
minimal perfect hash that compares whole digests, adds counts up by slot and passes totals on to
parent slots from the deepest nodes up.  Sums of the shards are then added per node, so a
beginning that very many conversations share is one row a shard and never one big group.

The smallest conversation of a node is its owner.  A conversation owns the end of its path, and
saves the words of all turns before that, which somebody else owns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.llm.texts import whole_text, word_count
from quotaflow.llm.turns import joined_sha256, numbered
from quotaflow.session import stored

PIECE = 256             # turns of a conversation handled together
SHARD_TURNS = 500_000   # turns in a shard
NODE = ["a", "b"]       # both halves of a node's digest
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def assign_slots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for every digest, equal ones sharing theirs, and the number of slots, all in use."""
    slot, used, factor = np.empty(len(a), np.int64), 0, 0x1E3779B97F4A7C15
    waiting = np.arange(len(a))
    while len(waiting):
        bits = max(1, int(len(waiting) * 2 - 1).bit_length())
        mixed = (a[waiting] ^ b[waiting] >> 1) * np.int64(factor)
        at = (mixed.view(np.uint64) >> np.uint64(64 - bits)).view(np.int64)
        holder = np.full(1 << bits, -1)
        holder[at] = waiting
        mine = (a[holder[at]] == a[waiting]) & (b[holder[at]] == b[waiting])
        rank = np.cumsum(holder >= 0) - 1
        slot[waiting[mine]] = used + rank[at[mine]]
        used += int(rank[-1]) + 1
        waiting, factor = waiting[~mine], factor * 5 + 2 & (1 << 62) - 1 | 1
    return slot, used


class Shard:
    """The turns of many pieces in flat arrays, with the slot of each turn's node."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        pieces = pa.Table.from_batches(batches).combine_chunks()
        self.column = lambda name: pieces.column(name).to_numpy()
        turns = pieces.column("turns").combine_chunks()
        turns = turns.chunk(0) if isinstance(turns, pa.ChunkedArray) else turns
        lengths = turns.value_lengths().to_numpy()
        fields = turns.flatten()
        self.position, a, b, self.words = (
            fields.field(k).to_numpy() for k in ("position", "a", "b", "words"))
        self.last = np.cumsum(lengths) - 1
        self.first = self.last - lengths + 1
        self.of_turn = lambda values: np.repeat(values, lengths)
        self.a, self.parent_a = self._paths(a, self.column("before_a"))
        self.b, self.parent_b = self._paths(b, self.column("before_b"))
        self.slot, self.size = assign_slots(self.a, self.b)
        self.sample = np.empty(self.size, np.int64)   # one turn for each slot
        self.sample[self.slot] = np.arange(len(a))

    def _paths(self, digest: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Digests of the nodes on each piece's path, and of their parents."""
        running = np.bitwise_xor.accumulate(digest)
        outside = running[self.first] ^ digest[self.first] ^ before
        node = running ^ self.of_turn(outside)
        return node, node ^ digest

    def sums(self, values: np.ndarray, slots: np.ndarray) -> np.ndarray:
        total = np.zeros(self.size, np.int64)
        np.add.at(total, slots, values)
        return total


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    held, turns = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch.column("turns").flatten())
        if turns > SHARD_TURNS:
            yield Shard(held)
            held, turns = [], 0
    if held:
        yield Shard(held)


def _count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of each shard, its number of conversations and the smallest of them."""
    for shard in _shards(batches):
        smallest = np.full(shard.size, np.iinfo(np.int64).max)
        np.minimum.at(smallest, shard.slot, shard.of_turn(shard.column("conv_id")))
        at = shard.sample
        yield pa.RecordBatch.from_pydict({
            "a": shard.a[at], "b": shard.b[at], "parent_a": shard.parent_a[at],
            "parent_b": shard.parent_b[at], "depth": shard.position[at], "conv_id": smallest,
            "n_convs": np.bincount(shard.slot, minlength=shard.size)})


def _add_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of each shard, the shared words and the leaves at or below it."""
    for shard in _shards(batches):
        shared = shard.position < shard.of_turn(shard.column("first_owned"))
        saved = shard.sums(np.where(shared, shard.words, 0), shard.slot)
        # Later pieces of a conversation count at the last node of this one.
        ends = shard.slot[shard.last]
        saved += shard.sums(shard.column("saved_later"), ends)
        leaves = shard.sums(shard.column("leaves"), ends)
        parent = np.full(shard.size, -1)
        inner = np.ones(len(shard.slot), bool)
        inner[shard.first] = False
        inner = np.flatnonzero(inner)
        parent[shard.slot[inner]] = shard.slot[inner - 1]
        level = (shard.position - shard.of_turn(shard.position[shard.first]))[shard.sample]
        by_level = np.argsort(level, kind="stable")
        bounds = np.searchsorted(level[by_level], np.arange(level.max() + 2))
        for depth in range(level.max(), 0, -1):
            nodes = by_level[bounds[depth]:bounds[depth + 1]]
            np.add.at(saved, parent[nodes], saved[nodes])
            np.add.at(leaves, parent[nodes], leaves[nodes])
        yield pa.RecordBatch.from_pydict({
            "a": shard.a[shard.sample], "b": shard.b[shard.sample], "saved": saved, "leaves": leaves})


def _pieces(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations in pieces: turns with digests, and the digest of everything before them.

    Position 0 of every conversation is the root, whose digest is zero.
    """
    role, text = whole_text("role"), whole_text("text")
    short = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("x"),
                         F.xxhash64(F.lit(2), text, role).alias("y"), word_count("text").alias("words"))
    placed = numbered(short, "conv_id", ["turn", "x", "y"]).select(
        "conv_id", "position", F.xxhash64("position", "x").alias("a"),
        F.xxhash64("y", "position").alias("b"), "words")
    zero = F.lit(0).cast("bigint")
    roots = (conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
             .select("conv_id", *(zero.alias(c) for c in ("position", "a", "b", "words"))))
    pieces = (placed.union(roots).groupBy("conv_id", F.expr(f"position div {PIECE}").alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct("position", "a", "b", "words"))).alias("turns"),
                   F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b")))
    earlier = (Window.partitionBy("conv_id").orderBy("piece")
               .rowsBetween(Window.unboundedPreceding, -1))
    return stored(pieces.select("*", *(
        F.coalesce(F.bit_xor(f"all_{k}").over(earlier), zero).alias(f"before_{k}") for k in NODE)),
        "conversation-pieces")


def _ends(pieces: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at a node, in numeric order."""
    ends = pieces.groupBy("conv_id").agg(F.bit_xor("all_a").alias("a"), F.bit_xor("all_b").alias("b"))
    blocks = (ends.groupBy(*NODE, F.shiftright("conv_id", 12).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
                   .alias("ids")))
    return joined_sha256(blocks, NODE, "block", "ids", ",").withColumnRenamed("sha256", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of conversation beginnings.

    ``turns`` has conv_id, turn, role and text; turns are taken in ascending order, nulls first,
    and count as equal when role and text are (null: empty).  ``conversations`` lists the conv_ids
    that count, also those without turns (default: those in ``turns``).

    conv_id and parent_conv_id are the smallest members of the node and of its parent, which the
    root lacks; n_convs, n_children and n_leaves count members, children and childless nodes at or
    below; saved_tokens is the number of words that need not be processed again when each node
    at or below is processed once instead of once for each member; ends_sha256 is the digest of the
    comma-joined ids of the conversations that end here.

    Rows without a conv_id are left out, repeated rows are turns of their own, texts count whole
    however long they are, other columns are ignored, and without conversations there are no nodes.
    """
    pieces = _pieces(turns, turns if conversations is None else conversations)
    members = pieces.select("conv_id", "turns", "before_a", "before_b").mapInArrow(
        _count_members, "a bigint, b bigint, parent_a bigint, parent_b bigint, depth bigint, "
                        "conv_id bigint, n_convs bigint")
    nodes = stored(members.groupBy(*NODE).agg(
        *(F.max(c).alias(c) for c in ("parent_a", "parent_b", "depth")),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), "trie-nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
                .agg(F.count("*").alias("n_children")))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("first_owned"),
                                          F.max(F.expr("int(n_children = 0)")).cast("bigint").alias("leaves"))
    shared = F.aggregate("turns", F.lit(0).cast("bigint"), lambda total, t: total + F.when(
        t.position < F.col("first_owned"), t.words).otherwise(0))
    later = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(1, Window.unboundedFollowing)
    owned = (pieces.join(owners, "conv_id", "left")
             .fillna({"first_owned": 2 ** 62, "leaves": 0})
             .withColumn("saved_later", F.coalesce(F.sum(shared).over(later), F.lit(0))))
    totals = (owned.select("conv_id", "turns", "before_a", "before_b", "first_owned", "leaves", "saved_later")
              .mapInArrow(_add_subtrees, "a bigint, b bigint, saved bigint, leaves bigint")
              .groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["parent_a", "parent_b"], "left").join(totals, NODE)
            .join(_ends(pieces), NODE, "left").fillna({"ends_sha256": EMPTY_SHA256})
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
