"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint holds, bit by bit, the majority of the 64-bit hashes of its word
shingles.  Documents whose fingerprints differ in a few bits are linked, and linked
documents form a group.

Finding the links needs no comparison of all pairs.  With at most d differing bits and
d // 2 + 1 segments, some segment differs in at most one bit, so two linked fingerprints
agree on that segment once the right bit is deleted.  Every distinct fingerprint is indexed
under all its segments with each bit deleted in turn, equal entries meet, and only those
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.components import connected_components, with_group_value
from quotaflow.llm.texts import read_documents, spare_name, utf8
from quotaflow.session import stored

SEED = 42
BITS = 64
BLOCK = 1 << 16  # shingles whose bits are unpacked at once


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit number; a text without words has 0."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    parts = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        octets = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text, shingle: int = 3) -> Column:
    """bigint fingerprint of a text column (null: empty)."""
    @F.pandas_udf("bigint")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return of_texts(utf8(text))


def deletion_masks(max_bits: int) -> list[int]:
    """For each segment and each of its bits, a mask of the segment without that bit."""
    cuts = np.linspace(0, BITS, max_bits // 2 + 2).astype(int)
    masks = []
    for low, high in zip(cuts, cuts[1:]):
        segment = (1 << int(high)) - (1 << int(low))
        masks += [segment & ~(1 << bit) for bit in range(int(low), int(high))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect ``prints`` exactly as all pairs within ``max_bits`` would.

    Each fingerprint is reached once and then leaves the set still searched, so a dense
    group costs little more than its size and gives fewer links than members.
    """
    links, rest = [], prints
    while rest.size:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(found.size, one), found))
                reached.extend(found)
    return links


def _linker(max_bits: int):
    """A function from batches sorted by (variant, value) to links within equal entries."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links_of(variant, value, prints) -> pa.RecordBatch:
        new = np.flatnonzero((variant[1:] != variant[:-1]) | (value[1:] != value[:-1])) + 1
        starts = np.concatenate(([0], new))
        sizes = np.diff(np.concatenate((starts, [len(prints)])))
        pairs = starts[sizes == 2]
        a, b = prints[pairs], prints[pairs + 1]
        near = np.bitwise_count(a ^ b) <= max_bits
        found = [(a[near], b[near])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found += spanning_links(prints[start:start + size], max_bits)
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # rows of the last entry so far, which the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            new = tuple(batch.column(i).to_numpy() for i in range(3))
            new = (*new[:2], new[2].view(np.uint64))
            last = np.flatnonzero((new[0] != new[0][-1]) | (new[1] != new[1][-1]))
            same = held and held[0][0][0] == new[0][-1] and held[0][1][0] == new[1][-1]
            if not last.size and (same or not held):
                held.append(new)
                continue
            cut = last[-1] + 1 if last.size else 0
            done = [*held, tuple(x[:cut] for x in new)]
            yield links_of(*(np.concatenate(x) for x in zip(*done)))
            held = [tuple(x[cut:] for x in new)]
        if held:
            yield links_of(*(np.concatenate(x) for x in zip(*held)))
    return run


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) joining distinct fingerprints (column ``fingerprint``) into their groups."""
    masks = F.array(*[F.lit(m).cast("bigint") for m in deletion_masks(max_bits)])
    entries = (prints.select("fingerprint", F.posexplode(masks).alias("variant", "mask"))
               .select("variant", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"),
                       "fingerprint"))
    return (entries.repartition("variant", "value")
            .sortWithinPartitions("variant", "value")
            .mapInArrow(_linker(max_bits), "a bigint, b bigint")
            .distinct())


def _group_roots(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (one row per fingerprint) with the root that all fingerprints of a group share."""
    roots = connected_components(near_links(distinct, max_bits))
    return (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
            .select(*distinct.columns, F.coalesce("root", "fingerprint").alias("root")))


def near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (bigint) and component_id.

    component_id is the smallest doc_id that links lead to, the document's own included.
    Null texts count as empty; texts without words have fingerprint 0 and are linked like
    any other.  A missing id never names a group that has another id.  No rows give no
    rows; other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"),
                                fingerprint_column(text_col, shingle).alias("fingerprint")), "fingerprints")
    rooted = _group_roots(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low_id")), max_bits)
    lowest = rooted.groupBy("root").agg(F.min("low_id").alias("component_id"))
    groups = with_group_value(rooted, lowest, "root").select("fingerprint", "component_id")
    return (with_group_value(prints, groups, "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group (the one with the smallest id), columns as given.

    Ids may be missing or shared by unlike texts: groups are told apart by their fingerprints.
    Documents are stored once with their fingerprint and a row number, and groups are settled on
    those short columns.  Texts move again only if too many rows go to be sent to every task.
    """
    own, row = spare_name(docs, "_fingerprint"), spare_name(docs, "_row")
    tagged = stored(docs.withColumns({own: fingerprint_column(text_col, shingle),
                                      row: F.monotonically_increasing_id()}), "fingerprinted")
    prints = tagged.select(F.col(own).alias("fingerprint"), F.col(id_col).alias("doc_id"), F.col(row).alias("row"))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    rooted = _group_roots(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), max_bits)
    best = F.min(F.struct("first.no_id", "first.doc_id", "fingerprint", "first.row"))
    kept = rooted.groupBy("root").agg(best.alias("kept")).select("kept.row")
    gone = prints.select("row").join(kept, "row", "left_anti").withColumnRenamed("row", row)
    return tagged.join(gone, row, "left_anti").drop(own, row)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the id of its group."""
    return near_copies(read_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
