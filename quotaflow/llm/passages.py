"""Removing passages that an earlier document already has.

Every word position starts a suffix of its document.  In the tree of all suffixes, an inner
node as deep as the passage length is a passage that stands in several places; it belongs
to the smallest document id below it, and is removed from the others.  The tree is never
held whole:

1. Short prefixes split it.  Every passage is given the prefix with the lowest hash among
   those inside it, so equal passages always share theirs, and few positions are chosen.
2. Prefixes that occur in one document only lead to no shared node and are dropped.
3. The passages below the remaining prefixes are followed down to full length, where equal
   word sequences meet in one node, and the node's owner is the smallest document id.

Both steps are plain minimum aggregates, which shrink within each task before anything
moves, so a passage shared by a third of all documents is no heavier than any other.
Documents are told what they own alone, not what they share, for the same reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_documents, utf8
from quotaflow.session import scratch_path

PREFIX = 4  # words of the prefixes that split the tree
STEP = np.uint64(0x9E3779B97F4A7C15)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of each run of ``length`` consecutive words, given the words' own hashes."""
    count = len(words) - length + 1
    total = np.zeros(max(count, 0), dtype=np.uint64)
    for k in range(length if count > 0 else 0):
        total = total * STEP + words[k:k + count]
        total ^= total >> np.uint64(29)
    return total * STEP


class Suffixes:
    """The passages of one text and the prefix each of them is filed under."""

    def __init__(self, text: bytes, length: int) -> None:
        self.words = text.split()
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), dtype=np.uint64,
                                  count=len(self.words))
        self.length = length

    def prefixes(self) -> np.ndarray:
        """For each passage, the lowest prefix hash inside it."""
        width = min(PREFIX, self.length)
        if len(self.words) < self.length:
            return np.empty(0, np.uint64)
        found = sequence_hashes(self.hashes, width)
        views = np.lib.stride_tricks.sliding_window_view(found, self.length - width + 1)
        return views.min(axis=1)

    def passages(self, own_prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and node of each passage whose prefix other documents have as well."""
        starts = np.flatnonzero(~np.isin(self.prefixes(), own_prefixes))
        return starts, sequence_hashes(self.hashes, self.length)[starts]

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """For each word, whether a passage that begins at one of ``starts`` covers it."""
        change = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.length, -1)
        return np.cumsum(change[:-1]) > 0


def _numbers(value: list | None) -> np.ndarray:
    return np.array(value or [], dtype=np.int64).view(np.uint64)


def _emit(numbers_of):
    """A function from batches (doc_id, text, ...) to rows (number, doc_id)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids, columns = [], [], batch.columns
            for k in range(batch.num_rows):
                numbers = np.unique(numbers_of(*(c[k].as_py() for c in columns[1:])))
                found.append(numbers)
                ids.append(np.full(len(numbers), columns[0][k].as_py(), dtype=np.int64))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids))],
                    names=["number", "doc_id"])
    return run


def _by_document(owned: DataFrame, name: str) -> DataFrame:
    """One row per document with the numbers it owns, at most one for each of its words."""
    return owned.groupBy("doc_id").agg(F.collect_list("number").alias(name)).withColumnRenamed(
        "doc_id", f"_{name}_id")


def remove_shared_passages(docs: DataFrame, length: int = 13, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and kept (text).

    A word is removed when it lies in a run of ``length`` words that also begins in a
    document with a smaller id; runs are judged on the texts as given.  ``kept`` joins the
    other words by single blanks.  Null texts have no words.  Rows that repeat an id count
    as one document, and rows without an id are left whole and take nothing from others.
    No rows give no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), utf8(text_col).alias("text"))
    known = texts.where("doc_id is not null")
    prefixes = known.mapInArrow(_emit(lambda text: Suffixes(text, length).prefixes()),
                                "number bigint, doc_id bigint")
    path = scratch_path(spark, "own-prefixes")
    _by_document(prefixes.groupBy("number").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
                 .where("doc_id = last"), "prefixes").write.parquet(path)
    own = spark.read.parquet(path)
    filed = texts.join(own, F.col("doc_id") == F.col("_prefixes_id"), "left").drop("_prefixes_id")

    nodes = filed.where("doc_id is not null").mapInArrow(
        _emit(lambda text, prefixes: Suffixes(text, length).passages(_numbers(prefixes))[1]),
        "number bigint, doc_id bigint")
    owned = _by_document(nodes.groupBy("number").agg(F.min("doc_id").alias("doc_id")), "nodes")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, prefixes, nodes in zip(*(c.to_pylist() for c in batch.columns)):
                suffixes = Suffixes(text, length)
                starts, found = suffixes.passages(_numbers(prefixes))
                gone = suffixes.covered(starts[~np.isin(found, _numbers(nodes))])
                if doc_id is None:
                    gone[:] = False
                kept = [w for w, g in zip(suffixes.words, gone.tolist()) if not g]
                rows.append((doc_id, len(gone), len(gone) - len(kept), b" ".join(kept).decode()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    names=["doc_id", "n_words", "n_removed", "kept"])
    return (filed.join(owned, F.col("doc_id") == F.col("_nodes_id"), "left").drop("_nodes_id")
            .mapInArrow(strip, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))


def unshared_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to earlier ones, and a digest of what is left."""
    return (remove_shared_passages(read_documents(spark, folder))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
