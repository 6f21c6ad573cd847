"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

A text is split by the vocabulary's pattern and each piece is encoded by itself.  A piece
that is no token starts as single bytes; again and again the neighbours whose union has the
lowest rank are merged, the leftmost pair first among equals.  A segment tree over the byte
positions, with many children to a node, holds the lowest pair rank of every range: the way
down from its top leads to the next merge, and a merge changes at most three leaves and the
nodes above them, so a piece of n bytes takes n log n steps however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_documents, whole_text

# How texts are split before merging; it belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = 1 << 29      # above every rank
FAN_OUT = 32           # children of a node of the segment tree
KEPT_PIECES = 200_000  # encoded pieces that a worker remembers, and as many older ones
ROWS_HELD = 500        # texts whose ids a worker holds before it hands them on
KEPT_LENGTH = 64       # longer pieces are encoded afresh each time


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary: token bytes and rank, from a file of base64 text and number per line.

    Its size is fixed by the vocabulary, about 50,000 tokens.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank = len(piece), ranks.get
    # A leaf holds the rank of the pair of tokens that starts at its byte, if any.
    leaves = [rank(piece[i:i + 2], NO_PAIR) for i in range(n - 1)] + [NO_PAIR]
    top, levels = leaves, []
    while len(top) > FAN_OUT:
        low, top = top, [min(top[k:k + FAN_OUT]) for k in range(0, len(top), FAN_OUT)]
        levels.append((low, top))
    end = list(range(1, n + 1))   # where the token that starts here ends
    before = list(range(-1, n))   # where the token that ends here starts
    while (lowest := min(top)) < NO_PAIR:
        i = top.index(lowest)
        for low, _ in reversed(levels):
            i = low.index(lowest, i * FAN_OUT)
        gone = end[i]
        stop = end[i] = end[gone]
        before[stop] = first = i
        leaves[gone] = NO_PAIR
        leaves[i] = rank(piece[i:end[stop]], NO_PAIR) if stop < n else NO_PAIR
        if i:
            first = before[i]
            leaves[first] = rank(piece[first:stop], NO_PAIR)
        if levels:
            changed = {first, i, gone}
            for low, high in levels:
                changed = {k // FAN_OUT for k in changed}
                for k in changed:
                    high[k] = min(low[k * FAN_OUT:(k + 1) * FAN_OUT])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class Coder(dict):
    """Encodes and decodes texts; holds the ids of the pieces it met last.

    When it is full, its pieces become the older ones, which are dropped at the next turn
    unless they are met again.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        super().__init__()
        self.ranks, self.pattern, self.older = ranks, regex.compile(pattern), {}
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece) or tuple(merge(piece.encode(), self.ranks))
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.pattern.findall(text))))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that token ids stand for; an unknown id is an error."""
        return b"".join(map(self.tokens.__getitem__, ids))


def coded_column(ranks: dict[bytes, int], text, pattern: str = PATTERN) -> Column:
    """struct<ids: array<int>, decoded: binary>: a text's token ids, and the bytes they decode to.

    Null and empty texts have no tokens.
    """
    # A Python worker keeps its copy of the coder, and so the pieces it knows, for all its tasks.
    shared = SparkSession.getActiveSession().sparkContext.broadcast(Coder(ranks, pattern))

    @F.pandas_udf("ids array<int>, decoded binary")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = shared.value
        for texts in batches:
            for start in range(0, len(texts), ROWS_HELD):
                ids = texts.iloc[start:start + ROWS_HELD].map(coder.encode)
                yield pd.DataFrame({"ids": ids, "decoded": ids.map(coder.decode)})
    return of_texts(whole_text(text))


def decode_column(ranks: dict[bytes, int], ids) -> Column:
    """binary: the bytes that a column of stored token ids stands for; an unknown id is an error."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(Coder(ranks))

    @F.pandas_udf("binary")
    def of_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            yield lists.map(lambda ids: shared.value.decode(ids.tolist()))
    return of_ids(ids)


def tokenize(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (array<int>) and decoded (binary).

    Null and empty texts have no ids and decode to no bytes.  Nothing is shuffled; other
    columns are ignored.
    """
    coded = docs.select(F.col(id_col).alias("doc_id"), coded_column(ranks, text_col).alias("coded"))
    return coded.select("doc_id", "coded.ids", "coded.decoded")


def token_digests(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded bytes."""
    tokens = tokenize(docs, read_ranks(vocabulary))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(listed, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents under the multilingual vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(spark, read_documents(spark, folder), vocabulary)
