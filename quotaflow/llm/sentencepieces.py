"""SentencePiece encoding and decoding with a public BPE model, many words at a time.

A text is cut into words that start with their blanks; no piece of the vocabulary reaches
across such a cut.  The words that a worker has not met lie one after the other in flat numpy
arrays, one symbol a character.  Each merge round finds the best pair of every word and
merges all its places at once, leftmost first; words without a pair leave the arrays.  The
library merges one pair at a time, so a word's round ends early at a merge that opens a pair
which has to go first.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_documents, whole_text

BLANK = "▁"         # stands for a blank in the vocabulary
NORMAL, BYTE = 1, 6      # kinds of pieces in a model file
NO_PAIR = np.int32(2**31 - 1)
KEPT_SYMBOLS = 4_000_000   # symbols of known words that a worker remembers
TABLE_BITS = 19            # hash tables of pairs have eight times the slots they need
CHARS_HELD = 4_000_000     # characters encoded at once, unless one text is longer


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, data[at:at + size]
            at += size


def read_pieces(path: str) -> list[tuple[str, float, int]]:
    """Text, score and kind of every piece of a model file, by id.

    Only BPE models that leave texts as they are (identity normalisation, blanks kept, a blank
    put in front, unknown characters as bytes) are read; others raise ValueError.
    """
    with open(path, "rb") as file:
        fields = list(_fields(file.read()))
    trainer, normalizer = (dict(_fields(v)) for k in (2, 3) for f, v in fields if f == k)
    if (trainer.get(3), trainer.get(35), normalizer.get(2, b""), normalizer.get(3, 1),
            normalizer.get(4, 1)) != (2, 1, b"", 1, 0):
        raise ValueError(f"{path} is not a BPE model with byte fallback and unchanged texts")
    found = []
    for piece in (dict(_fields(v)) for f, v in fields if f == 1):
        score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
        found.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
    return found


def _slots(key: np.ndarray, factor: int) -> np.ndarray:
    """Places of keys in a hash table of 2^TABLE_BITS slots."""
    return ((key * np.int64(factor)).view(np.uint64) >> np.uint64(64 - TABLE_BITS)).view(np.int64)


def _hash_tables(pairs: dict[int, tuple[int, int]]) -> Iterator[tuple]:
    """Factor, keys and both values of hash tables; keys whose slot is taken go to the next one."""
    keys = np.array(list(pairs), np.int64)
    values = np.array(list(pairs.values()), np.int32)
    factor = 0x1E3779B97F4A7C15
    while len(keys):
        at = _slots(keys, factor)
        table = np.full(1 << TABLE_BITS, -1, np.int64)
        both = np.zeros((2, 1 << TABLE_BITS), np.int32)
        table[at] = keys
        placed = table[at] == keys
        both[:, at[placed]] = values[placed].T
        yield factor, table, *both
        keys, values, factor = keys[~placed], values[~placed], factor + 2 * len(pairs)


def _gather(flat: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``flat``, given by their numbers, in a row, and where each of them ends (after a 0)."""
    starts = ends[which]
    lengths = ends[which + 1] - starts
    new_ends = np.append(0, np.cumsum(lengths))
    return flat[np.repeat(starts - new_ends[:-1], lengths) + np.arange(new_ends[-1])], new_ends


class PieceCoder:
    """Encodes and decodes texts; remembers the pieces of the words it met last."""

    def __init__(self, pieces: list[tuple[str, float, int]]) -> None:
        ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
        if any(re.search(f"[^{BLANK}]{BLANK}", text) for text in ids):
            raise ValueError("pieces with a blank inside are not supported")
        self.size = len(pieces)
        self.byte_ids = np.array([i for i, p in enumerate(pieces) if p[2] == BYTE], np.int32)
        surface = [bytes([i - int(self.byte_ids[0])]) if kind == BYTE else b"" if kind != NORMAL
                   else text.replace(BLANK, " ").encode() for i, (text, _, kind) in enumerate(pieces)]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_ends = np.append(0, np.cumsum([len(x) for x in surface]))
        self.chars = np.full(0x110000, -1, np.int32)
        for text, i in ids.items():
            if len(text) == 1:
                self.chars[ord(text)] = i
        # Equal scores share a rank, and the leftmost of them merges first.
        ranks = {s: r for r, s in enumerate(sorted({pieces[i][1] for i in ids.values()}, reverse=True))}
        pairs = {ids[text[:k]] * self.size + ids[text[k:]]: (ranks[pieces[i][1]], i)
                 for text, i in ids.items() for k in range(1, len(text))
                 if text[:k] in ids and text[k:] in ids}
        self.tables = list(_hash_tables(pairs))
        # In a long run of blanks the longest pieces form from the left and then stay as they
        # are, so they can be cut off the front, unless a trial shows otherwise.
        blanks = max((len(t) for t in ids if t == BLANK * len(t)), default=1)
        trial = np.repeat(np.arange(blanks), 2 * blanks + np.arange(blanks))
        found, word = self.merge(np.full(len(trial), ids.get(BLANK, -1), np.int32), trial)
        first = np.searchsorted(word, np.arange(blanks))
        whole = (found[[first, first + 1]] == ids.get(BLANK * blanks, -1)).all()
        cut = f"{BLANK}{{{blanks}}}(?={BLANK})|" if whole else ""
        self.words = re.compile(f"{cut}{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.forget()

    def forget(self) -> None:
        self.known = defaultdict(count().__next__)   # numbers words, without their first blank
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of pairs of symbols; NO_PAIR where they do not merge."""
        key = left.astype(np.int64) * self.size + right
        key[(left < 0) | (right < 0)] = -2
        rank, into = np.full(len(key), NO_PAIR), np.zeros(len(key), np.int32)
        for factor, keys, ranks, merged in self.tables:
            at = _slots(key, factor)
            found = np.flatnonzero(keys[at] == key)
            at = at[found]
            rank[found], into[found] = ranks[at], merged[at]
        return rank, into

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols after all merges, with the word of each; ``word`` is ascending on the way in.

        Symbols below zero never merge.
        """
        done = []
        rank, into = self.lookup(symbols[:-1], symbols[1:])
        rank[word[:-1] != word[1:]] = NO_PAIR
        rank, into = np.append(rank, NO_PAIR), np.append(into, 0)
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            live = lowest < NO_PAIR
            if not live.all():
                done.append((symbols[~live], word[~live]))
                symbols, word, rank, into, lowest = (
                    a[live] for a in (symbols, word, rank, into, lowest))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == lowest)
            # Of hits that overlap in a row, every second one merges.
            fresh = np.diff(hits, prepend=-2) > 1
            order = np.arange(len(hits))
            hits = hits[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
            hits = self._up_to_better_pair(symbols, word, rank, into, hits)
            symbols[hits] = into[hits]
            rank[hits] = rank[hits + 1]   # says whether the word goes on after the pair
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            moved = hits - np.arange(len(hits))
            symbols, word, rank, into = symbols[keep], word[keep], rank[keep], into[keep]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            changed = changed[changed < len(symbols) - 1]
            new_rank, new_into = self.lookup(symbols[changed], symbols[changed + 1])
            rank[moved] = NO_PAIR
            rank[changed] = np.where(word[changed] == word[changed + 1], new_rank, NO_PAIR)
            into[changed] = new_into
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _up_to_better_pair(self, symbols, word, rank, into, hits) -> np.ndarray:
        """``hits`` without those that follow, in their word, a merge that opens a pair no worse."""
        if (word[hits][1:] != word[hits][:-1]).all():
            return hits
        after = symbols.copy()
        after[hits] = into[hits]
        before = hits - 1
        # The symbol before a pair may itself be the second half of the pair merged before it.
        inner = np.isin(before, hits + 1)
        left = after[np.where(inner, before - 1, before)]
        left = np.where((hits > 0) & (word[before] == word[hits]), left, -1)
        beyond = np.minimum(hits + 2, len(symbols) - 1)
        right = np.where((hits + 2 < len(symbols)) & (word[beyond] == word[hits]), symbols[beyond], -1)
        opened = np.minimum(self.lookup(left, into[hits])[0], self.lookup(into[hits], right)[0])
        stops = np.cumsum(opened <= rank[hits])
        earlier = np.append(0, stops[:-1])
        start = np.diff(word[hits], prepend=-1) != 0
        return hits[earlier == np.maximum.accumulate(np.where(start, earlier, 0))]

    def learn(self, words: list[str]) -> None:
        """Encode the words that were numbered last and keep their ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.chars[points]
        unknown = symbols < 0
        symbols[unknown] = -1 - points[unknown].astype(np.int32)
        symbols, word = self.merge(symbols, np.repeat(np.arange(len(words)), lengths))
        symbols, word = self._as_bytes(symbols, word)
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        self.ends = np.append(self.ends, self.ends[-1] + ends)
        self.ids = np.append(self.ids, symbols)

    def _as_bytes(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece, replaced by the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols < 0)
        if not len(unknown):
            return symbols, word
        coded = [chr(-1 - s).encode("utf-8", "replace") for s in symbols[unknown].tolist()]
        times = np.ones(len(symbols), np.int64)
        times[unknown] = [len(c) for c in coded]
        unknown = np.repeat(symbols < 0, times)
        symbols, word = np.repeat(symbols, times), np.repeat(word, times)
        symbols[unknown] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        return symbols, word

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids end (after a leading 0)."""
        if len(self.ids) > KEPT_SYMBOLS:
            self.forget()
        words = list(map(self.split, texts))
        per_text = np.fromiter(map(len, words), np.int64, len(words))
        before = len(self.known)
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, per_text.sum())
        if len(self.known) > before:
            self.learn([BLANK + word for word in islice(self.known, before, None)])
        ids, ends = _gather(self.ids, self.ends, codes)
        return ids, ends[np.append(0, np.cumsum(per_text))]

    def split(self, text: str) -> list[str]:
        """The words of a text, each without the blank that it starts with."""
        if not text:
            return []
        if text[0] == " " or "  " in text or BLANK in text:
            return [w[1:] for w in self.words.findall(BLANK + text.replace(" ", BLANK))]
        return text.split(" ")

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts that piece ids stand for, given where each text's ids end (after a 0).

        An id outside the vocabulary is an error.  Bytes that are no UTF-8 become U+FFFD.
        """
        data, piece_ends = _gather(self.surface, self.surface_ends, ids)
        ends = piece_ends[ends]
        # The blank that encoding puts in front of a text goes.
        front = ends[:-1][ends[:-1] < ends[1:]]
        front = front[data[front] == ord(" ")]
        ends = ends - np.searchsorted(front, ends)
        data = np.delete(data, front)
        raw = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.string())


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of at most CHARS_HELD bytes, or of one longer text."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + CHARS_HELD, "right")))
        yield texts.slice(start, stop - start).to_pylist()
        start = stop


def coded_column(pieces: list[tuple[str, float, int]], text) -> Column:
    """struct<ids: array<int>, decoded: string>: a text's piece ids and the text they decode to.

    Null and empty texts have no pieces.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(pieces)

    @F.arrow_udf("ids array<int>, decoded string")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = PieceCoder(shared.value)
        for texts in batches:
            for portion in _portions(texts):
                ids, ends = coder.encode(portion)
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                     coder.decode(ids, ends)], ["ids", "decoded"])
    return of_texts(whole_text(text))


def encode_pieces(docs: DataFrame, pieces: list[tuple[str, float, int]], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (array<int>) and decoded (string).

    Null and empty texts have no ids and decode to the empty text.  Repeated rows each give a
    row, an empty table gives none, and other columns are ignored whatever their names.  A text
    is encoded whole however long it is.  Nothing is shuffled.
    """
    coded = docs.select(F.col(id_col).alias("doc_id"), coded_column(pieces, text_col).alias("coded"))
    return coded.select("doc_id", "coded.ids", "coded.decoded")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of pieces and digests of their ids and of the decoded text.

    The pieces are those of the model in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_pieces(read_documents(spark, folder), read_pieces(model))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
