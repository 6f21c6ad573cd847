"""How likely documents are under a language model learned from the corpus itself.

The model predicts every byte of a text, bit by bit, from the bytes before it (see ``bitmix``).
A prediction depends on a gram: the byte and the few before it.  Grams are counted in Spark, so
what the model knows grows with the corpus, and each distinct gram is predicted once.

Documents are then summed up in two steps: the most frequent tokens and grams, a bounded number,
are sent to the texts; all others travel to their scores in joins that have no frequent keys left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import bitmix
from quotaflow.llm.texts import read_documents, utf8
from quotaflow.session import scratch_path

FREQUENT = 100_000         # tokens sent to every task
FREQUENT_GRAMS = 1 << 21   # grams sent to every task, at most
HELD = 1 << 23             # bytes whose grams are held before they are counted
BLOCK = 100_000            # grams predicted together, about
MIX = np.uint64(0x9E3779B97F4A7C15)
END = b""                  # the token that closes a text; no word is empty


def text_tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, trained, met): how often each token occurs in training texts and in all texts.

    docs: text, held_out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trained, met = Counter(), Counter()
            for text, held_out in zip(batch.column(0), batch.column(1).to_pylist()):
                (met if held_out else trained).update(text_tokens(text.as_py()))
            tokens = list(trained.keys() | met.keys())
            counts = [trained[t] for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([n + met[t] for n, t in zip(counts, tokens)], pa.int64())],
                names=["token", "trained", "met"])
    return (docs.select("text", "held_out").mapInArrow(run, "token binary, trained bigint, met bigint")
            .groupBy("token").agg(F.sum("trained").alias("trained"), F.sum("met").alias("met")))


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, trained, met): how often each gram occurs in training texts and in all texts.

    docs: text, held_out.
    """
    def counted(held: list[np.ndarray], held_out: bool) -> pa.RecordBatch:
        grams, met = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(grams), pa.array(np.zeros_like(met) if held_out else met), pa.array(met)],
            names=["gram", "trained", "met"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = ([], []), [0, 0]
        for batch in batches:
            for text, held_out in zip(batch.column(0), batch.column(1).to_pylist()):
                held[held_out].append(bitmix.text_grams(text_tokens(text.as_py())[:-1]))
                sizes[held_out] += len(held[held_out][-1])
                if sizes[held_out] > HELD:
                    yield counted(held[held_out], held_out)
                    held[held_out].clear()
                    sizes[held_out] = 0
        for held_out in (False, True):
            if held[held_out]:
                yield counted(held[held_out], held_out)
    return (docs.select("text", "held_out").mapInArrow(run, "gram bigint, trained bigint, met bigint")
            .groupBy("gram").agg(F.sum("trained").alias("trained"), F.sum("met").alias("met")))


def _arrays(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's grams in order, with both counts."""
    table = pa.Table.from_batches(batches)
    grams, trained, met = (table[c].to_numpy() for c in ("gram", "trained", "met"))
    order = np.argsort(grams)
    return grams[order], trained[order], met[order]


def score_grams(grams: DataFrame) -> DataFrame:
    """(gram, met, model): log10 probability of each gram's last byte after those before it.

    grams: gram, trained, met.  They are dealt into blocks by their last few bytes before the last
    one, so that a block holds all that its longer contexts were followed by.
    """
    spark = grams.sparkSession
    blocks = grams.count() // BLOCK + 1
    context = F.shiftright("gram", 8).bitwiseAND(F.lit(bitmix.context_mask(bitmix.SHARED)))
    dealt = (grams.withColumn("block", F.pmod(F.hash(context), F.lit(blocks)))
             .repartition(blocks, "block").groupBy("block"))
    short = (grams.groupBy(F.col("gram").bitwiseAND(F.lit(bitmix.context_mask(bitmix.SHARED))).alias("gram"))
             .agg(F.sum("trained").alias("trained")).toArrow())  # their number is bounded by SHARED
    shared = spark.sparkContext.broadcast((short["gram"].to_numpy(), short["trained"].to_numpy()))

    def missed(weights: np.ndarray) -> bitmix.Misses:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, trained, _ = _arrays(batches)
            misses = bitmix.find_misses(weights, found, trained, shared.value)
            sums = np.concatenate([x.ravel() for x in (misses.curve, misses.slope, misses.hits)])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums)],
                                             names=["place", "value"])
        # About a thousand numbers, whatever the size of the corpus.
        sums = (dealt.applyInArrow(run, "place int, value double").groupBy("place")
                .agg(F.sum("value").alias("value")).collect())
        misses = bitmix.Misses.none()
        flat = np.zeros(misses.curve.size + misses.slope.size + misses.hits.size)
        for r in sums:
            flat[r.place] = r.value
        parts = np.split(flat, np.cumsum([misses.curve.size, misses.slope.size]))
        return bitmix.Misses(*(p.reshape(x.shape) for p, x in zip(parts, (misses.curve, misses.slope, misses.hits))))
    blend = bitmix.fit(missed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, trained, met = _arrays(batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(met), pa.array(bitmix.gram_log10(found, trained, shared.value, blend))],
            names=["gram", "met", "model"])
    return dealt.applyInArrow(score, "gram bigint, met bigint, model double")


@dataclass
class GramScores:
    """Scores of frequent grams, found by hash; of grams that share a slot, the most frequent stays."""
    grams: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, scores: DataFrame) -> GramScores:
        """The most frequent of ``scores`` (gram, met, model), up to FREQUENT_GRAMS."""
        level = F.floor(F.log2("met") * 16)
        sizes = scores.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # about a thousand
        kept = np.flatnonzero(np.cumsum([r["count"] for r in sizes]) <= FREQUENT_GRAMS)
        least = sizes[kept[-1]].level if len(kept) else 1 << 20
        top = scores.where(level >= least).toArrow()
        order = np.argsort(top["met"].to_numpy(), kind="stable")
        slots = 2 << len(order).bit_length()
        found = cls(np.full(slots, -1), np.zeros(slots))
        grams = top["gram"].to_numpy()[order]
        places = found.places(grams)
        found.grams[places] = grams
        stays = found.grams[places] == grams
        found.scores[places[stays]] = top["model"].to_numpy()[order][stays]
        return found

    def places(self, grams: np.ndarray) -> np.ndarray:
        bits = len(self.grams).bit_length() - 1
        return ((grams.astype(np.uint64) * MIX) >> np.uint64(64 - bits)).astype(np.int64)

    def total(self, grams: np.ndarray) -> tuple[float, np.ndarray]:
        """The summed scores of the grams that are found, and the other grams."""
        places = self.places(grams)
        found = self.grams[places] == grams
        return float(self.scores[places[found]].sum()), grams[~found]


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, n_bytes, n_tokens, n_known, train_tokens, base, model.

    Tokens are the words with A-Z lower-cased and one end per text, which also counts as a byte.
    ``base`` adds up smoothed log10 frequencies in the texts that are not held out, ``model`` the
    log10 probabilities of each byte after those before it, learned from the same texts.  Null
    and empty texts consist of their end alone.  Repeated rows are scored one by one.  No rows
    give no rows; other columns are ignored.  A task holds the tokens of one text at a time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"), held_out.alias("held_out"))
    path = scratch_path(spark, "tokens")
    count_tokens(texts).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    size = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("total"),
                      F.count_if(F.col("trained") > 0).alias("distinct")).first()
    tokens = counts.select("token", "met", (F.col("trained") > 0).cast("bigint").alias("known"), F.log10(
        (F.col("trained") + F.lit(0.1)) / F.lit(size.total + 0.1 * (size.distinct + 1))).alias("base"))
    count_grams(texts).write.parquet(f"{path}/grams")
    score_grams(spark.read.parquet(f"{path}/grams")).write.parquet(f"{path}/scores")
    grams = spark.read.parquet(f"{path}/scores")
    top = tokens.orderBy(F.desc("met"), "token").limit(FREQUENT).toArrow()
    values = np.stack([top[c].to_numpy().astype(float) for c in ("known", "base")], axis=1)
    shared = spark.sparkContext.broadcast(
        ({token.as_py(): k for k, token in enumerate(top["token"])}, values, GramScores.of(grams)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values, scores = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(3):
                text = text.as_py()
                tokens = text_tokens(text)
                found = np.fromiter(map(places.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
                known, base = values[found[found >= 0]].sum(axis=0).tolist()
                model, rare_grams = scores.total(bitmix.text_grams(tokens[:-1]))
                rows.append((len(text) + 1, len(tokens), int(known), base, model,
                             [tokens[k] for k in np.flatnonzero(found < 0)], rare_grams))
            if rows:
                size, n, known, base, model, rare, rare_grams = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(size, pa.int64()), pa.array(n, pa.int64()),
                     pa.array(known, pa.int64()), pa.array(base), pa.array(model),
                     pa.array(rare, pa.list_(pa.binary())), pa.array(rare_grams, pa.list_(pa.int64()))],
                    names=["row", "doc_id", "held_out", "n_bytes", "n_tokens", "known", "base", "model", "rare",
                           "rare_grams"])
    id_type = texts.schema["doc_id"].dataType.simpleString()
    (texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
     .mapInArrow(run, f"row bigint, doc_id {id_type}, held_out boolean, n_bytes bigint, n_tokens bigint, known bigint, "
                      "base double, model double, rare array<binary>, rare_grams array<bigint>")
     .write.parquet(f"{path}/documents"))
    shared.destroy()
    summed = spark.read.parquet(f"{path}/documents")
    rare = (summed.select("row", F.explode("rare").alias("token")).join(tokens, "token")
            .select("row", "known", "base", F.lit(0.0).alias("model")))
    rare_grams = (summed.select("row", F.explode("rare_grams").alias("gram")).join(grams, "gram")
                  .select("row", F.lit(0).cast("bigint").alias("known"), F.lit(0.0).alias("base"), "model"))
    rest = (rare.union(rare_grams).groupBy(F.col("row").alias("_row"))
            .agg(*[F.sum(c).alias(f"_{c}") for c in ("known", "base", "model")]))

    def total(column: str) -> Column:
        return F.col(column) + F.coalesce(F.col(f"_{column}"), F.lit(0))
    return (summed.join(rest, F.col("row") == F.col("_row"), "left")
            .select("doc_id", "held_out", "n_bytes", "n_tokens", total("known").alias("n_known"),
                    F.lit(int(size.total)).cast("bigint").alias("train_tokens"),
                    total("base").alias("base"), total("model").alias("model")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from the nine in ten that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    bits = -F.col("model") * F.lit(float(np.log2(10)))
    docs = read_documents(spark, folder)
    return score_documents(docs, held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", F.col("base").alias("base_score"),
        F.col("model").alias("score"), bits.alias("total_bits"), (bits / F.col("n_bytes")).alias("bits_per_byte"))
