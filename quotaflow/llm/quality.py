"""Quality classifier: hashed word n-grams scored by logistic regression.

Tokens are runs of letters and digits and runs of other signs.  Single tokens and pairs of
neighbours are hashed into a fixed number of features, each text's counts are scaled to
length one, and the score is the sigmoid of the sparse dot product with the weights.  The
weights are learned with follow-the-regularised-leader updates, one labelled text at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_documents, spare_name, utf8

TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
FEATURE_BITS = 18
MAX_SAMPLES = 10_000  # labelled texts that the model is fitted on, at most


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values (length one) of a text; none for a text without tokens."""
    tokens = TOKEN.findall(text)
    if not tokens:
        return np.empty(0, np.int64), np.empty(0)
    one = np.fromiter(map(crc32, tokens), dtype=np.uint64, count=len(tokens))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.concatenate((one * np.uint64(0x9E3779B97F4A7C15), two))
    index, count = np.unique((mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64),
                             return_counts=True)
    return index, count / np.sqrt(np.square(count, dtype=float).sum())


@dataclass
class Ftrl:
    """Follow-the-regularised-leader logistic regression; the last weight is the constant term."""
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    def __post_init__(self) -> None:
        self.z = np.zeros((1 << FEATURE_BITS) + 1)
        self.n = np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, index=slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, index: np.ndarray, value: np.ndarray, label: int) -> None:
        index, value = np.append(index, len(self.z) - 1), np.append(value, 1.0)
        w = self.weights(index)
        slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
        step = (np.sqrt(self.n[index] + slope ** 2) - np.sqrt(self.n[index])) / self.alpha
        self.z[index] += slope - step * w
        self.n[index] += slope ** 2


def fit(samples: DataFrame, epochs: int = 4) -> np.ndarray:
    """Weights learned from samples (text, label 0 or 1), which must be a bounded table.

    The samples are brought into one task in a fixed order, so the same table always gives
    the same weights.  Without samples all weights are 0 and every score is 0.5.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(*features(t), y) for batch in batches
                for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        model = Ftrl()
        for epoch in range(epochs):
            for k in np.random.default_rng(epoch).permutation(len(rows)):
                model.learn(*rows[k])
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype("<f4").tobytes()])],
                                         names=["weights"])
    ordered = (samples.select(utf8("text").alias("text"), F.col("label").cast("int").alias("label"))
               .repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label"))
    found = ordered.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(found.weights, "<f4") if found else np.zeros((1 << FEATURE_BITS) + 1, "<f4")


def labelled_samples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", max_samples: int = MAX_SAMPLES) -> DataFrame:
    """(text, label) of at most ``max_samples`` labelled documents, spread evenly by id.

    ``labels`` has doc_id and label; rows without a label are left out.
    """
    chosen = (labels.where("doc_id is not null and label is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_samples)
              .select(F.col("doc_id").alias("_label_id"), F.col("label").alias("_label")))
    # At most max_samples short rows, so they are sent to the texts and not the texts to them.
    return (docs.join(F.broadcast(chosen), docs[id_col] == chosen["_label_id"])
            .select(docs[text_col].alias("text"), chosen["_label"].alias("label")))


def score_column(weights: np.ndarray, text) -> Column:
    """double between 0 and 1 for a text column: the higher, the likelier label 1."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            sums = np.full(len(texts), float(w[-1]))
            for k, text in enumerate(texts):
                index, value = features(text)
                sums[k] += w[index] @ value
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
    return of_texts(utf8(text))


def held_out(doc_id) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_weights(spark: SparkSession, docs: DataFrame, folder: str) -> np.ndarray:
    """Weights fitted on the labelled documents of ``folder`` that are not held out."""
    labels = (spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out("doc_id"))
              .select("doc_id", F.col("quality").alias("label")))
    return fit(labelled_samples(docs, labels))


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3,
              text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, columns as given.

    Repeated rows share their score, null and empty texts have that of a text without features,
    long ones are scored whole, and an empty table stays empty.
    """
    score = spare_name(docs, "_score")
    return docs.withColumn(score, score_column(weights, text_col)).where(F.col(score) >= threshold).drop(score)


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score, whether it was held out of training, and the verdict.

    Null and empty texts get the score of a text without features.
    """
    docs = read_documents(spark, folder)
    score = score_column(training_weights(spark, docs, folder), "text")
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
