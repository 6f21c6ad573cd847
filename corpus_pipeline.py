"""From raw documents to training tokens.

Bad texts go first, then exact copies and near copies, so the mix is weighed on what is
worth training on; what the mix takes is encoded last.  Every stage takes the rows that the
one before it kept, and its result is stored before the next begins, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import bpe, exact, mixing, quality, simhash
from quotaflow.llm.texts import read_documents, utf8
from quotaflow.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.training_weights(spark, docs, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near copies: 3-word shingles, 3 differing bits."""
    return simhash.drop_near_copies(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 3, 1 and 2 in turn."""
    return mixing.mix_sources(docs, cycle=[3, 1, 2], total_share=1.5, max_epochs=2.0)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, token ids, their number, and whether they decode to the text again."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(vocabulary)
    coded = docs.select("doc_id", "source", utf8("text").alias("bytes"),
                        bpe.coded_column(ranks, "text").alias("coded"))
    return coded.select("doc_id", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"),
                        (F.col("coded.decoded") == F.col("bytes")).alias("decodes_back"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
