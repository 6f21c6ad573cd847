"""Exact deduplication of documents by content-defined chunk recipes.

A text is cut into chunks at places its own content decides (a line or sentence end after
at least 512 characters, 4,096 at most), so equal texts always give equal chunks.  Each
chunk gets an identifier, a dictionary of the distinct chunks proves that no identifier
stands for two different chunks, and from then on documents are compared by their ordered
identifier lists.  The text itself moves once, chunk by chunk and after repeats within a
task have been merged; long documents are never moved or compared whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.texts import lower_ascii, read_documents, spare_name
from quotaflow.session import scratch_path

CHUNK = r"(?s).{512,4095}?(?:\n|[.!?;]\s|\z)|.{1,4096}"


def chunks(text: Column) -> Column:
    """array<string> of the text's content-defined chunks; joined they give the text back."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def ambiguous_ids(texts: DataFrame) -> DataFrame:
    """Chunk identifiers that stand for more than one chunk (none, unless the hash fails)."""
    parts = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    dictionary = parts.select(chunk_id(F.col("chunk")).alias("id"), "chunk").distinct()
    return dictionary.groupBy("id").agg(F.count("*").alias("n")).where("n > 1")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; of equal texts the largest id
    stays.  A null text counts as empty and empty texts form one group.  A missing id
    counts as smaller than any other.  Rows that repeat an id and its text are all marked
    alike.  No rows give no rows; other columns of ``docs`` are ignored, whatever their names.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(text_col).alias("text"))
    # Written once: short rows, so grouping and joining never touch the texts again.
    path = scratch_path(spark, "chunk-recipes")
    (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                  F.transform(chunks(F.col("text")), chunk_id).alias("recipe"))
     .write.parquet(path))
    recipes = spark.read.parquet(path).withColumn("_part", F.xxhash64("recipe"))
    if not ambiguous_ids(texts).isEmpty():
        raise ValueError("two different chunks share one identifier; recipes cannot be compared")
    groups = (recipes.groupBy("recipe")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .withColumn("_part", F.xxhash64("recipe")))
    # Joining on _part as well makes both sides shuffle for the join itself, which lets
    # adaptive execution split the rows of a very large group over many tasks.
    return (recipes.join(groups, ["_part", "recipe"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text (the one with the largest id), columns as given."""
    keep_id, keep_sha, sha = "_keep_id", "_keep_sha", spare_name(docs, "_text_sha256")
    kept = (mark_exact_copies(docs, id_col, text_col).where("kept")
            .select(F.col("doc_id").alias(keep_id), F.col("text_sha256").alias(keep_sha)).distinct())
    tagged = docs.withColumn(sha, F.sha2(lower_ascii(text_col), 256))
    same = tagged[id_col].eqNullSafe(kept[keep_id]) & (tagged[sha] == kept[keep_sha])
    return tagged.join(kept, same, "left_semi").dropDuplicates([id_col, sha]).drop(sha)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return mark_exact_copies(read_documents(spark, folder))
