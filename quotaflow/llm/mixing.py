"""Mixing sources to target weights.

Each source gets a share of the wanted total by its weight, but never more than a maximum
number of epochs of its own text; what a capped source cannot take is shared among the
others by weight until no source is above its cap (capped water-filling).  A source's
target is then met with whole repetitions of all its documents plus one fractional
repetition: the documents in a seeded random order, up to the word at which the target is
reached.  The mixed corpus never cuts a text: the document at that word is taken whole or
left out, whichever comes nearer to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_documents, spare_name, word_count
from quotaflow.session import scratch_path

BUCKETS = 4096  # pieces of each source's random order that are added up separately


def cycled_weights(sources: DataFrame, cycle: list[float]) -> DataFrame:
    """``sources`` (source) in code-point order, null last, weighed by repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), place % len(cycle) + 1)
    return sources.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to sources (source, source_size, weight), one row per source.

    Sources are filled in the order of cap per unit of weight: a source is capped when the
    level that the remaining sources would reach without it lies above its own cap.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(total_share)))
              .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onward))
              .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight")))
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return (filled.withColumn("final_level", level)
            .select("source", "source_size", "weight",
                    F.when(F.col("capped"), F.col("cap"))
                    .otherwise(F.col("final_level") * F.col("weight")).alias("target")))


def plan_mix(docs: DataFrame, cycle: list[float], total_share: float = 1.5, max_epochs: float = 2.0,
             seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """How much of each document the mix takes: one row per row of ``docs``.

    Returns doc_id, source, size (words), source_size, target (words wanted from the
    source), repeats (whole repetitions), extra (words of the fractional one) and taken.
    Null texts have size 0, a null source is a source of its own, and a source without
    words has target 0.  The same rows and seed always give the same mix.  No rows give no
    rows; other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mix-sizes")
    place = F.xxhash64(F.col(id_col), F.lit(seed))
    (docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                 word_count(text_col).alias("size"), place.alias("place"),
                 F.pmod(place, F.lit(BUCKETS)).alias("bucket"))
     .write.parquet(path))
    sizes = spark.read.parquet(path)
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    totals = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    weights = cycled_weights(totals, cycle).select(F.col("source").alias("_source"), "weight")
    targets = water_fill(
        totals.join(weights, totals["source"].eqNullSafe(weights["_source"])).drop("_source"),
        total_share, max_epochs)
    repeats = F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0))
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target",
                             repeats.cast("bigint").alias("repeats"))
    ahead = (Window.partitionBy("source").orderBy("bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    starts = (buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(ahead), F.lit(0)))
              .join(targets, F.col("source").eqNullSafe(F.col("_source")))
              .select("_source", F.col("bucket").alias("_bucket"), "start", "source_size", "target",
                      "repeats"))
    within = (Window.partitionBy("source", "bucket").orderBy("place", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sizes.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    room = (F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("bigint")
            - F.col("start") - F.col("offset"))
    return (placed.join(starts, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("bucket") == F.col("_bucket")))
            .withColumn("extra", F.least(F.greatest(room, F.lit(0)), F.col("size")))
            .select("doc_id", "source", "size", "source_size", "target", "repeats", "extra",
                    (F.col("repeats") * F.col("size") + F.col("extra")).alias("taken")))


def mix_sources(docs: DataFrame, cycle: list[float], total_share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns as given.

    Texts stay whole, so a source may miss its target by up to half of the document at which
    it is reached.  Documents without words are left out.  Rows that repeat an id are taken
    equally often.
    """
    doc_id, source, times, time = (spare_name(docs, f"_mix_{c}") for c in ("id", "source", "times", "time"))
    plan = (plan_mix(docs, cycle, total_share, max_epochs, seed, id_col, text_col, source_col)
            .groupBy(F.col("doc_id").alias(doc_id), F.col("source").alias(source))
            .agg((F.max("repeats") + F.when(2 * F.sum("extra") >= F.sum("size"), 1).otherwise(0))
                 .cast("int").alias(times)))
    joined = docs.join(plan, docs[id_col].eqNullSafe(plan[doc_id])
                       & docs[source_col].eqNullSafe(plan[source]))
    return (joined.where(word_count(text_col) > 0)
            .withColumn(time, F.explode(F.array_repeat(F.lit(True), F.col(times))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents: sources weigh 3, 1 and 2 in turn, 150% of all words, 2 epochs."""
    return (plan_mix(read_documents(spark, folder), cycle=[3, 1, 2])
            .select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "extra"))
