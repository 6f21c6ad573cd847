"""Continuous ingest of landed lines with Structured Streaming.

The jobs take a stream of feed lines: ``landed_lines`` reads a folder of CSV files,
``feed_lines`` a folder of Parquet files that already hold lines.  The checkpoint's file
list decides what is new, so files that land late or carry old times are still read.

Accepted and rejected lines go to Parquet file sinks, whose commit log makes every
micro-batch appear exactly once: stopping a job at any point and starting it again with
the same checkpoint neither loses nor repeats a line.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotaflow import schema as S
from quotaflow.functions.numeric import usage_pct
from quotaflow.operators.common import subscribers_on_plans
from quotaflow.operators.usage import heavy_data_condition
from quotaflow.sources import feeds
from quotaflow.sources.landing import WHOLE_FILE_BYTES, lines_of_files


FILES_PER_BATCH = 1000  # files read side by side in one micro-batch


def landed_lines(spark: SparkSession, landing: str, files_per_trigger: int = FILES_PER_BATCH,
                 pattern: str = "*.csv") -> DataFrame:
    """A streaming DataFrame of the lines (file_name, line_no, line, received_at) of CSV files.

    A file above WHOLE_FILE_BYTES stops the stream with an error that names it; load such
    files with ``read_landed_files``.
    """
    too_large = F.raise_error(F.concat(F.col("_metadata.file_name"), F.lit(" is too large to be streamed")))
    files = (spark.readStream.format("text")
             .option("wholetext", "true")
             .option("pathGlobFilter", pattern)
             .option("maxFilesPerTrigger", files_per_trigger)
             .option("maxFileAge", "1000000d")
             .load(landing)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("received_at"),
                     F.when(F.col("_metadata.file_size") > WHOLE_FILE_BYTES, too_large)
                     .otherwise(F.col("value")).alias("value")))
    return lines_of_files(files)


def feed_lines(spark: SparkSession, folder: str,
               files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame of the lines that the Parquet files in ``folder`` hold."""
    return (spark.readStream.schema(S.FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", "1000000d")
            .parquet(folder))


def _append(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(availableNow=True).start())


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_usage_ingest(lines: DataFrame, output: str, rejects: str,
                        checkpoint: str) -> list[StreamingQuery]:
    """Append parsed usage lines to ``output`` and rejected lines to ``rejects``."""
    parsed = feeds.parse_usage_lines(lines)
    return [
        _append(feeds.accepted(parsed, feeds.USAGE_COLUMNS), output, f"{checkpoint}/accepted",
                "usage_ingest"),
        _append(feeds.rejects(parsed), rejects, f"{checkpoint}/rejects", "usage_ingest_rejects"),
    ]


def stream_customer_ingest(lines: DataFrame, output: str, rejects: str,
                           checkpoint: str) -> list[StreamingQuery]:
    """Append parsed customer lines to ``output`` and rejected lines to ``rejects``."""
    parsed = feeds.parse_customer_lines(lines)
    return [
        _append(feeds.accepted(parsed, feeds.CUSTOMER_COLUMNS), output,
                f"{checkpoint}/accepted", "customer_ingest"),
        _append(feeds.rejects(parsed), rejects, f"{checkpoint}/rejects",
                "customer_ingest_rejects"),
    ]


def stream_high_usage_alerts(lines: DataFrame, subscribers: DataFrame, plans: DataFrame,
                             output: str, checkpoint: str,
                             threshold=Decimal("0.75")) -> list[StreamingQuery]:
    """Append an alert for each arriving usage line at or above ``threshold`` of its data.

    Every micro-batch reads the subscribers, so many files share one.
    """
    parsed = feeds.parse_usage_lines(lines)
    usage = feeds.accepted(parsed, feeds.USAGE_COLUMNS)
    members = subscribers_on_plans(subscribers.select("customer_id", "tariff_id"), plans)
    alerts = (usage.join(members, "customer_id")
              .where(heavy_data_condition(threshold))
              .select("file_name", "line_no", "stat_id", "customer_id", "tariff_id",
                      usage_pct("data_usage", "data_limit").alias("data_usage_pct")))
    return [_append(alerts, output, checkpoint, "high_usage_alerts")]


def stream_payment_status_counts(lines: DataFrame, output: str,
                                 checkpoint: str) -> list[StreamingQuery]:
    """Keep running counts of accepted usage lines per status; read with ``status_counts``.

    The counts live in the streaming state.  Each micro-batch writes all of them to a
    folder of its own, so readers always find a complete result, and a repeated
    micro-batch writes the same rows to the same folder.
    """
    counts = (feeds.accepted(feeds.parse_usage_lines(lines), feeds.USAGE_COLUMNS)
              .groupBy("payment_status").agg(F.count("*").alias("record_count")))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return [counts.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_counts)
            .queryName("payment_status_counts")
            .trigger(availableNow=True).start()]


def status_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest counts (payment_status, record_count) written to ``output``."""
    written = spark.read.parquet(output)
    latest = written.agg(F.max("batch").alias("batch"))
    return written.join(F.broadcast(latest), "batch").drop("batch")
