"""Reading the published tables and the landing feeds from a folder of Parquet files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotaflow import schema as S


class Tables(NamedTuple):
    plans: DataFrame
    subscribers: DataFrame
    usage: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``{folder}/{name}.parquet``, projected to its declared columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    declared = S.SCHEMAS.get(name)
    if declared is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
    return df


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """plans, subscribers and usage_stats from ``folder``."""
    return Tables(
        read_table(spark, folder, S.PLANS),
        read_table(spark, folder, S.SUBSCRIBERS),
        read_table(spark, folder, S.USAGE_STATS),
    )


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landing feed table (file_name, line_no, line, received_at) from ``folder``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in S.FEED_SCHEMA.fields])
