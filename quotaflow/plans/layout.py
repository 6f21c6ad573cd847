"""Ordering published tables for their frequent filters and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaflow import schema as S
from quotaflow.plans.catalog import table_inventory
from quotaflow.plans.publish import publish

# The key comes last: it tells rows apart, so that a city or an account with very many rows
# is still spread over several files.
LAYOUTS = {
    S.SUBSCRIBERS: ["tariff_id", "signup_date", "city", "customer_id"],
    S.USAGE_STATS: ["payment_status", "customer_id", "stat_id"],
}


def ordered_for_filters(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows split into ranges of ``columns`` and sorted within them.

    Each file then covers a narrow range, and filters on the leading columns skip the other
    files and row groups by their statistics.  One task writes one file.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def write_clustered_tables(spark: SparkSession, namespace: str, subscribers: DataFrame,
                           usage: DataFrame) -> DataFrame:
    """Rewrite subscribers and usage_stats in their layout; returns the inventory.

    The inputs may be the published tables themselves.
    """
    for table, df in ((S.SUBSCRIBERS, subscribers), (S.USAGE_STATS, usage)):
        publish(ordered_for_filters(df, LAYOUTS[table]), namespace, table, layout=LAYOUTS[table])
    return table_inventory(spark, namespace)
