"""Connected components of a link table, by repeated star contraction.

Every pass links each node to the smallest node in its neighbourhood, first for the larger
and then for the smaller neighbours, so paths shrink quickly to stars whose centre is the
component's smallest node.  Links stay in tables; only two checksums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.session import scratch_path


def with_group_value(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``groups`` (one row per key) such that a very common key can be split.

    ``groups`` usually comes from an aggregate on the same key.  The second, derived key makes
    the join shuffle both sides itself, which adaptive execution needs to split a hot key.
    """
    part = F.xxhash64(key)
    return (rows.withColumn("_part", part)
            .join(groups.withColumn("_part", part), ["_part", key]).drop("_part"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (with_group_value(both, centre, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` must point from the larger node ``a`` to the smaller node ``b``."""
    centre = links.groupBy("a").agg(F.min("b").alias("low"))
    side = (with_group_value(links, centre, "a").where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return side.union(centre.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a bigint, b bigint) that is not its own root.

    The root is the component's smallest node.  Links may repeat, point either way or join
    a node to itself; no links give no rows.
    """
    spark = links.sparkSession
    a, b = F.greatest("a", "b"), F.least("a", "b")
    current, before = links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct(), None
    while True:
        path = scratch_path(spark, "component-links")
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        current = _small_star(_large_star(current))
