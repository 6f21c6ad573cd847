"""How much of each plan's data its heaviest customers use, with every customer counted exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.numeric import pct_exact
from quotaflow.session import stored


def usage_concentration(history: DataFrame, percents: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """Per plan its customers, their data use, and the share of the heaviest ``percents`` of them.

    Customers are sorted by plan and use in ranges that many tasks share, also within one plan.
    Counts and sums of whole ranges say in which range each group of heaviest customers ends, and
    only those ranges are looked at row by row.
    """
    used = F.when(F.col("data_usage") > 0, F.col("data_usage")).otherwise(0)
    customers = (history.distinct().groupBy("tariff_id", "customer_id")
                 .agg(F.sum(used).cast("decimal(20,2)").alias("used")))
    ranges = stored(customers.repartitionByRange("tariff_id", F.desc("used"), "customer_id")
                    .withColumn("range", F.spark_partition_id()), "sorted-usage")

    plan = Window.partitionBy("tariff_id")
    earlier = plan.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("tariff_id", "range").agg(F.count("*").alias("n"), F.sum("used").alias("sum"))
    places = totals.select(
        "tariff_id", "range", "n", "sum", F.sum("n").over(plan).alias("customers"),
        F.sum("sum").over(plan).cast("decimal(20,2)").alias("data_used_mb"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # How many customers of each range are among the heaviest.
    wanted = F.expr("(customers * percent + 99) div 100 - before")
    places = stored(places.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
                    .withColumn("taken", F.greatest(F.lit(0), F.least("n", wanted))), "usage-ranges")

    cut = places.where("taken > 0 AND taken < n").select("tariff_id", "range", "percent", "taken")
    rank = F.row_number().over(Window.partitionBy("range", "tariff_id").orderBy(F.desc("used")))
    rows = (ranges.join(cut.select("range").distinct(), "range", "left_semi")
            .select("range", "tariff_id", "used", rank.alias("rank")))
    partly = (rows.alias("r").join(cut.alias("c"), F.expr(
        "r.range = c.range AND r.tariff_id <=> c.tariff_id AND r.rank <= c.taken"))
        .select("r.tariff_id", "c.percent", "r.used"))
    wholly = places.where("taken = n").select("tariff_id", "percent", F.col("sum").alias("used"))
    top = wholly.union(partly).groupBy("tariff_id", "percent").agg(F.sum("used").alias("top"))

    plans = places.select("tariff_id", "customers", "data_used_mb", "percent").distinct()
    shares = plans.alias("p").join(top.alias("t"), F.expr("p.tariff_id <=> t.tariff_id AND p.percent = t.percent"))
    share = pct_exact("top", "data_used_mb").cast("decimal(5,2)")
    return (shares.groupBy("p.tariff_id", "customers", "data_used_mb")
            .agg(*(F.max(F.when(F.col("p.percent") == p, share)).alias(f"top_{p}_pct") for p in percents)))


USAGE_CONCENTRATION_SQL = """
WITH c AS (
  SELECT tariff_id, customer_id, sum(greatest(coalesce(data_usage, 0), 0)) AS used
  FROM (SELECT DISTINCT * FROM usage_history) GROUP BY tariff_id, customer_id),
r AS (
  SELECT tariff_id, CAST(used * 100 AS HUGEINT) AS used, count(*) OVER p AS n,
         row_number() OVER (p ORDER BY used DESC) AS place
  FROM c WINDOW p AS (PARTITION BY tariff_id)),
t AS (
  SELECT tariff_id, count(*) AS customers, sum(used)::HUGEINT AS used,
         (sum(used) FILTER (place <= (n + 99) // 100))::HUGEINT AS a,
         (sum(used) FILTER (place <= (5 * n + 99) // 100))::HUGEINT AS b,
         (sum(used) FILTER (place <= (10 * n + 99) // 100))::HUGEINT AS c
  FROM r GROUP BY tariff_id)
SELECT tariff_id, customers, used / 100, (20000 * a + used) // (2 * nullif(used, 0)) / 100,
       (20000 * b + used) // (2 * nullif(used, 0)) / 100, (20000 * c + used) // (2 * nullif(used, 0)) / 100
FROM t
"""
