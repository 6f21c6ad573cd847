"""Estimates for very large tables: distinct customers, usage quantiles, missing records.

The first two are mergeable sketches built with partial aggregation, so no task ever
holds more than a sketch: HyperLogLog for distinct counts and Spark's quantile
summaries for percentiles.  Customers without usage are counted in a sample of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.operators.common import joined_usage

HLL_LG_K = 16          # about 0.4% relative error; exact bookkeeping for small counts
MISSING_SAMPLE = 2_000_000   # customers matched exactly to estimate missing records
RAISED_BY = 0.004            # share of all rows added to an estimate from a sample


def approx_distinct_customers_by_plan(subscribers: DataFrame) -> DataFrame:
    """Estimated distinct customers per tariff_id (all plan ids present, known or not)."""
    return (subscribers.where(F.col("tariff_id").isNotNull())
            .groupBy("tariff_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K))
                 .cast("double").alias("approx_customers")))


def approx_data_usage_quantiles(usage: DataFrame, subscribers: DataFrame, plans: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Per plan: exact record count and estimated median and 90th percentile of data used (%)."""
    rows = (joined_usage(usage, subscribers, plans)
            .where((F.col("data_limit") > 0) & F.col("data_usage").isNotNull())
            .select("tariff_id",
                    (F.col("data_usage").cast("double") * 100 / F.col("data_limit").cast("double"))
                    .alias("x")))
    return (rows.groupBy("tariff_id")
            .agg(F.count("*").alias("record_count"),
                 F.percentile_approx("x", [0.5, 0.9], accuracy).alias("_q"))
            .select("tariff_id", "record_count", F.col("_q")[0].alias("p50_data_pct"),
                    F.col("_q")[1].alias("p90_data_pct")))


def approx_missing_usage_count(subscribers: DataFrame, usage: DataFrame,
                               sample: int = MISSING_SAMPLE) -> DataFrame:
    """Estimated subscriber rows whose customer has no usage row.

    About ``sample`` customers, chosen by a hash of their id, are matched exactly with the usage
    rows that have such a hash, and their missing rows are scaled up; with fewer customers the
    count is exact.  A count from a sample is raised by a small share of all rows, so that it
    hardly ever falls short.
    """
    known = subscribers.where(F.col("customer_id").isNotNull())
    sizes = known.agg(F.count("*").alias("_rows"), F.hll_sketch_estimate(
        F.hll_sketch_agg("customer_id", HLL_LG_K)).alias("_ids"))
    limit = sizes.select("_rows", F.least(F.lit(1.0), sample / F.greatest("_ids", F.lit(1))).alias("_share"))

    def chosen(rows: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64("customer_id"), F.lit(1 << 30)) / (1 << 30)
        return (rows.select("customer_id").crossJoin(F.broadcast(limit.select("_share")))
                .where((F.col("_share") == 1) | (place < F.col("_share"))).select("customer_id"))

    missing = chosen(known).join(chosen(usage), "customer_id", "left_anti").agg(F.count("*").alias("_missing"))
    raised = F.when(F.col("_share") < 1, F.col("_rows") * RAISED_BY).otherwise(0)
    return missing.crossJoin(limit).select(
        F.when(F.col("_missing") == 0, 0.0).otherwise(F.col("_missing") / F.col("_share") + raised)
        .alias("approx_missing"))
