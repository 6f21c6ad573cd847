"""Payment status reports over usage records.

Statuses are compared exactly as stored: 'unpaid' or ' UNPAID ' is not UNPAID, and
a null status is its own group.  Reports that only count rows reduce usage to one
row per (customer, status) with a count before the join, so a fleet account with a
huge number of records is collapsed map-side instead of shuffled row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.numeric import pct
from quotaflow.functions.sqltext import JOINED_USAGE, pct_of_counts
from quotaflow.operators.common import joined_usage, subscribers_on_plans

OUTSTANDING = ("UNPAID", "LATE")
CUSTOMER_PAYMENT = ["customer_id", "name", "city", "tariff_name", "monthly_fee", "payment_status"]


def status_counts_per_customer(usage: DataFrame) -> DataFrame:
    """Usage rows counted per (customer_id, payment_status) as ``n``."""
    return usage.groupBy("customer_id", "payment_status").agg(F.count("*").alias("n"))


def unpaid_customers(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers whose usage record is exactly UNPAID, most expensive plans first."""
    return outstanding_customers(usage, subscribers, plans, ["UNPAID"]).orderBy(
        F.desc("monthly_fee"), "customer_id")


def outstanding_customers(usage: DataFrame, subscribers: DataFrame, plans: DataFrame,
                          statuses: Sequence[str] = OUTSTANDING) -> DataFrame:
    """Customers whose usage record has one of ``statuses``; by status, fee desc, customer."""
    chosen = usage.where(F.col("payment_status").isin(list(statuses)))
    return (joined_usage(chosen, subscribers, plans)
            .select(*CUSTOMER_PAYMENT)
            .orderBy("payment_status", F.desc("monthly_fee"), "customer_id"))


def unpaid_count(usage: DataFrame) -> DataFrame:
    """One row: usage records marked exactly UNPAID (no join)."""
    return usage.agg(F.count_if(F.col("payment_status") == "UNPAID")
                     .alias("unpaid_customer_count"))


def payment_status_breakdown(usage: DataFrame) -> DataFrame:
    """The overall mix of payment statuses across all usage records."""
    counts = usage.groupBy("payment_status").agg(F.count("*").alias("status_count"))
    return (counts
            .withColumn("percentage_share",
                        pct("status_count", F.sum("status_count").over(Window.partitionBy())))
            .orderBy(F.desc("status_count"), F.asc_nulls_last("payment_status")))


def payment_status_by_plan(usage: DataFrame, subscribers: DataFrame,
                           plans: DataFrame) -> DataFrame:
    """Usage rows per plan name, fee and status with shares within the plan name and of all."""
    rows = subscribers_on_plans(
        status_counts_per_customer(usage).join(
            subscribers.select("customer_id", "tariff_id"), "customer_id"),
        plans)
    counts = (rows.groupBy("tariff_name", "monthly_fee", "payment_status")
              .agg(F.sum("n").alias("status_count")))
    per_name = Window.partitionBy("tariff_name")
    return (counts
            .withColumn("tariff_total", F.sum("status_count").over(per_name))
            .withColumn("pct_within_tariff", pct("status_count", "tariff_total"))
            .withColumn("pct_of_all_records",
                        pct("status_count", F.sum("status_count").over(Window.partitionBy())))
            .select("tariff_name", "monthly_fee", "payment_status", "status_count",
                    "pct_within_tariff", "pct_of_all_records", "tariff_total")
            .orderBy(F.desc("monthly_fee"), F.asc_nulls_last("payment_status")))


def payment_status_matrix(usage: DataFrame, subscribers: DataFrame,
                          plans: DataFrame) -> DataFrame:
    """The status-by-plan shares as one row per plan name and fee."""
    by_plan = payment_status_by_plan(usage, subscribers, plans)

    def share(status: str):
        return F.coalesce(F.max(F.when(F.col("payment_status") == status,
                                       F.col("pct_within_tariff"))),
                          F.lit(0).cast("decimal(12,2)"))

    return (by_plan.groupBy("tariff_name", "monthly_fee")
            .agg(share("PAID").alias("paid_pct"), share("LATE").alias("late_pct"),
                 share("UNPAID").alias("unpaid_pct"), F.max("tariff_total").alias("tariff_total"))
            .orderBy(F.desc("monthly_fee"), "tariff_name"))


def outstanding_fees_by_plan(usage: DataFrame, subscribers: DataFrame,
                             plans: DataFrame) -> DataFrame:
    """Per plan: unpaid and late records and the monthly fees they carry."""
    rows = subscribers_on_plans(
        status_counts_per_customer(usage).join(
            subscribers.select("customer_id", "tariff_id"), "customer_id"),
        plans)
    status = F.col("payment_status")
    owed = F.when(status.isin(*OUTSTANDING), F.col("n").cast("decimal(18,0)") * F.col("monthly_fee"))
    return (rows.groupBy("tariff_id", "tariff_name")
            .agg(F.sum(F.when(status == "UNPAID", F.col("n")).otherwise(0)).cast("bigint")
                 .alias("unpaid_records"),
                 F.sum(F.when(status == "LATE", F.col("n")).otherwise(0)).cast("bigint")
                 .alias("late_records"),
                 F.coalesce(F.sum(owed), F.lit(0)).cast("decimal(18,2)").alias("fees_outstanding"))
            .orderBy(F.desc("fees_outstanding"), "tariff_id"))


def payment_status_by_city(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """The payment status mix of each city's usage rows."""
    rows = status_counts_per_customer(usage).join(
        subscribers.select("customer_id", "city"), "customer_id")
    counts = rows.groupBy("city", "payment_status").agg(F.sum("n").alias("status_count"))
    return (counts
            .withColumn("pct_of_city",
                        pct("status_count", F.sum("status_count").over(Window.partitionBy("city"))))
            .orderBy(F.asc_nulls_last("city"), F.asc_nulls_last("payment_status")))


UNPAID_CUSTOMERS_SQL = f"""
SELECT customer_id, name, city, tariff_name, monthly_fee, payment_status
FROM ({JOINED_USAGE}) WHERE payment_status = 'UNPAID'
ORDER BY monthly_fee DESC, customer_id
"""

OUTSTANDING_CUSTOMERS_SQL = f"""
SELECT customer_id, name, city, tariff_name, monthly_fee, payment_status
FROM ({JOINED_USAGE}) WHERE payment_status IN ('UNPAID', 'LATE')
ORDER BY payment_status, monthly_fee DESC, customer_id
"""

UNPAID_COUNT_SQL = """
SELECT count(*) FILTER (WHERE payment_status = 'UNPAID') AS unpaid_customer_count
FROM usage_stats
"""

PAYMENT_STATUS_BREAKDOWN_SQL = f"""
WITH c AS (SELECT payment_status, count(*) AS status_count FROM usage_stats GROUP BY 1),
t AS (SELECT *, sum(status_count) OVER () AS total FROM c)
SELECT payment_status, status_count,
       {pct_of_counts('status_count', 'total')} AS percentage_share
FROM t ORDER BY status_count DESC, payment_status NULLS LAST
"""

PAYMENT_STATUS_BY_PLAN_SQL = f"""
WITH c AS (SELECT tariff_name, monthly_fee, payment_status, count(*) AS status_count
           FROM ({JOINED_USAGE}) GROUP BY 1, 2, 3),
t AS (SELECT *, sum(status_count) OVER (PARTITION BY tariff_name) AS tariff_total,
             sum(status_count) OVER () AS total FROM c)
SELECT tariff_name, monthly_fee, payment_status, status_count,
       {pct_of_counts('status_count', 'tariff_total')} AS pct_within_tariff,
       {pct_of_counts('status_count', 'total')} AS pct_of_all_records,
       CAST(tariff_total AS BIGINT) AS tariff_total
FROM t ORDER BY monthly_fee DESC, payment_status NULLS LAST
"""

PAYMENT_STATUS_MATRIX_SQL = f"""
WITH b AS ({PAYMENT_STATUS_BY_PLAN_SQL})
SELECT tariff_name, monthly_fee,
       coalesce(max(pct_within_tariff) FILTER (WHERE payment_status = 'PAID'), 0) AS paid_pct,
       coalesce(max(pct_within_tariff) FILTER (WHERE payment_status = 'LATE'), 0) AS late_pct,
       coalesce(max(pct_within_tariff) FILTER (WHERE payment_status = 'UNPAID'), 0) AS unpaid_pct,
       max(tariff_total) AS tariff_total
FROM b GROUP BY tariff_name, monthly_fee ORDER BY monthly_fee DESC, tariff_name
"""

OUTSTANDING_FEES_BY_PLAN_SQL = f"""
SELECT tariff_id, tariff_name,
       count(*) FILTER (WHERE payment_status = 'UNPAID') AS unpaid_records,
       count(*) FILTER (WHERE payment_status = 'LATE') AS late_records,
       CAST(coalesce(sum(monthly_fee) FILTER (WHERE payment_status IN ('UNPAID', 'LATE')), 0)
            AS DECIMAL(18,2)) AS fees_outstanding
FROM ({JOINED_USAGE}) GROUP BY tariff_id, tariff_name
ORDER BY fees_outstanding DESC, tariff_id
"""

PAYMENT_STATUS_BY_CITY_SQL = f"""
WITH c AS (SELECT s.city, u.payment_status, count(*) AS status_count
           FROM usage_stats u JOIN subscribers s ON s.customer_id = u.customer_id
           GROUP BY 1, 2),
t AS (SELECT *, sum(status_count) OVER (PARTITION BY city) AS total FROM c)
SELECT city, payment_status, status_count,
       {pct_of_counts('status_count', 'total')} AS pct_of_city
FROM t ORDER BY city NULLS LAST, payment_status NULLS LAST
"""
