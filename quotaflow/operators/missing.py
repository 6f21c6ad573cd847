"""Customers without a usage record this month.

The usage side is reduced to its distinct customer ids before the shuffle (a fleet
account with millions of rows becomes one id per map task), then matched with an
anti join that sort-merges at any size; it is never forced into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.numeric import pct
from quotaflow.functions.sqltext import pct_of_counts
from quotaflow.operators.common import (customers_with_usage, flag_missing, missing_usage_rows,
                                        plan_dim, subscribers_on_plans)

LISTING = ["customer_id", "name", "city", "signup_date", "tariff_name"]


def customers_missing_usage(subscribers: DataFrame, plans: DataFrame,
                            usage: DataFrame) -> DataFrame:
    """Customers with no usage record, with plan name and fee; by customer."""
    missing = missing_usage_rows(subscribers, usage)
    return (subscribers_on_plans(missing, plans)
            .select(*LISTING, "monthly_fee").orderBy("customer_id"))


def customers_missing_usage_outer(subscribers: DataFrame, plans: DataFrame,
                                  usage: DataFrame) -> DataFrame:
    """The same customers found by keeping those whose outer-joined usage side is empty."""
    present = customers_with_usage(usage).withColumn("_usage_key", F.col("customer_id"))
    joined = subscribers.join(present, "customer_id", "left")
    missing = joined.where(F.col("_usage_key").isNull()).drop("_usage_key")
    return subscribers_on_plans(missing, plans).select(*LISTING).orderBy("customer_id")


def missing_usage_count(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """One row: the number of subscriber rows without a usage record (any plan)."""
    return missing_usage_rows(subscribers, usage).agg(
        F.count("*").alias("missing_record_count"))


def missing_usage_by_city(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Each city's share of all missing customers (not the city's own missing rate)."""
    per_city = (missing_usage_rows(subscribers, usage).groupBy("city")
                .agg(F.count("*").alias("missing_count")))
    return (per_city
            .withColumn("percentage_of_missing",
                        pct("missing_count", F.sum("missing_count").over(Window.partitionBy())))
            .orderBy(F.desc("missing_count"), F.asc_nulls_last("city")))


def missing_usage_rate_by_city(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Each city's own rate of customers without a usage record."""
    per_city = (flag_missing(subscribers, usage).groupBy("city")
                .agg(F.count("*").alias("subscriber_count"),
                     F.count_if("is_missing").alias("missing_count")))
    return (per_city
            .withColumn("missing_rate_pct", pct("missing_count", "subscriber_count"))
            .orderBy(F.desc("missing_rate_pct"), F.asc_nulls_last("city")))


def missing_usage_by_plan(subscribers: DataFrame, plans: DataFrame,
                          usage: DataFrame) -> DataFrame:
    """Per plan: its subscriber rows, how many lack a usage record, and the share."""
    per_plan = (flag_missing(subscribers, usage).groupBy("tariff_id")
                .agg(F.count("*").alias("subscriber_count"),
                     F.count_if("is_missing").alias("missing_count")))
    return (per_plan.join(plan_dim(plans).select("tariff_id", "tariff_name"), "tariff_id")
            .select("tariff_id", "tariff_name", "subscriber_count", "missing_count",
                    pct("missing_count", "subscriber_count").alias("missing_pct"))
            .orderBy("tariff_id"))


_MISSING = """
    SELECT s.* FROM subscribers s
    WHERE NOT EXISTS (SELECT 1 FROM usage_stats u WHERE u.customer_id = s.customer_id)
"""

CUSTOMERS_MISSING_USAGE_SQL = f"""
SELECT m.customer_id, m.name, m.city, m.signup_date, p.name AS tariff_name, p.monthly_fee
FROM ({_MISSING}) m JOIN plans p ON p.tariff_id = m.tariff_id ORDER BY m.customer_id
"""

CUSTOMERS_MISSING_USAGE_OUTER_SQL = f"""
SELECT m.customer_id, m.name, m.city, m.signup_date, p.name AS tariff_name
FROM ({_MISSING}) m JOIN plans p ON p.tariff_id = m.tariff_id ORDER BY m.customer_id
"""

MISSING_USAGE_COUNT_SQL = f"SELECT count(*) AS missing_record_count FROM ({_MISSING})"

MISSING_USAGE_BY_CITY_SQL = f"""
WITH c AS (SELECT city, count(*) AS missing_count FROM ({_MISSING}) GROUP BY city),
t AS (SELECT *, sum(missing_count) OVER () AS total FROM c)
SELECT city, missing_count, {pct_of_counts('missing_count', 'total')} AS percentage_of_missing
FROM t ORDER BY missing_count DESC, city NULLS LAST
"""

_FLAGGED = """
    SELECT s.*, NOT EXISTS (SELECT 1 FROM usage_stats u WHERE u.customer_id = s.customer_id)
           AS is_missing
    FROM subscribers s
"""

MISSING_USAGE_RATE_BY_CITY_SQL = f"""
WITH c AS (SELECT city, count(*) AS subscriber_count,
                  count(*) FILTER (WHERE is_missing) AS missing_count
           FROM ({_FLAGGED}) GROUP BY city)
SELECT city, subscriber_count, missing_count,
       {pct_of_counts('missing_count', 'subscriber_count')} AS missing_rate_pct
FROM c ORDER BY missing_rate_pct DESC, city NULLS LAST
"""

MISSING_USAGE_BY_PLAN_SQL = f"""
WITH c AS (SELECT p.tariff_id, p.name AS tariff_name, count(*) AS subscriber_count,
                  count(*) FILTER (WHERE is_missing) AS missing_count
           FROM ({_FLAGGED}) f JOIN plans p ON p.tariff_id = f.tariff_id
           GROUP BY p.tariff_id, p.name)
SELECT tariff_id, tariff_name, subscriber_count, missing_count,
       {pct_of_counts('missing_count', 'subscriber_count')} AS missing_pct
FROM c ORDER BY tariff_id
"""
