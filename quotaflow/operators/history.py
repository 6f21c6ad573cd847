"""Reports over closed months, saved subscriber versions and the arrival of usage files.

A billing month may be stored as any of its days.  Repeated rows of the usage history are
one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.numeric import pct_exact

OUTSTANDING = ("UNPAID", "LATE")  # payment statuses of a month that is still owed


def _month() -> Column:
    """First day of the record's billing month."""
    return F.trunc("billing_month", "month")


def _month_number(month: Column | str) -> Column:
    return F.year(month) * 12 + F.month(month)


def receivables_ageing(history: DataFrame, plans: DataFrame) -> DataFrame:
    """What each customer owes from closed months, by age in months of the latest month."""
    latest = history.agg(F.max("billing_month").alias("_latest"))
    owed = (history.where(F.col("payment_status").isin(*OUTSTANDING)).distinct()
            .join(plans.select("tariff_id", "monthly_fee"), "tariff_id")
            .crossJoin(F.broadcast(latest))
            .withColumn("_age", _month_number("_latest") - _month_number("billing_month")))

    def fees(condition: Column) -> Column:
        fee = F.when(condition, F.col("monthly_fee")).otherwise(0)
        return F.sum(fee).cast("decimal(18,2)")

    return owed.groupBy("customer_id").agg(
        F.count("*").alias("outstanding_records"),
        *[fees(F.col("_age") == age).alias(f"owed_age_{age}") for age in range(3)],
        fees(F.col("_age") > 2).alias("owed_older"), fees(F.lit(True)).alias("owed_total"))


RECEIVABLES_AGEING_SQL = """
WITH owed AS (
  SELECT h.customer_id, p.monthly_fee AS fee,
         datediff('month', h.billing_month,
                  (SELECT max(billing_month) FROM usage_history)) AS age
  FROM (SELECT DISTINCT * FROM usage_history) h JOIN plans p ON p.tariff_id = h.tariff_id
  WHERE h.payment_status IN ('UNPAID', 'LATE'))
SELECT customer_id, count(*), coalesce(sum(fee) FILTER (age = 0), 0),
       coalesce(sum(fee) FILTER (age = 1), 0), coalesce(sum(fee) FILTER (age = 2), 0),
       coalesce(sum(fee) FILTER (age >= 3), 0), sum(fee)
FROM owed GROUP BY customer_id
"""


def usage_trends_by_plan(history: DataFrame) -> DataFrame:
    """Customers, records and usage per month and plan, with the change in data use.

    The change is null when the plan has no data use in the month directly before.
    """
    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    months = (history.distinct().groupBy(_month().alias("billing_month"), "tariff_id").agg(
        F.countDistinct("customer_id").alias("customers"), F.count("*").alias("records"),
        total("data_usage", "decimal(20,2)").alias("data_used_mb"),
        total("minute_usage", "bigint").alias("minutes_used"),
        total("sms_usage", "bigint").alias("messages_sent")))
    by_plan = Window.partitionBy("tariff_id").orderBy("billing_month")
    follows = F.lag("billing_month").over(by_plan) == F.add_months("billing_month", -1)
    before = F.lag("data_used_mb").over(by_plan)
    change = pct_exact(F.col("data_used_mb") - before, F.when(follows, before))
    return months.withColumn("data_change_pct", change.cast("decimal(24,2)"))


USAGE_TRENDS_BY_PLAN_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', billing_month) AS DATE) AS month, tariff_id,
         count(DISTINCT customer_id) AS customers, count(*) AS records,
         coalesce(sum(data_usage), 0) AS mb, coalesce(sum(minute_usage), 0) AS minutes,
         coalesce(sum(sms_usage), 0) AS messages
  FROM (SELECT DISTINCT * FROM usage_history) GROUP BY ALL),
c AS (
  SELECT m.*, CAST((m.mb - b.mb) * 100 AS HUGEINT) * 10000 AS part,
         CAST(b.mb * 100 AS HUGEINT) AS base
  FROM m LEFT JOIN m b ON b.tariff_id IS NOT DISTINCT FROM m.tariff_id
                      AND b.month = m.month - INTERVAL 1 MONTH AND b.mb > 0)
SELECT month, tariff_id, customers, records, mb, minutes, messages,
       CAST(sign(part) * ((2 * abs(part) + base) // (2 * base)) AS DECIMAL(24,2)) / 100
FROM c
"""


def repeat_late_payers(history: DataFrame, min_months: int = 2) -> DataFrame:
    """Customers who owe at least ``min_months`` months, with their longest unbroken run."""
    months = (history.where(F.col("payment_status").isin(*OUTSTANDING))
              .select("customer_id", _month().alias("month")).distinct())
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
    # Months that follow each other keep the same distance to their position.
    runs = (months.withColumn("_run", _month_number("month") - position)
            .groupBy("customer_id", "_run")
            .agg(F.count("*").alias("length"), F.min("month").alias("first"),
                 F.max("month").alias("last")))
    return (runs.groupBy("customer_id")
            .agg(F.sum("length").cast("int").alias("outstanding_months"),
                 F.max("length").cast("int").alias("longest_run"),
                 F.min("first").alias("first_month"), F.max("last").alias("last_month"))
            .where(F.col("outstanding_months") >= min_months))


REPEAT_LATE_PAYERS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', billing_month) AS DATE) AS month
  FROM usage_history WHERE payment_status IN ('UNPAID', 'LATE')),
run AS (
  SELECT customer_id, month, 1 AS length FROM m
  UNION ALL
  SELECT m.customer_id, m.month, run.length + 1 FROM run
  JOIN m ON m.customer_id = run.customer_id AND m.month = run.month + INTERVAL 1 MONTH)
SELECT customer_id, count(DISTINCT month), max(length), min(month), max(month)
FROM run GROUP BY customer_id HAVING count(DISTINCT month) >= 2
"""


def plan_change_candidates(versions: DataFrame, plans: DataFrame) -> DataFrame:
    """Saved versions that changed only the customer's plan, with the fee difference.

    Customers whose versions also differ in name, city or signup date are left out.
    """
    customer = Window.partitionBy("customer_id")
    in_order = customer.orderBy("recorded_at", "version_id")
    same = F.lit(True)
    for column in ("name", "city", "signup_date"):
        present = F.count(column).over(customer)
        same &= (present == 0) | ((present == F.count("*").over(customer))
                                  & (F.min(column).over(customer) == F.max(column).over(customer)))
    changes = (versions.select("*", same.alias("_same"),
                               F.lag("tariff_id").over(in_order).alias("old_tariff_id"),
                               F.row_number().over(in_order).alias("_position"))
               .where(F.col("_same") & (F.col("_position") > 1)
                      & ~F.col("tariff_id").eqNullSafe(F.col("old_tariff_id")))
               .withColumnRenamed("tariff_id", "new_tariff_id"))
    for side in ("old", "new"):
        fees = plans.select(F.col("tariff_id").alias(f"{side}_tariff_id"),
                            F.col("monthly_fee").alias(f"_{side}_fee"))
        changes = changes.join(fees, f"{side}_tariff_id", "left")
    return changes.select("version_id", "customer_id", F.col("recorded_at").alias("changed_at"),
                          "old_tariff_id", "new_tariff_id",
                          (F.col("_new_fee") - F.col("_old_fee")).cast("decimal(9,2)")
                          .alias("fee_difference"))


PLAN_CHANGE_CANDIDATES_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY recorded_at, version_id) AS n
  FROM subscriber_versions),
steady AS (
  SELECT customer_id FROM v GROUP BY customer_id
  HAVING count(DISTINCT struct_pack(a := name, b := city, c := signup_date)) = 1)
SELECT b.version_id, b.customer_id, b.recorded_at, a.tariff_id, b.tariff_id,
       q.monthly_fee - p.monthly_fee
FROM v a JOIN v b ON b.customer_id = a.customer_id AND b.n = a.n + 1
LEFT JOIN plans p ON p.tariff_id = a.tariff_id LEFT JOIN plans q ON q.tariff_id = b.tariff_id
WHERE a.tariff_id IS DISTINCT FROM b.tariff_id AND b.customer_id IN (FROM steady)
"""


def usage_feed_late_files(usage_feed: DataFrame) -> DataFrame:
    """Files that landed after files with a greater name, and how late they were.

    Of two landing times, the earlier one has a 0 at the highest bit in which they differ.
    So each file is placed once per bit, among the files that share the higher bits; those
    with a greater name and a 0, counted for a file with a 1, are the files ahead of it.
    Running counts find them without pairing files.
    """
    bits = 62  # microseconds since 1970, moved up to be positive
    files = usage_feed.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    time = F.unix_micros("received_at") + F.lit(1 << (bits - 1))
    placed = (files.withColumn("_time", time)
              .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))))
              .withColumn("_prefix", F.expr("shiftright(_time, _bit)")))
    greater = (Window.partitionBy("_bit", F.expr("shiftright(_prefix, 1)"))
               .orderBy(F.desc("file_name")).rowsBetween(Window.unboundedPreceding, -1))
    later = F.col("_prefix") % 2 == 1
    earlier = F.when(~later, F.col("received_at"))
    ahead = placed.select("file_name", "received_at", later.alias("_later"),
                          F.count(earlier).over(greater).alias("_ahead"),
                          F.min(earlier).over(greater).alias("_first"))
    late = (ahead.where(F.col("_later") & (F.col("_ahead") > 0))
            .groupBy("file_name", "received_at")
            .agg(F.sum("_ahead").alias("files_ahead"), F.min("_first").alias("first_ahead_at")))
    return late.withColumn("late_seconds", F.expr(
        "(unix_micros(received_at) - unix_micros(first_ahead_at)) div 1000000"))


USAGE_FEED_LATE_FILES_SQL = """
WITH f AS (SELECT file_name, max(received_at) AS t FROM usage_feed GROUP BY file_name)
SELECT a.file_name, a.t, count(*), min(b.t), (epoch_us(a.t) - epoch_us(min(b.t))) // 1000000
FROM f a JOIN f b ON b.file_name > a.file_name AND b.t < a.t GROUP BY a.file_name, a.t
"""
