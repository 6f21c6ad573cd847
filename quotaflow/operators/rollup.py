"""Totals at several levels in one pass, and one row per customer from all tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.spelling import city_spelling
from quotaflow.operators.history import OUTSTANDING, receivables_ageing, repeat_late_payers


def _shared(column: str) -> Column:
    """The value that all rows of a group hold, or null when they disagree."""
    return F.when((F.min(column) == F.max(column)) & (F.count(column) == F.count("*")), F.min(column))


def revenue_rollup(history: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Fees and data use by month, plan and city, by month and plan, by month, and in all.

    ``level`` is the number of columns that a row is split by, which tells a subtotal from a null
    plan or city.
    """
    cities = (subscribers.withColumn("city", city_spelling("city")).groupBy("customer_id")
              .agg(_shared("city").alias("city")))
    status = F.col("payment_status")
    counts = {"billed": F.count("*"), "paid": F.count_if(status == "PAID"),
              "outstanding": F.count_if(status.isin(*OUTSTANDING))}
    # One row per customer, month and plan first: then a customer with very many records is a few rows.
    short = (history.distinct().withColumn("billing_month", F.trunc("billing_month", "month"))
             .groupBy("customer_id", "billing_month", "tariff_id")
             .agg(F.count("*").alias("records"), F.sum("data_usage").alias("data_used_mb"),
                  *(n.alias(name) for name, n in counts.items())))
    # A customer has one city, so it counts once per month and plan, in its first row of each month
    # for the months, and in its first row of all for the grand total.
    in_order = Window.partitionBy("customer_id").orderBy("billing_month", "tariff_id")
    first, known = F.col("_before").isNull(), F.col("customer_id").isNotNull()
    other_month = ~F.col("_before.billing_month").eqNullSafe(F.col("billing_month"))
    short = (short.withColumn("_before", F.lag(F.struct("billing_month")).over(in_order))
             .withColumns({"_ever": known & first, "_in_month": known & (first | other_month)}))
    keys = ["billing_month", "tariff_id", "city"]
    parts = (short.join(cities, "customer_id", "left").groupBy(*keys).agg(
        F.count("customer_id").alias("_on_plan"), F.count_if("_in_month").alias("_in_month"),
        F.count_if("_ever").alias("_ever"), *(F.sum(c).alias(c) for c in ("records", "data_used_mb", *counts))))
    fee = F.coalesce("monthly_fee", F.lit(0))
    parts = parts.join(plans.select("tariff_id", "monthly_fee"), "tariff_id", "left").withColumns(
        {name: F.col(name).cast("decimal(18,0)") * fee for name in counts})
    level = F.lit(3) - F.expr("grouping(billing_month) + grouping(tariff_id) + grouping(city)")
    totals = parts.groupingSets([keys, keys[:2], keys[:1], []], *keys).agg(
        level.cast("int").alias("level"), F.sum("records").alias("records"),
        *(F.sum(c).alias(c) for c in ("_on_plan", "_in_month", "_ever")),
        *(F.coalesce(F.sum(name), F.lit(0)).cast("decimal(20,2)").alias(name) for name in (*counts, "data_used_mb")))
    customers = F.when(F.col("level") >= 2, F.col("_on_plan")).when(F.col("level") == 1, F.col("_in_month"))
    return totals.where("records > 0").select(
        "level", *keys, customers.otherwise(F.col("_ever")).alias("customers"), "records", *counts, "data_used_mb")


REVENUE_ROLLUP_SQL = """
WITH c AS (
  SELECT customer_id, CASE WHEN count(DISTINCT coalesce(city, '')) = 1 THEN max(city) END AS city
  FROM (SELECT customer_id, nullif(nfc_normalize(upper(trim(city, E' \\t\\n\\r'))), '') AS city FROM subscribers)
  GROUP BY customer_id),
h AS (
  SELECT CAST(date_trunc('month', billing_month) AS DATE) AS month, h.tariff_id, c.city, h.customer_id,
         payment_status AS status, coalesce(data_usage, 0) AS mb, coalesce(monthly_fee, 0) AS fee
  FROM (SELECT DISTINCT * FROM usage_history) h LEFT JOIN c ON c.customer_id = h.customer_id
  LEFT JOIN plans p ON p.tariff_id = h.tariff_id)
SELECT 3 - grouping(month) - grouping(tariff_id) - grouping(city), month, tariff_id, city,
       count(DISTINCT customer_id), count(*), sum(fee), coalesce(sum(fee) FILTER (status = 'PAID'), 0),
       coalesce(sum(fee) FILTER (status IN ('UNPAID', 'LATE')), 0), sum(mb)
FROM h GROUP BY GROUPING SETS ((month, tariff_id, city), (month, tariff_id), (month), ())
HAVING count(*) > 0
"""


def customer_profile(subscribers: DataFrame, versions: DataFrame, history: DataFrame,
                     plans: DataFrame) -> DataFrame:
    """One row per customer: plan, plan changes, average monthly use and what is owed."""
    customers = subscribers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date"), _shared("tariff_id").alias("tariff_id"))
    in_order = Window.partitionBy("customer_id").orderBy("recorded_at", "version_id")
    before = F.lag(F.struct("tariff_id")).over(in_order)
    changes = (versions.select("customer_id", "tariff_id", before.alias("before")).groupBy("customer_id")
               .agg(F.count_if(F.col("before").isNotNull() & ~F.col("before.tariff_id").eqNullSafe(
                   F.col("tariff_id"))).alias("plan_changes")))
    averages = {"data_mb_per_month": "data_usage", "minutes_per_month": "minute_usage",
                "messages_per_month": "sms_usage"}
    months = (history.distinct().groupBy("customer_id", F.trunc("billing_month", "month")).agg(
        *(F.sum(F.when(F.col(used) >= 0, F.col(used))).alias(name) for name, used in averages.items()))
        .groupBy("customer_id").agg(F.count("*").cast("int").alias("active_months"), *(
            F.coalesce(F.sum(name), F.lit(0)).cast("decimal(20,2)").alias(name) for name in averages)))
    owed_months = repeat_late_payers(history, 1).select("customer_id", "outstanding_months")
    owed = receivables_ageing(history, plans).select("customer_id", "owed_total")
    out = customers
    for part in (changes, months, owed_months, owed):
        out = out.join(part, "customer_id", "left")
    zeros = {c: 0 for c in ("plan_changes", "active_months", "outstanding_months", "owed_total")}
    return out.fillna(zeros).select(
        "customer_id", "signup_date", "tariff_id", "plan_changes", "active_months",
        *(F.round(F.try_divide(name, "active_months"), 2).cast("decimal(20,2)").alias(name) for name in averages),
        "outstanding_months", F.col("owed_total").cast("decimal(18,2)").alias("owed_total"))


CUSTOMER_PROFILE_SQL = """
WITH s AS (
  SELECT customer_id, min(signup_date) AS signup_date,
         CASE WHEN count(DISTINCT coalesce(tariff_id, -1)) = 1 THEN max(tariff_id) END AS tariff_id
  FROM subscribers GROUP BY customer_id),
v AS (
  SELECT customer_id, count(*) FILTER (n > 1 AND before IS DISTINCT FROM tariff_id) AS changes
  FROM (SELECT *, row_number() OVER w AS n, lag(tariff_id) OVER w AS before FROM subscriber_versions
        WINDOW w AS (PARTITION BY customer_id ORDER BY recorded_at, version_id))
  GROUP BY customer_id),
h AS (SELECT DISTINCT * FROM usage_history),
u AS (
  SELECT customer_id, count(DISTINCT date_trunc('month', billing_month)) AS months,
         coalesce(sum(data_usage) FILTER (data_usage >= 0), 0) * 100 AS mb,
         coalesce(sum(minute_usage) FILTER (minute_usage >= 0), 0) * 100 AS minutes,
         coalesce(sum(sms_usage) FILTER (sms_usage >= 0), 0) * 100 AS messages
  FROM h GROUP BY customer_id),
o AS (
  SELECT customer_id, count(DISTINCT date_trunc('month', billing_month)) AS months, sum(monthly_fee) AS owed
  FROM h LEFT JOIN plans p ON p.tariff_id = h.tariff_id
  WHERE payment_status IN ('UNPAID', 'LATE') GROUP BY customer_id)
SELECT s.customer_id, signup_date, tariff_id, coalesce(changes, 0), coalesce(u.months, 0),
       (2 * mb::HUGEINT + u.months) // (2 * u.months) / 100, (2 * minutes::HUGEINT + u.months) // (2 * u.months) / 100,
       (2 * messages::HUGEINT + u.months) // (2 * u.months) / 100, coalesce(o.months, 0), coalesce(owed, 0)
FROM s LEFT JOIN v USING (customer_id) LEFT JOIN u USING (customer_id) LEFT JOIN o USING (customer_id)
"""
