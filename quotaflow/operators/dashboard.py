"""The per-plan-name dashboard and its cross-check against the single reports.

The dashboard keeps customers without usage.  Instead of an outer join whose usage
side may be heavily skewed (a left outer join cannot split its right side), it is
assembled from two aggregates joined on the plan name, each a handful of rows:
customers per name, and counts over the inner join of usage with subscribers (which
adaptive execution can split).  Distinct customers are counted by grouping on
(name, customer) first, so no Expand is needed.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.operators.common import joined_usage, subscribers_on_plans
from quotaflow.operators.missing import customers_missing_usage
from quotaflow.operators.payments import payment_status_by_plan
from quotaflow.operators.usage import (exhausted_all_limits, exhausted_condition, heavy_data_condition,
                                       high_data_usage)

DASHBOARD_COLUMNS = ["tariff_name", "total_customers", "customers_with_stats", "missing_stats",
                     "paid_count", "unpaid_count", "late_count", "at_75pct_data",
                     "all_limits_exhausted"]


def _distinct_customers(rows: DataFrame, alias: str) -> DataFrame:
    return (rows.where(F.col("customer_id").isNotNull())
            .select("tariff_name", "customer_id").distinct()
            .groupBy("tariff_name").agg(F.count("*").alias(alias)))


def plan_dashboard(plans: DataFrame, subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """One row per plan name: customers, with usage, missing, statuses, heavy and exhausted users."""
    members = subscribers_on_plans(subscribers.select("customer_id", "tariff_id"), plans)
    names = members.select("tariff_name").distinct()
    total = _distinct_customers(members, "total_customers")
    status = F.col("payment_status")
    figures = {"paid_count": status == "PAID", "unpaid_count": status == "UNPAID",
               "late_count": status == "LATE", "at_75pct_data": heavy_data_condition(Decimal("0.75")),
               "all_limits_exhausted": exhausted_condition()}
    # Counted per customer first: each one is then a row, and the join is read once.
    counts = (joined_usage(usage, subscribers, plans).groupBy("tariff_name", "customer_id")
              .agg(*(F.count_if(c).alias(name) for name, c in figures.items()))
              .groupBy("tariff_name").agg(F.count("customer_id").alias("customers_with_stats"),
                                          *(F.sum(name).alias(name) for name in figures)))
    out = names.join(total, "tariff_name", "left").join(counts, "tariff_name", "left")
    zero = F.lit(0).cast("bigint")
    counted = [c for c in DASHBOARD_COLUMNS[1:] if c != "missing_stats"]
    return (out.select("tariff_name", *[F.coalesce(F.col(c), zero).alias(c) for c in counted])
            .withColumn("missing_stats", F.col("total_customers") - F.col("customers_with_stats"))
            .select(*DASHBOARD_COLUMNS)
            .orderBy("tariff_name"))


def report_cross_check(plans: DataFrame, subscribers: DataFrame, usage: DataFrame,
                       dash: DataFrame | None = None) -> DataFrame:
    """Every figure of the dashboard ``dash`` that disagrees with the report it summarises.

    The reports are those that users read: customers without usage, statuses by plan, heavy
    data use and used-up allowances.  Output: tariff_name, figure, dashboard_value,
    report_value, one row per figure that differs (including figures one side lacks).
    """
    def rows(report: DataFrame, alias: str) -> DataFrame:
        return report.groupBy("tariff_name").agg(F.count("*").alias(alias))

    statuses = (payment_status_by_plan(usage, subscribers, plans)
                .groupBy("tariff_name")
                .agg(*[F.sum(F.when(F.col("payment_status") == s, F.col("status_count"))
                             .otherwise(0)).alias(f"{s.lower()}_count")
                       for s in ("PAID", "UNPAID", "LATE")]))
    parts = [
        _distinct_customers(subscribers_on_plans(subscribers, plans), "total_customers"),
        _distinct_customers(joined_usage(usage, subscribers, plans), "customers_with_stats"),
        _distinct_customers(customers_missing_usage(subscribers, plans, usage), "missing_stats"),
        statuses,
        rows(high_data_usage(usage, subscribers, plans, Decimal("0.75")), "at_75pct_data"),
        rows(exhausted_all_limits(usage, subscribers, plans), "all_limits_exhausted"),
    ]
    reports = reduce(lambda a, b: a.join(b, "tariff_name", "full"), parts)
    figures = DASHBOARD_COLUMNS[1:]

    def long(df: DataFrame, value: str) -> DataFrame:
        pairs = ", ".join(f"'{f}', CAST(coalesce({f}, 0) AS BIGINT)" for f in figures)
        return df.selectExpr("tariff_name", f"stack({len(figures)}, {pairs}) AS (figure, {value})")

    dash = plan_dashboard(plans, subscribers, usage) if dash is None else dash
    both = long(dash, "dashboard_value").join(long(reports, "report_value"),
                                              ["tariff_name", "figure"], "full")
    return (both.where(~F.col("dashboard_value").eqNullSafe(F.col("report_value")))
            .orderBy("tariff_name", "figure"))


PLAN_DASHBOARD_SQL = """
WITH r AS (SELECT p.name AS tariff_name, s.customer_id, p.data_limit, p.minute_limit,
                  p.sms_limit, u.customer_id AS u_customer, u.data_usage, u.minute_usage,
                  u.sms_usage, u.payment_status
           FROM plans p JOIN subscribers s ON s.tariff_id = p.tariff_id
           LEFT JOIN usage_stats u ON u.customer_id = s.customer_id)
SELECT tariff_name,
       count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT u_customer) AS customers_with_stats,
       count(DISTINCT customer_id) - count(DISTINCT u_customer) AS missing_stats,
       count(*) FILTER (WHERE payment_status = 'PAID') AS paid_count,
       count(*) FILTER (WHERE payment_status = 'UNPAID') AS unpaid_count,
       count(*) FILTER (WHERE payment_status = 'LATE') AS late_count,
       count(*) FILTER (WHERE data_limit > 0 AND data_usage * 100 >= data_limit * 75)
         AS at_75pct_data,
       count(*) FILTER (WHERE data_usage >= data_limit AND minute_usage >= minute_limit
                        AND sms_usage >= sms_limit) AS all_limits_exhausted
FROM r GROUP BY tariff_name ORDER BY tariff_name
"""
