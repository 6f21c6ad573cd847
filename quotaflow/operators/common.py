"""Building blocks the reports share: the plan dimension, joined usage rows, missing records.

Sizes and shuffles: ``plans`` is a small catalogue; the planner broadcasts it as long as
its size allows.  ``subscribers`` and
``usage_stats`` both grow and are joined on customer_id with a shuffle; a fleet
account may hold a large share of usage rows, which adaptive execution splits at
run time for inner joins.  Where a report only needs per-customer facts, usage is
reduced per customer before the shuffle (map-side partial aggregation), so a hot
customer never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAN_DIM_COLUMNS = ["tariff_id", "tariff_name", "monthly_fee", "data_limit", "minute_limit",
                    "sms_limit"]


def plan_dim(plans: DataFrame) -> DataFrame:
    """Plans with the name renamed to tariff_name, ready to join on tariff_id."""
    return plans.select("tariff_id", F.col("name").alias("tariff_name"), "monthly_fee",
                        "data_limit", "minute_limit", "sms_limit")


def subscribers_on_plans(subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscriber rows whose tariff_id matches a plan, with the plan's columns."""
    return subscribers.join(plan_dim(plans), "tariff_id")


def joined_usage(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Each usage row with every subscriber row of its customer_id and that row's plan.

    Unmatched rows drop out and repeats multiply.  The subscriber side is joined to
    the plan dimension first (small, so the planner broadcasts it), then to usage on
    customer_id, where adaptive execution splits a customer with very many rows.
    """
    subs = subscribers.select("customer_id", "name", "city", "signup_date", "tariff_id")
    return usage.join(subscribers_on_plans(subs, plans), "customer_id")


def customers_with_usage(usage: DataFrame) -> DataFrame:
    """Distinct customer ids that hold a usage row (reduced map-side before the shuffle)."""
    return usage.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def missing_usage_rows(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Subscriber rows whose customer_id matches no usage row (repeats kept, any plan)."""
    return subscribers.join(customers_with_usage(usage), "customer_id", "left_anti")


def flag_missing(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Subscriber rows with ``is_missing``: true when the customer has no usage row."""
    present = customers_with_usage(usage).withColumn("_has_usage", F.lit(True))
    return (subscribers.join(present, "customer_id", "left")
            .withColumn("is_missing", F.col("_has_usage").isNull())
            .drop("_has_usage"))


def join_summary(rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``summary``, an aggregate with one row per ``keys``.

    An aggregate on the same keys needs no shuffle for a join, and adaptive execution splits
    a very frequent key only where both sides are shuffled.  A second, derived key brings that about.
    """
    part = F.xxhash64(*keys)
    return (rows.withColumn("_part", part)
            .join(summary.withColumn("_part", part), ["_part", *keys], how).drop("_part"))
