"""Customers per plan as a small table that merges keep up to date.

A merge changes the counts by the customers it brings: each leaves the plans of its old rows and
joins the delivered one.  Only those customers are grouped, and the result has one row per plan.
The counts note which version of ``subscribers`` they belong to.  If that table was changed in
another way, or a run stopped halfway, the next run notices and counts all customers again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.plans.catalog import create_table
from quotaflow.plans.merges import delivered_customers, replace_customers
from quotaflow.plans.publish import publish
from quotaflow.session import stored

COUNTED = "quotaflow.counted"  # table property: the folder of the subscribers that were counted


def customers_per_plan(subscribers: DataFrame) -> DataFrame:
    """(tariff_id, customer_count): distinct customers; one with rows on two plans counts on both."""
    return (subscribers.where(F.col("customer_id").isNotNull()).select("customer_id", "tariff_id").distinct()
            .groupBy("tariff_id").agg(F.count("*").alias("customer_count")))


def merge_and_count(spark: SparkSession, namespace: str, customer_feed: DataFrame,
                    plans: DataFrame) -> DataFrame:
    """Merge delivered customers into ``subscribers``; returns ``plan_counts``, kept in step."""
    for table in (S.SUBSCRIBERS, S.PLAN_COUNTS):
        create_table(spark, namespace, table)
    counts = current_counts(spark, namespace)
    delivered = stored(delivered_customers(namespace, customer_feed, plans), "delivered-customers")
    replaced = (spark.table(f"{namespace}.{S.SUBSCRIBERS}").select("customer_id", "tariff_id")
                .join(delivered.select("customer_id"), "customer_id", "left_semi"))
    left = customers_per_plan(replaced).withColumn("customer_count", -F.col("customer_count"))
    changes = stored(left.unionByName(customers_per_plan(delivered)), "plan-changes")
    replace_customers(spark, namespace, delivered)
    _publish_counts(spark, namespace, counts.unionByName(changes).groupBy("tariff_id")
                    .agg(F.sum("customer_count").alias("customer_count")).where("customer_count <> 0"))
    return spark.table(f"{namespace}.{S.PLAN_COUNTS}")


def current_counts(spark: SparkSession, namespace: str) -> DataFrame:
    """``plan_counts``, counted anew if it does not belong to the present ``subscribers``."""
    create_table(spark, namespace, S.PLAN_COUNTS)
    properties = spark.sql(f"SHOW TBLPROPERTIES {namespace}.{S.PLAN_COUNTS}").collect()
    if {r.key: r.value for r in properties}.get(COUNTED) != _subscribers_folder(spark, namespace):
        _publish_counts(spark, namespace, customers_per_plan(spark.table(f"{namespace}.{S.SUBSCRIBERS}")))
    return spark.table(f"{namespace}.{S.PLAN_COUNTS}")


def _publish_counts(spark: SparkSession, namespace: str, counts: DataFrame) -> None:
    publish(counts, namespace, S.PLAN_COUNTS)
    spark.sql(f"ALTER TABLE {namespace}.{S.PLAN_COUNTS} "
              f"SET TBLPROPERTIES ('{COUNTED}' = '{_subscribers_folder(spark, namespace)}')")


def _subscribers_folder(spark: SparkSession, namespace: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.{S.SUBSCRIBERS}")
    return described.where("col_name = 'Location'").first().data_type
