"""Every report and check as a job over a folder of tables: ``job(spark, folder)``.

The folder holds one Parquet file per table (plans, subscribers, usage_stats and
the landing feeds plan_feed, customer_feed, usage_feed).  Each job reads what it
needs and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaflow.operators import (approx, cohorts, concentration, dashboard, history, missing,
                                 payments, quality, rollup, segments, stays, transitions, usage as quota)
from quotaflow.sources import feeds
from quotaflow.sources.tables import read_feed, read_table, read_tables


def _tables(spark: SparkSession, folder: str):
    return read_tables(spark, folder)


# Cohorts and plan membership
def plan_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cohorts.plan_subscribers(t.subscribers, t.plans)


def subscriber_listing_day_first(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cohorts.subscriber_listing_day_first(t.subscribers, t.plans)


def newest_plan_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cohorts.newest_plan_subscribers(t.subscribers, t.plans)


def newest_plan_subscribers_ranked(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cohorts.newest_plan_subscribers_ranked(t.subscribers, t.plans)


def newest_subscribers_per_plan_name(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cohorts.newest_subscribers_per_plan_name(t.subscribers, t.plans)


def plan_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cohorts.plan_distribution(t.subscribers, t.plans)


def earliest_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cohorts.earliest_customers(t.subscribers, t.plans)


def earliest_customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.earliest_customers_by_city(read_table(spark, folder, "subscribers"))


def signup_cohorts_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.signup_cohorts_monthly(read_table(spark, folder, "subscribers"))


def city_plan_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cohorts.city_plan_mix(t.subscribers, t.plans)


def subscriber_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.subscriber_conflicts(read_table(spark, folder, "subscribers"))


# Missing usage records
def customers_missing_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return missing.customers_missing_usage(t.subscribers, t.plans, t.usage)


def customers_missing_usage_outer(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return missing.customers_missing_usage_outer(t.subscribers, t.plans, t.usage)


def missing_usage_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return missing.missing_usage_count(t.subscribers, t.usage)


def missing_usage_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return missing.missing_usage_by_city(t.subscribers, t.usage)


def missing_usage_rate_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return missing.missing_usage_rate_by_city(t.subscribers, t.usage)


def missing_usage_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return missing.missing_usage_by_plan(t.subscribers, t.plans, t.usage)


# Quota consumption
def high_data_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quota.high_data_usage(t.usage, t.subscribers, t.plans)


def exhausted_all_limits(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quota.exhausted_all_limits(t.usage, t.subscribers, t.plans)


def exhausted_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quota.exhausted_count(t.usage, t.subscribers, t.plans)


def quota_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quota.quota_utilisation(t.usage, t.subscribers, t.plans)


def data_usage_bands(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quota.data_usage_bands(t.usage, t.subscribers, t.plans)


def top_data_users_per_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quota.top_data_users_per_plan(t.usage, t.subscribers, t.plans)


def cheaper_plan_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quota.cheaper_plan_candidates(t.usage, t.subscribers, t.plans)


def over_limit_services(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quota.over_limit_services(t.usage, t.subscribers, t.plans)


# Payments
def unpaid_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return payments.unpaid_customers(t.usage, t.subscribers, t.plans)


def unpaid_count(spark: SparkSession, folder: str) -> DataFrame:
    return payments.unpaid_count(read_table(spark, folder, "usage_stats"))


def outstanding_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return payments.outstanding_customers(t.usage, t.subscribers, t.plans)


def payment_status_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return payments.payment_status_by_plan(t.usage, t.subscribers, t.plans)


def payment_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_status_breakdown(read_table(spark, folder, "usage_stats"))


def payment_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return payments.payment_status_matrix(t.usage, t.subscribers, t.plans)


def outstanding_fees_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return payments.outstanding_fees_by_plan(t.usage, t.subscribers, t.plans)


def payment_status_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return payments.payment_status_by_city(t.usage, t.subscribers)


def plan_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dashboard.plan_dashboard(t.plans, t.subscribers, t.usage)


def report_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dashboard.report_cross_check(t.plans, t.subscribers, t.usage)


# Estimates
def approx_distinct_customers_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_plan(read_table(spark, folder, "subscribers"))


def approx_data_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return approx.approx_data_usage_quantiles(t.usage, t.subscribers, t.plans)


def approx_missing_usage_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return approx.approx_missing_usage_count(t.subscribers, t.usage)


# Integrity checks
def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.check_not_null(t.plans, t.subscribers, t.usage)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.check_primary_keys(t.plans, t.subscribers, t.usage)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.check_foreign_keys(t.plans, t.subscribers, t.usage)


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.check_ranges(t.plans, t.usage)


def check_payment_status_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_payment_status_values(read_table(spark, folder, "usage_stats"))


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.check_widths(t.plans, t.subscribers, t.usage)


def check_one_record_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_one_record_per_customer(read_table(spark, folder, "usage_stats"))


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.validate_batch(t.plans, t.subscribers, t.usage)


# Landing feeds
def plan_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.plan_rejects(read_feed(spark, folder, "plan_feed"))


def customer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.customer_rejects(read_feed(spark, folder, "customer_feed"))


def usage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.usage_rejects(read_feed(spark, folder, "usage_feed"))


def customer_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.customer_ingest_summary(read_feed(spark, folder, "customer_feed"))


def usage_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.usage_ingest_summary(read_feed(spark, folder, "usage_feed"))


def usage_feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.usage_feed_file_audit(read_feed(spark, folder, "usage_feed"))


def usage_feed_resends(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.usage_feed_resends(read_feed(spark, folder, "usage_feed"))


def usage_record_history(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.usage_record_history(read_feed(spark, folder, "usage_feed"))


# Closed months, saved versions and file arrivals
def receivables_ageing(spark: SparkSession, folder: str) -> DataFrame:
    return history.receivables_ageing(read_table(spark, folder, "usage_history"),
                                      read_table(spark, folder, "plans"))


def usage_trends_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    return history.usage_trends_by_plan(read_table(spark, folder, "usage_history"))


def repeat_late_payers(spark: SparkSession, folder: str) -> DataFrame:
    return history.repeat_late_payers(read_table(spark, folder, "usage_history"))


def plan_change_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return history.plan_change_candidates(read_table(spark, folder, "subscriber_versions"),
                                          read_table(spark, folder, "plans"))


def usage_feed_late_files(spark: SparkSession, folder: str) -> DataFrame:
    return history.usage_feed_late_files(read_feed(spark, folder, "usage_feed"))


# Behaviour over closed months
def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.usage_segments(read_table(spark, folder, "usage_history"))


def usage_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return concentration.usage_concentration(read_table(spark, folder, "usage_history"))


def payment_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.payment_status_transitions(read_table(spark, folder, "usage_history"))


def plan_headcount_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return stays.plan_headcount_by_day(read_table(spark, folder, "subscribers"),
                                       read_table(spark, folder, "subscriber_versions"))


def plan_tenure_survival(spark: SparkSession, folder: str) -> DataFrame:
    return stays.plan_tenure_survival(read_table(spark, folder, "subscribers"),
                                      read_table(spark, folder, "subscriber_versions"))


def billed_plan_check(spark: SparkSession, folder: str) -> DataFrame:
    return stays.billed_plan_check(read_table(spark, folder, "usage_history"),
                                   read_table(spark, folder, "subscriber_versions"),
                                   read_table(spark, folder, "plans"))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.revenue_rollup(read_table(spark, folder, "usage_history"),
                                 read_table(spark, folder, "subscribers"), read_table(spark, folder, "plans"))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.customer_profile(read_table(spark, folder, "subscribers"),
                                   read_table(spark, folder, "subscriber_versions"),
                                   read_table(spark, folder, "usage_history"), read_table(spark, folder, "plans"))


# Loads: each parses a feed from the folder and publishes into a new namespace
def _load_namespace(spark: SparkSession) -> str:
    from quotaflow.plans.catalog import new_namespace
    return new_namespace(spark, "quotaflow_load")


def load_plans(spark: SparkSession, folder: str) -> DataFrame:
    from quotaflow.plans import loads
    return loads.load_plans(spark, read_feed(spark, folder, "plan_feed"),
                            _load_namespace(spark)).accepted


def load_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    from quotaflow.plans import loads
    return loads.load_subscribers(spark, read_feed(spark, folder, "customer_feed"),
                                  read_table(spark, folder, "plans"),
                                  _load_namespace(spark)).accepted


def load_usage(spark: SparkSession, folder: str) -> DataFrame:
    from quotaflow.plans import loads
    return loads.load_usage(spark, read_feed(spark, folder, "usage_feed"),
                            read_table(spark, folder, "subscribers"),
                            _load_namespace(spark)).accepted


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from quotaflow.plans import loads
    return loads.full_refresh(spark, _load_namespace(spark),
                              read_feed(spark, folder, "plan_feed"),
                              read_feed(spark, folder, "customer_feed"),
                              read_feed(spark, folder, "usage_feed"))


def payment_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    from quotaflow.operators import scoring
    t = _tables(spark, folder)
    return scoring.payment_risk_scores(t.usage, t.subscribers, t.plans)
