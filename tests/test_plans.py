"""Physical plans: no Python UDFs or cartesian products, pushed filters, no forced broadcasts."""

import pytest

from quotaflow import runners

REPORTS = ["plan_subscribers", "plan_distribution", "customers_missing_usage", "high_data_usage",
           "exhausted_all_limits", "payment_status_by_plan", "plan_dashboard",
           "top_data_users_per_plan", "cheaper_plan_candidates", "usage_rejects",
           "validate_batch", "missing_usage_rate_by_city"]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, folders, name):
    plan = physical(getattr(runners, name)(spark, folders["small"]))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoop"):
        assert bad not in plan, (name, bad)


def test_large_tables_are_not_broadcast_without_statistics(spark, folders):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("customers_missing_usage", "high_data_usage", "plan_dashboard"):
            df = getattr(runners, name)(spark, folders["small"])
            plan = df._jdf.queryExecution().sparkPlan().toString()
            for line in plan.splitlines():
                if "BroadcastExchange" in line or "BroadcastHashJoin" in line:
                    assert "usage_stats" not in line and "subscribers" not in line
            assert "SortMergeJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_filters_reach_the_scan(spark, folders):
    plan = physical(runners.unpaid_customers(spark, folders["small"]))
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,UNPAID)" in plan
    scan = physical(runners.earliest_customers_by_city(spark, folders["small"]))
    assert "ReadSchema: struct<city:string,signup_date:date>" in scan
