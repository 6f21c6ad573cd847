"""Reports on a few made-up rows: a use of exactly 75%, a half to be rounded, services that a plan
does not include, equal counts and equal dates.  Order is asserted."""

from datetime import date
from decimal import Decimal

import pytest

from quotaflow import schema as S
from quotaflow.operators import cohorts, dashboard, missing, payments, usage

FIRST, LEAP, LAST = date(2024, 2, 10), date(2024, 2, 29), date(2024, 3, 1)


@pytest.fixture(scope="module")
def tables(spark):
    plans = [(10, "Öğrenci", Decimal(60), 4000, 100, 0), (11, "Aile", Decimal(80), 3200, 300, 100),
             (12, "Sessiz", Decimal(15), 0, 0, 50)]
    members = [(21, "IĞDIR", LAST, 10), (22, "IĞDIR", LAST, 11), (23, "MUŞ", FIRST, 11), (24, "IĞDIR", LAST, 11),
               (25, "ÜRGÜP", FIRST, 12), (26, "ÜRGÜP", LEAP, 10), (27, "MUŞ", FIRST, 12), (28, "ÜRGÜP", LEAP, 10)]
    used = [(21, "3000.00", 100, 0, "PAID"), (22, "2564.00", 299, 100, "LATE"), (23, "3200.00", 300, 100, "UNPAID"),
            (25, "0.00", 0, 50, "UNPAID"), (26, "2999.99", 100, 5, "PAID"), (28, "10.00", 1, 1, "PAID")]
    return (spark.createDataFrame(plans, S.PLANS_SCHEMA),
            spark.createDataFrame([(c, f"Name {c}", *rest) for c, *rest in members], S.SUBSCRIBERS_SCHEMA),
            spark.createDataFrame([(500 + c, c, Decimal(mb), *rest) for c, mb, *rest in used], S.USAGE_SCHEMA))


def ids(df):
    return [r.customer_id for r in df.collect()]


def figures(df, *columns):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect()]


def test_members_of_a_plan(tables):
    plans, subs, _ = tables
    assert ids(cohorts.plan_subscribers(subs, plans, "Aile")) == [22, 23, 24]
    assert sorted(ids(cohorts.newest_plan_subscribers(subs, plans, "Aile"))) == [22, 24]
    ranked = cohorts.newest_plan_subscribers_ranked(subs, plans, "Aile").collect()
    assert sorted((r.customer_id, r.rnk) for r in ranked) == [(22, 1), (24, 1)]
    assert cohorts.subscriber_listing_day_first(subs, plans, "Aile").first().signup_date == "01/03/2024"


def test_plans_with_equal_counts_share_the_running_total(tables):
    plans, subs, _ = tables
    assert figures(cohorts.plan_distribution(subs, plans), "tariff_id", "subscriber_count", "percentage_share",
                   "cumulative_count") == [(10, 3, 37.5, 6), (11, 3, 37.5, 6), (12, 2, 25.0, 8)]


def test_everyone_of_the_first_day_counts(tables):
    plans, subs, _ = tables
    assert ids(cohorts.earliest_customers(subs, plans)) == [23, 25, 27]
    assert figures(cohorts.earliest_customers_by_city(subs), "city", "customer_count", "total_earliest") == [
        ("MUŞ", 2, 3), ("ÜRGÜP", 1, 3)]


def test_customers_without_usage(tables):
    plans, subs, use = tables
    assert ids(missing.customers_missing_usage(subs, plans, use)) == [24, 27]
    assert ids(missing.customers_missing_usage_outer(subs, plans, use)) == [24, 27]
    assert missing.missing_usage_count(subs, use).first()[0] == 2
    assert figures(missing.missing_usage_by_city(subs, use), "city", "missing_count", "percentage_of_missing") == [
        ("IĞDIR", 1, 50.0), ("MUŞ", 1, 50.0)]


def test_allowances_at_their_borders(tables):
    plans, subs, use = tables
    assert figures(usage.high_data_usage(use, subs, plans), "customer_id", "data_usage_pct") == [
        (23, 100.0), (22, 80.13), (21, 75.0)]
    assert ids(usage.exhausted_all_limits(use, subs, plans)) == [23, 25]
    assert usage.exhausted_count(use, subs, plans).first()[0] == 2


def test_payment_reports(tables):
    plans, subs, use = tables
    assert ids(payments.unpaid_customers(use, subs, plans)) == [23, 25]
    assert payments.unpaid_count(use).first()[0] == 2
    assert ids(payments.outstanding_customers(use, subs, plans)) == [22, 23, 25]
    assert figures(payments.payment_status_by_plan(use, subs, plans), "tariff_name", "payment_status",
                   "status_count", "pct_within_tariff", "pct_of_all_records", "tariff_total") == [
        ("Aile", "LATE", 1, 50.0, 16.67, 2), ("Aile", "UNPAID", 1, 50.0, 16.67, 2),
        ("Öğrenci", "PAID", 3, 100.0, 50.0, 3), ("Sessiz", "UNPAID", 1, 100.0, 16.67, 1)]
    assert figures(payments.payment_status_breakdown(use), "payment_status", "status_count", "percentage_share") == [
        ("PAID", 3, 50.0), ("UNPAID", 2, 33.33), ("LATE", 1, 16.67)]
    assert figures(payments.payment_status_matrix(use, subs, plans), "tariff_name", "paid_pct", "late_pct",
                   "unpaid_pct", "tariff_total") == [
        ("Aile", 0.0, 50.0, 50.0, 2), ("Öğrenci", 100.0, 0.0, 0.0, 3), ("Sessiz", 0.0, 0.0, 100.0, 1)]


def test_dashboard_and_its_check(spark, tables):
    plans, subs, use = tables
    found = dashboard.plan_dashboard(plans, subs, use)
    assert [tuple(r) for r in found.collect()] == [
        ("Aile", 3, 2, 1, 0, 1, 1, 2, 1), ("Sessiz", 2, 1, 1, 0, 1, 0, 0, 1), ("Öğrenci", 3, 3, 0, 3, 0, 0, 1, 0)]
    assert dashboard.report_cross_check(plans, subs, use).count() == 0
    for figure in found.columns[1:]:
        wrong = found.withColumn(figure, found[figure] + (found.tariff_name == "Aile").cast("int"))
        differences = dashboard.report_cross_check(plans, subs, use, wrong).collect()
        assert [(r.tariff_name, r.figure, r.dashboard_value - r.report_value) for r in differences] == [
            ("Aile", figure, 1)]


def test_empty_tables_give_one_zero_row(tables):
    plans, subs, use = (t.limit(0) for t in tables)
    for count in (missing.missing_usage_count(subs, use), usage.exhausted_count(use, subs, plans),
                  payments.unpaid_count(use)):
        assert [r[0] for r in count.collect()] == [0]


def test_plans_that_share_a_name_and_repeated_records(spark, tables):
    plans, subs, use = tables
    plans = plans.union(spark.createDataFrame([(14, "Aile", Decimal(95), 1, 1, 1)], S.PLANS_SCHEMA))
    subs = subs.union(spark.createDataFrame([(29, "Name 29", "MUŞ", LAST, 14)], S.SUBSCRIBERS_SCHEMA))
    use = use.union(spark.createDataFrame([(600, 22, Decimal(1), 1, 1, "LATE")], S.USAGE_SCHEMA))
    assert sorted(ids(cohorts.newest_plan_subscribers(subs, plans, "Aile"))) == [22, 24, 29]
    family = dashboard.plan_dashboard(plans, subs, use).where("tariff_name = 'Aile'").first()
    assert (family.total_customers, family.customers_with_stats, family.late_count) == (4, 2, 2)
    by_plan = payments.payment_status_by_plan(use, subs, plans).where("tariff_name = 'Aile'").collect()
    assert {r.tariff_total for r in by_plan} == {3}
