"""Plan stays, tenure, usage concentration and status transitions on cases worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.operators.concentration import usage_concentration
from quotaflow.operators.rollup import revenue_rollup
from quotaflow.operators.stays import (billed_plan_check, plan_headcount_by_day, plan_stays,
                                       plan_tenure_survival)
from quotaflow.operators.transitions import payment_status_transitions
from quotaflow.sources.tables import read_table, read_tables


def records(spark, rows):
    """Usage records from (customer, plan, month, MB, status)."""
    return spark.createDataFrame(
        [(i, date(2025, month, 1), customer, plan, None if mb is None else Decimal(mb), 0, 0, status)
         for i, (customer, plan, month, mb, status) in enumerate(rows)], S.USAGE_HISTORY_SCHEMA)


def versions(spark, rows):
    """Saved versions from (customer, plan, time)."""
    return spark.createDataFrame([(i, c, "N", "C", date(2024, 1, 1), plan, time)
                                  for i, (c, plan, time) in enumerate(rows)], S.SUBSCRIBER_VERSIONS_SCHEMA)


def test_survival_counts_stays_that_go_on(spark):
    saved = versions(spark, [(1, 7, datetime(2025, 1, 1)), (1, 8, datetime(2025, 1, 11)),
                             (2, 7, datetime(2025, 1, 12)), (3, 7, datetime(2025, 1, 1)),
                             (3, None, datetime(2025, 1, 31, 23))])
    none = spark.createDataFrame([], S.SUBSCRIBERS_SCHEMA)
    found = [tuple(r) for r in plan_tenure_survival(none, saved).orderBy("tariff_id", "days").collect()]
    assert found == [(7, 10, 3, 1, pytest.approx(2 / 3)), (7, 30, 1, 1, 0.0)]
    assert plan_tenure_survival(none, saved.limit(0)).count() == 0


def test_headcount_with_moves_there_and_back(spark):
    saved = versions(spark, [(1, 7, datetime(2025, 1, 1, 8)), (1, 8, datetime(2025, 1, 2, 9)),
                             (1, 7, datetime(2025, 1, 2, 10)), (1, 8, datetime(2025, 1, 3)),
                             (2, None, datetime(2025, 1, 3))])
    fixed = spark.createDataFrame([(5, "A", "C", date(2025, 1, 2), 7), (5, "A", "C", None, 7),
                                   (6, "B", "C", date(2025, 1, 2), 7), (6, "B", "C", date(2025, 1, 4), None),
                                   (1, "N", "C", date(2020, 1, 1), 8)], S.SUBSCRIBERS_SCHEMA)
    found = {(r.day.day, r.tariff_id): tuple(r)[2:] for r in plan_headcount_by_day(fixed, saved).collect()}
    assert found == {(1, 7): (1, 0, 0, 1), (2, 7): (1, 0, 0, 2), (2, None): (1, 0, 0, 1),
                     (3, 7): (0, 0, 1, 1), (3, 8): (0, 1, 0, 1), (3, None): (1, 0, 0, 2)}


def test_plan_at_the_end_of_the_month_counts(spark):
    saved = versions(spark, [(1, 1, datetime(2025, 4, 30, 23, 59)), (1, 2, datetime(2025, 5, 1)),
                             (2, None, datetime(2025, 4, 2))])
    plans = spark.createDataFrame([(1, "A", Decimal(10), 0, 0, 0), (2, "B", Decimal(25), 0, 0, 0)], S.PLANS_SCHEMA)
    usage = records(spark, [(1, 1, 3, "1", "PAID"), (1, 1, 4, "1", "PAID"), (1, 1, 7, "1", "PAID"),
                            (2, None, 5, "1", "PAID"), (2, 2, 5, "1", "PAID"), (3, 1, 5, "1", "PAID")])
    found = {tuple(r)[1:] for r in billed_plan_check(usage, saved, plans).collect()}
    assert found == {(1, date(2025, 7, 1), 1, 2, Decimal(15)), (2, date(2025, 5, 1), 2, None, None)}


@pytest.mark.parametrize("tasks", ["1", "5", "40"])
def test_heaviest_customers_across_tasks(spark, tasks):
    """101 equal customers: two of them are the heaviest percent, however rows are spread."""
    usage = records(spark, [(c, 7, 4, "3.00", "PAID") for c in range(101)]
                    + [(1, 8, 4, None, "PAID"), (2, None, 4, "5", None), (2, None, 5, "-9", None)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.tariff_id: tuple(r)[1:] for r in usage_concentration(usage).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found[7] == (101, Decimal("303.00"), Decimal("1.98"), Decimal("5.94"), Decimal("10.89"))
    assert found[8] == (1, Decimal("0.00"), None, None, None)
    assert found[None] == (1, Decimal("5.00"), *[Decimal("100.00")] * 3)


def months_to_late(spark, rows):
    found = payment_status_transitions(records(spark, [(c, 1, m, "1", s) for c, m, s in rows])).collect()
    assert len(found) == 9
    return {r.from_status: r.expected_months_to_late for r in found}


def test_expected_months_to_late(spark):
    half = [(1, 4, "PAID"), (1, 5, "PAID"), (1, 6, "LATE"), (1, 8, "PAID")]
    assert months_to_late(spark, half) == {"PAID": 2.0, "UNPAID": None, "LATE": 0.0}
    # Paid customers fall behind, and half of those who owe pay again: e(P) = 1 + e(U), e(U) = 1 + e(P) / 2.
    both = [(1, 4, "PAID"), (1, 5, "UNPAID"), (1, 6, "PAID"), (2, 4, "UNPAID"), (2, 5, "LATE")]
    assert months_to_late(spark, both) == {"PAID": 4.0, "UNPAID": 3.0, "LATE": 0.0}
    never = [(1, 4, "PAID"), (1, 5, "PAID"), (2, 4, "UNPAID"), (2, 5, "PAID")]
    assert months_to_late(spark, never) == {"PAID": None, "UNPAID": None, "LATE": 0.0}


def test_worst_status_of_a_month_counts(spark):
    rows = records(spark, [(1, 1, 4, "1", "PAID"), (1, 1, 4, "1", "LATE"), (1, 1, 5, "1", "UNPAID"),
                           (1, 1, 6, "1", "paid"), (1, 1, 7, "1", "PAID")])
    found = payment_status_transitions(rows).where(F.col("transitions") > 0).collect()
    assert [(r.from_status, r.to_status, r.share) for r in found] == [("LATE", "UNPAID", 1.0)]


def test_subtotals_do_not_copy_the_customers(spark, folders):
    t = read_tables(spark, folders["small"])
    found = revenue_rollup(read_table(spark, folders["small"], "usage_history"), t.subscribers, t.plans)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand" in line]
    assert copied and not any("customer_id" in line for line in copied)


def test_customers_on_one_plan_are_found_without_a_join(spark, folders):
    subscribers, versions = (read_table(spark, folders["small"], t) for t in ("subscribers", "subscriber_versions"))
    assert "Join" not in plan_stays(subscribers, versions)._jdf.queryExecution().optimizedPlan().toString()
