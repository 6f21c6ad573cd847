"""Estimates stay within their stated error of the exact answers."""

import pytest

from pyspark.sql import functions as F

from quotaflow.operators import approx, missing
from quotaflow.sources.tables import read_tables
from tests.helpers import duck


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_distinct_customers_within_error(spark, folders, which):
    t = read_tables(spark, folders[which])
    exact = dict(duck(folders[which]).execute(
        "SELECT tariff_id, count(DISTINCT customer_id) FROM subscribers "
        "WHERE tariff_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.tariff_id: r.approx_customers
           for r in approx.approx_distinct_customers_by_plan(t.subscribers).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n <= 1000 else 0.05 * n)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_quantiles_within_rank_error(spark, folders, which):
    t = read_tables(spark, folders[which])
    rows = duck(folders[which]).execute("""
        SELECT s.tariff_id, CAST(u.data_usage AS DOUBLE) * 100 / p.data_limit AS x
        FROM usage_stats u JOIN subscribers s ON s.customer_id = u.customer_id
        JOIN plans p ON p.tariff_id = s.tariff_id
        WHERE p.data_limit > 0 AND u.data_usage IS NOT NULL""").fetchall()
    by_plan = {}
    for k, x in rows:
        by_plan.setdefault(k, []).append(x)
    got = {r.tariff_id: r for r in approx.approx_data_usage_quantiles(
        t.usage, t.subscribers, t.plans).collect()}
    for k, xs in by_plan.items():
        xs.sort()
        n = len(xs)
        assert got[k].record_count == n
        for q, est in [(0.5, got[k].p50_data_pct), (0.9, got[k].p90_data_pct)]:
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            lo = sum(1 for x in xs if x < est)
            hi = sum(1 for x in xs if x <= est) - 1
            close_rank = lo - 0.01 * n <= exact_rank <= hi + 0.01 * n
            assert close_rank or abs(est - xs[exact_rank]) <= 0.05 * abs(xs[exact_rank])


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_missing_estimate_bounds(spark, folders, which):
    t = read_tables(spark, folders[which])
    exact = missing.missing_usage_count(t.subscribers, t.usage).first()[0]
    est = approx.approx_missing_usage_count(t.subscribers, t.usage).first()[0]
    assert 0.97 * exact <= est <= exact + 0.01 * t.subscribers.count()


def test_missing_estimate_is_zero_when_nothing_is_missing(spark, folders):
    t = read_tables(spark, folders["small"])
    everyone = t.subscribers.select("customer_id").where("customer_id IS NOT NULL")
    assert approx.approx_missing_usage_count(t.subscribers.where("customer_id IS NOT NULL"),
                                             everyone).first()[0] == 0


@pytest.mark.parametrize("missing_rows,other_rows", [(1, 3), (3, 1)])
def test_missing_estimate_from_a_sample(spark, missing_rows, other_rows):
    """Customers without usage may have more or fewer subscriber rows than the others."""
    ids = spark.range(40_000).withColumnRenamed("id", "customer_id")
    used = ids.where("customer_id % 2 = 0")
    rows = ids.select("customer_id", F.explode(F.expr(
        f"sequence(1, if(customer_id % 2 = 0, {other_rows}, {missing_rows}))"))).drop("col")
    exact = 20_000 * missing_rows
    found = approx.approx_missing_usage_count(rows, used, sample=20_000).first()[0]
    assert 0.97 * exact <= found <= exact + 0.01 * 20_000 * (missing_rows + other_rows)
    assert found != exact
