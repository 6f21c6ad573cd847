"""Every report and check against its independently written DuckDB statement."""

import pytest

from quotaflow import runners
from quotaflow.operators import (cohorts, concentration, dashboard, history, missing, payments,
                                 quality, rollup, stays, transitions, usage)
from tests.helpers import duck, rows, same_multiset

MODULES = [cohorts, missing, usage, payments, dashboard, quality, history, stays,
           concentration, transitions, rollup]
PAIRS = sorted(
    (name[:-4].lower(), getattr(mod, name))
    for mod in MODULES for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_"))


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, folders, which, name, sql):
    folder = folders[which]
    got = rows(getattr(runners, name)(spark, folder).collect())
    expected = rows(duck(folder).execute(sql).fetchall())
    assert same_multiset(got, expected), name


def test_sorted_reports_keep_their_order(spark, folders):
    """Reports sorted on a full key come back in exactly the reference order."""
    folder = folders["odd"]
    con = duck(folder)
    for name, sql in [("plan_distribution", cohorts.PLAN_DISTRIBUTION_SQL),
                      ("payment_status_breakdown", payments.PAYMENT_STATUS_BREAKDOWN_SQL),
                      ("city_plan_mix", cohorts.CITY_PLAN_MIX_SQL),
                      ("plan_dashboard", dashboard.PLAN_DASHBOARD_SQL),
                      ("data_usage_bands", usage.DATA_USAGE_BANDS_SQL),
                      ("missing_usage_by_plan", missing.MISSING_USAGE_BY_PLAN_SQL),
                      ("payment_status_by_city", payments.PAYMENT_STATUS_BY_CITY_SQL),
                      ("signup_cohorts_monthly", cohorts.SIGNUP_COHORTS_MONTHLY_SQL)]:
        got = rows(getattr(runners, name)(spark, folder).collect())
        assert got == rows(con.execute(sql).fetchall()), name
