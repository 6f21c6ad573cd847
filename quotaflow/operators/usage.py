"""Quota consumption reports: data, minute and message usage against plan allowances.

All comparisons with allowances are exact decimal comparisons made before any
rounding, so a record at 74.9999% of its data allowance is not counted as 75%.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.numeric import as_decimal, at_least_share, pct, usage_pct
from quotaflow.functions.sqltext import JOINED_USAGE, pct_of_counts, pct_of_limit
from quotaflow.operators.common import joined_usage

DEFAULT_THRESHOLD = Decimal("0.75")
BANDS = ["under_50", "50_to_75", "75_to_100", "full_or_over"]


def exhausted_condition() -> Column:
    """Usage reached every allowance; a zero allowance is met by any usage >= 0; null fails."""
    return F.coalesce(
        (F.col("data_usage") >= F.col("data_limit"))
        & (F.col("minute_usage") >= F.col("minute_limit"))
        & (F.col("sms_usage") >= F.col("sms_limit")),
        F.lit(False))


def heavy_data_condition(threshold=DEFAULT_THRESHOLD) -> Column:
    """An included data allowance (limit > 0) used to at least ``threshold``."""
    return (F.col("data_limit") > 0) & at_least_share("data_usage", "data_limit", threshold)


def high_data_usage(usage: DataFrame, subscribers: DataFrame, plans: DataFrame,
                    threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Customers who used at least ``threshold`` of an included data allowance.

    Before the large join, usage rows below the smallest threshold any plan could
    set are dropped; the bound comes from one aggregate over the small plan table.
    """
    share = as_decimal(threshold)
    floor = (plans.where(F.col("data_limit") > 0)
             .select(F.min(F.col("data_limit").cast("decimal(20,0)") * F.lit(share))).scalar())
    candidates = usage.where(F.col("data_usage") >= floor)
    return (joined_usage(candidates, subscribers, plans)
            .where(heavy_data_condition(share))
            .select("customer_id", "name", "city", "tariff_name",
                    F.col("data_limit").alias("data_limit_mb"),
                    F.col("data_usage").alias("data_used_mb"),
                    usage_pct("data_usage", "data_limit").alias("data_usage_pct"),
                    "payment_status")
            .orderBy(F.desc("data_usage_pct"), "customer_id"))


def exhausted_all_limits(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers whose usage reached every allowance of their plan; by customer."""
    return (joined_usage(usage, subscribers, plans)
            .where(exhausted_condition())
            .select("customer_id", "name", "city", "tariff_name",
                    F.col("data_limit").alias("data_limit_mb"),
                    F.col("data_usage").alias("data_used_mb"),
                    "minute_limit", F.col("minute_usage").alias("minutes_used"),
                    "sms_limit", F.col("sms_usage").alias("sms_used"), "payment_status")
            .orderBy("customer_id"))


def exhausted_count(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """One row: how many joined rows reached all allowances (0 when none)."""
    return (joined_usage(usage, subscribers, plans)
            .agg(F.count_if(exhausted_condition()).alias("fully_exhausted_customers")))


def quota_utilisation(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """For every joined usage row, the share of each included allowance used."""
    return joined_usage(usage, subscribers, plans).select(
        "stat_id", "customer_id", "tariff_id",
        usage_pct("data_usage", "data_limit").alias("data_pct"),
        usage_pct("minute_usage", "minute_limit").alias("minute_pct"),
        usage_pct("sms_usage", "sms_limit").alias("sms_pct"))


def data_usage_bands(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """How usage rows spread over bands of data allowance used, per plan."""
    limit = F.col("data_limit").cast("decimal(20,0)")
    du = F.col("data_usage")
    band = (F.when(du < limit * F.lit(Decimal("0.5")), 0)
            .when(du < limit * F.lit(Decimal("0.75")), 1)
            .when(du < limit, 2)
            .otherwise(3))
    rows = (joined_usage(usage, subscribers, plans)
            .where((F.col("data_limit") > 0) & du.isNotNull()))
    counts = rows.groupBy("tariff_id", band.alias("_band")).agg(
        F.count("*").alias("record_count"))
    plan_rows = F.sum("record_count").over(Window.partitionBy("tariff_id"))
    names = F.array(*[F.lit(b) for b in BANDS])
    return (counts
            .withColumn("pct_of_plan", pct("record_count", plan_rows))
            .select("tariff_id", F.element_at(names, F.col("_band") + 1).alias("band"),
                    "record_count", "pct_of_plan", "_band")
            .orderBy("tariff_id", "_band")
            .drop("_band"))


def top_data_users_per_plan(usage: DataFrame, subscribers: DataFrame, plans: DataFrame,
                            k: int = 10) -> DataFrame:
    """The k heaviest data users of each plan; ties at the cut are all kept (ranks 1, 2, 2, 4).

    Ranking runs over the distinct usage values of each plan, not over its rows: the
    values are counted per (plan, usage) with partial aggregation, the top k distinct
    values per plan are kept by a pruned window, and a row's rank is one plus the
    number of rows with a larger value.  The few qualifying (plan, value, rank) rows
    are then joined back to the rows, so a plan where a huge number of rows
    tie (for example at zero usage) never lands in a single task.
    """
    rows = joined_usage(usage, subscribers, plans).where(F.col("data_usage").isNotNull())
    values = rows.groupBy("tariff_id", "data_usage").agg(F.count("*").alias("_n"))
    by_usage = Window.partitionBy("tariff_id").orderBy(F.desc("data_usage"))
    top_values = (values
                  .withColumn("_dr", F.dense_rank().over(by_usage))
                  .where(F.col("_dr") <= k)
                  .withColumn("rnk", (F.sum("_n").over(by_usage) - F.col("_n") + 1).cast("int"))
                  .where(F.col("rnk") <= k)
                  .select("tariff_id", "data_usage", "rnk"))
    return (rows.join(top_values, ["tariff_id", "data_usage"])
            .select("tariff_id", "customer_id", "stat_id", "data_usage", "rnk")
            .orderBy("tariff_id", "rnk", "customer_id", "stat_id"))


def cheaper_plan_candidates(usage: DataFrame, subscribers: DataFrame,
                            plans: DataFrame) -> DataFrame:
    """Usage rows whose whole month fits a cheaper plan, with the cheapest one and the saving.

    The candidate plans (fee > 0) are gathered once into a small array ordered by fee
    and tariff_id; each row then takes the first plan of the array that covers it.
    No row is paired with every plan by a join.
    """
    offer = F.struct(F.col("monthly_fee").alias("fee"), "tariff_id", "data_limit",
                     "minute_limit", "sms_limit")
    catalogue = (plans.where(F.col("monthly_fee") > 0)
                 .select(F.array_sort(F.collect_list(offer)).alias("offers"))
                 .scalar())

    def covers(p: Column) -> Column:
        return ((F.col("data_usage") <= p["data_limit"])
                & (F.col("minute_usage") <= p["minute_limit"])
                & (F.col("sms_usage") <= p["sms_limit"]))

    rows = (joined_usage(usage, subscribers, plans)
            .where(F.col("data_usage").isNotNull() & F.col("minute_usage").isNotNull()
                   & F.col("sms_usage").isNotNull()))
    best = F.try_element_at(F.filter(F.col("_offers"), covers), F.lit(1))
    return (rows.withColumn("_offers", catalogue)
            .withColumn("_best", best)
            .where(F.col("_best.fee") < F.col("monthly_fee"))
            .select("stat_id", "customer_id",
                    F.col("tariff_id").alias("current_tariff_id"),
                    F.col("monthly_fee").alias("current_fee"),
                    F.col("_best.tariff_id").alias("suggested_tariff_id"),
                    F.col("_best.fee").alias("suggested_fee"),
                    (F.col("monthly_fee") - F.col("_best.fee")).cast("decimal(9,2)")
                    .alias("monthly_saving")))


def over_limit_services(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Usage rows beyond an included allowance, naming the services exceeded."""
    def over(use: str, lim: str, name: str) -> Column:
        return F.when((F.col(lim) > 0) & (F.col(use) > F.col(lim)), F.lit(name))

    services = F.array_compact(F.array(over("data_usage", "data_limit", "data"),
                                       over("minute_usage", "minute_limit", "minutes"),
                                       over("sms_usage", "sms_limit", "sms")))
    return (joined_usage(usage, subscribers, plans)
            .select("stat_id", "customer_id", "tariff_id", services.alias("over_services"))
            .where(F.size("over_services") > 0))


HIGH_DATA_USAGE_SQL = f"""
SELECT customer_id, name, city, tariff_name, data_limit AS data_limit_mb,
       data_usage AS data_used_mb, {pct_of_limit('data_usage', 'data_limit')} AS data_usage_pct,
       payment_status
FROM ({JOINED_USAGE})
WHERE data_limit > 0 AND data_usage * 100 >= data_limit * 75
ORDER BY data_usage_pct DESC, customer_id
"""

_EXHAUSTED = ("data_usage >= data_limit AND minute_usage >= minute_limit "
              "AND sms_usage >= sms_limit")

EXHAUSTED_ALL_LIMITS_SQL = f"""
SELECT customer_id, name, city, tariff_name, data_limit AS data_limit_mb,
       data_usage AS data_used_mb, minute_limit, minute_usage AS minutes_used, sms_limit,
       sms_usage AS sms_used, payment_status
FROM ({JOINED_USAGE}) WHERE {_EXHAUSTED} ORDER BY customer_id
"""

EXHAUSTED_COUNT_SQL = f"""
SELECT count(*) AS fully_exhausted_customers FROM ({JOINED_USAGE}) WHERE {_EXHAUSTED}
"""

QUOTA_UTILISATION_SQL = f"""
SELECT stat_id, customer_id, tariff_id,
       {pct_of_limit('data_usage', 'data_limit')} AS data_pct,
       {pct_of_limit('minute_usage', 'minute_limit')} AS minute_pct,
       {pct_of_limit('sms_usage', 'sms_limit')} AS sms_pct
FROM ({JOINED_USAGE})
"""

DATA_USAGE_BANDS_SQL = f"""
WITH r AS (SELECT tariff_id,
             CASE WHEN data_usage * 2 < data_limit THEN 0
                  WHEN data_usage * 4 < data_limit * 3 THEN 1
                  WHEN data_usage < data_limit THEN 2 ELSE 3 END AS b
           FROM ({JOINED_USAGE}) WHERE data_limit > 0 AND data_usage IS NOT NULL),
c AS (SELECT tariff_id, b, count(*) AS record_count FROM r GROUP BY 1, 2),
t AS (SELECT *, sum(record_count) OVER (PARTITION BY tariff_id) AS total FROM c)
SELECT tariff_id, ['under_50', '50_to_75', '75_to_100', 'full_or_over'][b + 1] AS band,
       record_count, {pct_of_counts('record_count', 'total')} AS pct_of_plan
FROM t ORDER BY tariff_id, b
"""

TOP_DATA_USERS_PER_PLAN_SQL = f"""
WITH r AS (SELECT tariff_id, customer_id, stat_id, data_usage,
                  CAST(rank() OVER (PARTITION BY tariff_id ORDER BY data_usage DESC) AS INTEGER)
                    AS rnk
           FROM ({JOINED_USAGE}) WHERE data_usage IS NOT NULL)
SELECT * FROM r WHERE rnk <= 10 ORDER BY tariff_id, rnk, customer_id, stat_id
"""

CHEAPER_PLAN_CANDIDATES_SQL = f"""
WITH j AS (SELECT * FROM ({JOINED_USAGE})
           WHERE data_usage IS NOT NULL AND minute_usage IS NOT NULL AND sms_usage IS NOT NULL),
c AS (SELECT j.stat_id, j.customer_id, j.tariff_id AS current_tariff_id,
             j.monthly_fee AS current_fee, q.tariff_id AS suggested_tariff_id,
             q.monthly_fee AS suggested_fee,
             row_number() OVER (PARTITION BY j.stat_id, j.customer_id, j.name, j.city,
                                j.signup_date, j.tariff_id, j.data_usage, j.minute_usage,
                                j.sms_usage, j.payment_status, j.rid
                                ORDER BY q.monthly_fee, q.tariff_id) AS pick
      FROM (SELECT *, row_number() OVER () AS rid FROM j) j
      JOIN plans q ON q.monthly_fee > 0 AND j.data_usage <= q.data_limit
                  AND j.minute_usage <= q.minute_limit AND j.sms_usage <= q.sms_limit)
SELECT stat_id, customer_id, current_tariff_id, current_fee, suggested_tariff_id, suggested_fee,
       CAST(current_fee - suggested_fee AS DECIMAL(9,2)) AS monthly_saving
FROM c WHERE pick = 1 AND suggested_fee < current_fee
"""

OVER_LIMIT_SERVICES_SQL = f"""
WITH o AS (SELECT stat_id, customer_id, tariff_id,
             list_filter([CASE WHEN data_limit > 0 AND data_usage > data_limit THEN 'data' END,
                          CASE WHEN minute_limit > 0 AND minute_usage > minute_limit
                               THEN 'minutes' END,
                          CASE WHEN sms_limit > 0 AND sms_usage > sms_limit THEN 'sms' END],
                         lambda x: x IS NOT NULL) AS over_services
           FROM ({JOINED_USAGE}))
SELECT * FROM o WHERE len(over_services) > 0
"""
