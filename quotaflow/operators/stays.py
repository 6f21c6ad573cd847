"""Which plan customers held when: daily headcounts, how long they stay, and billing on the wrong plan.

A customer with saved versions holds, at the end of a day or month, the plan of its last version
saved by then.  Versions are first reduced to one per customer and day or month, so what meets in
one task grows with time and not with the number of records.  Days are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.operators.common import join_summary


def _day(time: str) -> Column:
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def _last_version(versions: DataFrame, period: Column) -> DataFrame:
    """The plan of each customer's last version in each period."""
    latest = F.max_by(F.struct("tariff_id"), F.struct("recorded_at", "version_id"))
    return (versions.groupBy("customer_id", period.alias("start")).agg(latest.alias("held"))
            .select("customer_id", "start", "held.tariff_id"))


def plan_stays(subscribers: DataFrame, versions: DataFrame) -> DataFrame:
    """Unbroken stays on one plan: customer_id, tariff_id, start, and the next stay, if any.

    ``next_start`` is the day on which the customer ends on another plan, ``next_tariff_id``.
    Customers without versions stay, from their earliest signup date on, on the plan that all their
    rows share, or on a null plan when the rows disagree.
    """
    saved = versions.where("customer_id IS NOT NULL").select("customer_id", F.lit(True).alias("_saved"))
    unchanged = (subscribers.select("customer_id", "signup_date", "tariff_id", F.lit(False).alias("_saved"))
                 .unionByName(saved, allowMissingColumns=True).groupBy("customer_id").agg(
                     F.min("signup_date").alias("start"),
                     F.when((F.min("tariff_id") == F.max("tariff_id"))
                            & (F.count("tariff_id") == F.count("*")), F.min("tariff_id")).alias("tariff_id"),
                     F.max("_saved").alias("_saved"))
                 .where("start IS NOT NULL AND NOT _saved").drop("_saved"))
    in_order = Window.partitionBy("customer_id").orderBy("start")
    before = F.lag(F.struct("tariff_id")).over(in_order)
    changing = (_last_version(versions, _day("recorded_at")).withColumn("_before", before)
            .where(F.col("_before").isNull() | ~F.col("_before.tariff_id").eqNullSafe(F.col("tariff_id")))
            .select("customer_id", "tariff_id", "start", F.lead("start").over(in_order).alias("next_start"),
                    F.lead("tariff_id").over(in_order).alias("next_tariff_id"),
                    F.col("_before").isNull().alias("is_first")))
    # One stay each: these customers, usually most of them, need no sorting.
    return changing.unionByName(unchanged.withColumn("is_first", F.lit(True)), allowMissingColumns=True)


def plan_headcount_by_day(subscribers: DataFrame, versions: DataFrame) -> DataFrame:
    """Customers on each plan at the end of each day on which someone joined, came or left."""
    stays = plan_stays(subscribers, versions)
    arrivals = stays.select(F.col("start").alias("day"), "tariff_id", F.expr("int(is_first)").alias("joined"),
                            F.expr("int(NOT is_first)").alias("moved_in"), F.lit(0).alias("moved_out"))
    departures = stays.where("next_start IS NOT NULL").select(
        F.col("next_start").alias("day"), "tariff_id", F.lit(0), F.lit(0), F.lit(1))
    days = (arrivals.union(departures).groupBy("day", "tariff_id")
            .agg(*(F.sum(c).alias(c) for c in ("joined", "moved_in", "moved_out"))))
    so_far = Window.partitionBy("tariff_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("customers", F.sum(F.expr("joined + moved_in - moved_out")).over(so_far))


# The plan that each customer holds on each day, one row per customer and day.
_DAILY = """
WITH saved AS (
  SELECT customer_id, CAST(recorded_at AS DATE) AS day, tariff_id FROM subscriber_versions
  QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(recorded_at AS DATE)
                             ORDER BY recorded_at DESC, version_id DESC) = 1),
fixed AS (
  SELECT customer_id, min(signup_date) AS day,
         CASE WHEN count(DISTINCT coalesce(tariff_id, -1)) = 1 THEN max(tariff_id) END AS tariff_id
  FROM subscribers WHERE customer_id NOT IN (SELECT customer_id FROM subscriber_versions)
  GROUP BY customer_id HAVING min(signup_date) IS NOT NULL),
known AS (FROM saved UNION ALL FROM fixed),
spans AS (
  SELECT *, coalesce(lead(day) OVER (PARTITION BY customer_id ORDER BY day),
                     (SELECT max(day) + 2 FROM known)) AS stop FROM known),
daily AS (
  SELECT customer_id, tariff_id, CAST(unnest(range(day, stop, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
steps AS (
  SELECT *, lag(day) OVER w IS NULL AS is_first, lag(tariff_id) OVER w AS before
  FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY day))
"""

PLAN_HEADCOUNT_BY_DAY_SQL = _DAILY + """,
moves AS (
  SELECT day, tariff_id, CAST(is_first AS INT) AS joined, CAST(NOT is_first AS INT) AS came, 0 AS gone
  FROM steps WHERE is_first OR before IS DISTINCT FROM tariff_id
  UNION ALL
  SELECT day, before, 0, 0, 1 FROM steps WHERE NOT is_first AND before IS DISTINCT FROM tariff_id),
counts AS (SELECT day, coalesce(tariff_id, -1) AS plan, count(*) AS customers FROM daily GROUP BY ALL)
SELECT m.day, m.tariff_id, sum(joined), sum(came), sum(gone), coalesce(any_value(c.customers), 0)
FROM moves m LEFT JOIN counts c ON c.day = m.day AND c.plan = coalesce(m.tariff_id, -1)
GROUP BY m.day, m.tariff_id
"""


def plan_tenure_survival(subscribers: DataFrame, versions: DataFrame) -> DataFrame:
    """Share of stays on each plan that last longer than so many days.

    Stays that go on count, up to the latest day on which any version was saved, as stays of at
    least their length so far (the product-limit estimate).
    """
    latest = versions.agg(F.max(_day("recorded_at")).alias("latest"))
    finished = F.col("next_start").isNotNull()
    lengths = (plan_stays(subscribers, versions).where("tariff_id IS NOT NULL").crossJoin(F.broadcast(latest))
               .select("tariff_id", finished.alias("finished"),
                       F.when(finished, F.date_diff("next_start", "start"))
                       .otherwise(F.date_diff("latest", "start") + 1).alias("days"))
               .groupBy("tariff_id", "days")
               .agg(F.count("*").alias("stays"), F.count_if("finished").alias("finished")))
    plan = Window.partitionBy("tariff_id")
    longer = plan.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    return (lengths.withColumn("at_risk", F.sum("stays").over(longer)).where("finished > 0")
            .withColumn("survival", F.product(F.lit(1.0) - F.col("finished") / F.col("at_risk")).over(
                plan.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)))
            .select("tariff_id", "days", "at_risk", "finished", "survival"))


PLAN_TENURE_SURVIVAL_SQL = _DAILY + """,
numbered AS (
  SELECT *, count(*) FILTER (is_first OR before IS DISTINCT FROM tariff_id)
              OVER (PARTITION BY customer_id ORDER BY day) AS stay
  FROM steps),
last_day AS (SELECT max(CAST(recorded_at AS DATE)) AS day FROM subscriber_versions),
stays AS (
  SELECT tariff_id, count(*) FILTER (day <= (FROM last_day)) AS days,
         stay < max(stay) OVER (PARTITION BY customer_id) AS finished
  FROM numbered GROUP BY customer_id, stay, tariff_id),
ends AS (SELECT DISTINCT tariff_id, days FROM stays WHERE finished AND tariff_id IS NOT NULL),
risks AS (
  SELECT e.tariff_id, e.days, count(*) AS at_risk, count(*) FILTER (s.finished AND s.days = e.days) AS finished
  FROM ends e JOIN stays s ON s.tariff_id = e.tariff_id AND s.days >= e.days GROUP BY ALL)
SELECT *, product(1 - finished / at_risk) OVER (PARTITION BY tariff_id ORDER BY days) FROM risks
"""


def billed_plan_check(history: DataFrame, versions: DataFrame, plans: DataFrame) -> DataFrame:
    """Closed-month records billed on another plan than the customer held when the month ended."""
    month = F.trunc("billing_month", "month")
    records = history.distinct().withColumn("billing_month", month)
    saved = _last_version(versions, F.trunc(_day("recorded_at"), "month"))
    # Both sides have one row per customer and month, so also a customer with very many records
    # has a short timeline.
    asked = records.select("customer_id", F.col("billing_month").alias("start")).distinct()
    timeline = (saved.select("customer_id", "start", F.struct("tariff_id").alias("saved"))
                .unionByName(asked, allowMissingColumns=True)
                .groupBy("customer_id", "start").agg(F.max("saved").alias("saved")))
    by_month = Window.partitionBy("customer_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    held = (timeline.select("customer_id", F.col("start").alias("billing_month"),
                            F.last("saved", ignorenulls=True).over(by_month).alias("held"))
            .where("held IS NOT NULL"))
    found = (join_summary(records, held, ["customer_id", "billing_month"])
             .where(~F.col("tariff_id").eqNullSafe(F.col("held.tariff_id")))
             .select("stat_id", "customer_id", "billing_month", F.col("tariff_id").alias("billed_tariff_id"),
                     F.col("held.tariff_id").alias("held_tariff_id")))
    for side in ("billed", "held"):
        found = found.join(plans.select(F.col("tariff_id").alias(f"{side}_tariff_id"),
                                        F.col("monthly_fee").alias(f"_{side}_fee")), f"{side}_tariff_id", "left")
    return found.select("stat_id", "customer_id", "billing_month", "billed_tariff_id", "held_tariff_id",
                        (F.col("_held_fee") - F.col("_billed_fee")).cast("decimal(9,2)").alias("fee_difference"))


BILLED_PLAN_CHECK_SQL = """
WITH h AS (
  SELECT row_number() OVER () AS n, stat_id, customer_id, tariff_id,
         CAST(date_trunc('month', billing_month) AS DATE) AS month
  FROM (SELECT DISTINCT * FROM usage_history)),
held AS (
  SELECT h.*, v.tariff_id AS held_id FROM h JOIN subscriber_versions v
    ON v.customer_id = h.customer_id AND v.recorded_at < h.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY v.recorded_at DESC, v.version_id DESC) = 1)
SELECT stat_id, customer_id, month, held.tariff_id, held_id, q.monthly_fee - p.monthly_fee
FROM held LEFT JOIN plans p ON p.tariff_id = held.tariff_id LEFT JOIN plans q ON q.tariff_id = held_id
WHERE held.tariff_id IS DISTINCT FROM held_id
"""
