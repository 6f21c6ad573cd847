"""Plan membership and signup cohort reports over subscribers and plans.

Extremes (first and latest signup date) are found with one aggregate that runs as
an uncorrelated scalar subquery, never by sorting or ranking all rows into one
task; ties are kept because rows are matched on the extreme value itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.numeric import pct
from quotaflow.functions.sqltext import pct_of_counts
from quotaflow.operators.common import plan_dim, subscribers_on_plans

DEFAULT_PLAN = "Esnaf Destek"
LISTING = ["customer_id", "name", "city", "signup_date", "tariff_name"]


def plan_members(subscribers: DataFrame, plans: DataFrame, plan_name: str) -> DataFrame:
    """Subscriber rows on any plan whose name equals ``plan_name`` exactly."""
    chosen = plans.where(F.col("name") == F.lit(plan_name))
    return subscribers_on_plans(subscribers, chosen)


def plan_subscribers(subscribers: DataFrame, plans: DataFrame,
                     plan_name: str = DEFAULT_PLAN) -> DataFrame:
    """Customers on a plan chosen by name, with signup date, plan name and fee; by customer."""
    return (plan_members(subscribers, plans, plan_name)
            .select(*LISTING, "monthly_fee")
            .orderBy("customer_id"))


def subscriber_listing_day_first(subscribers: DataFrame, plans: DataFrame,
                                 plan_name: str = DEFAULT_PLAN) -> DataFrame:
    """The plan subscriber listing with signup dates written as dd/MM/yyyy text."""
    return (plan_members(subscribers, plans, plan_name)
            .select("customer_id", "name", "city",
                    F.date_format("signup_date", "dd/MM/yyyy").alias("signup_date"),
                    "tariff_name", "monthly_fee")
            .orderBy("customer_id"))


def newest_plan_subscribers(subscribers: DataFrame, plans: DataFrame,
                            plan_name: str = DEFAULT_PLAN) -> DataFrame:
    """Every member of a named plan who signed up on the plan's latest signup date."""
    members = plan_members(subscribers, plans, plan_name)
    latest = members.select(F.max("signup_date")).scalar()
    return members.where(F.col("signup_date") == latest).select(*LISTING)


def newest_plan_subscribers_ranked(subscribers: DataFrame, plans: DataFrame,
                                   plan_name: str = DEFAULT_PLAN) -> DataFrame:
    """Members ranked by signup date, latest first with shared ranks and nulls last, keeping rank 1.

    Members of one day share a rank, one more than the number of members of later days, so
    days are ranked by their counts and no task orders all members.
    """
    members = plan_members(subscribers, plans, plan_name)
    later = Window.orderBy(F.desc("signup_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = (members.groupBy("signup_date").agg(F.count("*").alias("_members"))
            .select("signup_date", (F.coalesce(F.sum("_members").over(later), F.lit(0)) + 1)
                    .cast("int").alias("rnk")))
    return members.join(days.where("rnk = 1"), "signup_date").select(*LISTING, "rnk")


def newest_subscribers_per_plan_name(subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """For every plan name, the members who joined on that name's latest signup date."""
    members = subscribers_on_plans(subscribers, plans)
    latest = (members.where(F.col("signup_date").isNotNull())
              .groupBy("tariff_name").agg(F.max("signup_date").alias("signup_date")))
    return (members.join(latest, ["tariff_name", "signup_date"])
            .select("tariff_name", "customer_id", "name", "city", "signup_date"))


def plan_distribution(subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscribers per plan, share of all and running total from the largest plan down.

    Counts are aggregated per tariff_id first (partial aggregation before the
    shuffle), so the windows run over one row per plan.  The running total uses the
    default RANGE frame, so tied plans share one value.
    """
    counts = subscribers.groupBy("tariff_id").agg(F.count("customer_id").alias("subscriber_count"))
    per_plan = counts.join(plan_dim(plans).select("tariff_id", "tariff_name", "monthly_fee"),
                           "tariff_id")
    everything = Window.partitionBy()
    running = Window.orderBy(F.desc("subscriber_count"))
    return (per_plan
            .withColumn("percentage_share",
                        pct("subscriber_count", F.sum("subscriber_count").over(everything)))
            .withColumn("cumulative_count", F.sum("subscriber_count").over(running))
            .select("tariff_id", "tariff_name", "monthly_fee", "subscriber_count",
                    "percentage_share", "cumulative_count")
            .orderBy(F.desc("subscriber_count"), "tariff_id"))


def earliest_cohort(subscribers: DataFrame) -> DataFrame:
    """Subscriber rows that signed up on the first signup date of all rows."""
    first = subscribers.select(F.min("signup_date")).scalar()
    return subscribers.where(F.col("signup_date") == first)


def earliest_customers(subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Every customer of the first signup date, with plan name; by customer."""
    return (subscribers_on_plans(earliest_cohort(subscribers), plans)
            .select(*LISTING).orderBy("customer_id"))


def earliest_customers_by_city(subscribers: DataFrame) -> DataFrame:
    """The first-day cohort counted per city, with the cohort's size on every row."""
    per_city = earliest_cohort(subscribers).groupBy("city").agg(
        F.count("*").alias("customer_count"))
    return (per_city
            .withColumn("total_earliest", F.sum("customer_count").over(Window.partitionBy()))
            .orderBy(F.desc("customer_count"), F.asc_nulls_last("city")))


def signup_cohorts_monthly(subscribers: DataFrame) -> DataFrame:
    """New subscribers per signup month and plan, with each plan's running total."""
    monthly = (subscribers.where(F.col("signup_date").isNotNull())
               .groupBy(F.trunc("signup_date", "month").alias("signup_month"), "tariff_id")
               .agg(F.count("*").alias("new_subscribers")))
    running = Window.partitionBy("tariff_id").orderBy("signup_month")
    return (monthly
            .withColumn("cumulative_subscribers", F.sum("new_subscribers").over(running))
            .select("signup_month", "tariff_id", "new_subscribers", "cumulative_subscribers")
            .orderBy(F.asc_nulls_last("tariff_id"), "signup_month"))


def city_plan_mix(subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscribers per city and plan with the plan's share of the city."""
    counts = subscribers.groupBy("city", "tariff_id").agg(F.count("*").alias("subscriber_count"))
    per_plan = counts.join(plan_dim(plans).select("tariff_id", "tariff_name"), "tariff_id")
    city = Window.partitionBy("city")
    return (per_plan
            .withColumn("city_total", F.sum("subscriber_count").over(city))
            .withColumn("pct_of_city", pct("subscriber_count", "city_total"))
            .select("city", "tariff_id", "tariff_name", "subscriber_count", "city_total",
                    "pct_of_city")
            .orderBy(F.asc_nulls_last("city"), F.desc("subscriber_count"), "tariff_id"))


def subscriber_conflicts(subscribers: DataFrame) -> DataFrame:
    """Customer ids held by several subscriber rows that disagree, with the number of versions."""
    version = F.struct("name", "city", "signup_date", "tariff_id")
    return (subscribers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count("*").alias("rows"), F.count_distinct(version).alias("versions"))
            .where(F.col("versions") >= 2))


_MEMBERS_SQL = """
    SELECT s.customer_id, s.name, s.city, s.signup_date, p.name AS tariff_name, p.monthly_fee
    FROM subscribers s JOIN plans p ON p.tariff_id = s.tariff_id
    WHERE p.name = 'Esnaf Destek'
"""

PLAN_SUBSCRIBERS_SQL = f"SELECT * FROM ({_MEMBERS_SQL}) ORDER BY customer_id"

SUBSCRIBER_LISTING_DAY_FIRST_SQL = f"""
SELECT customer_id, name, city, strftime(signup_date, '%d/%m/%Y') AS signup_date,
       tariff_name, monthly_fee
FROM ({_MEMBERS_SQL}) ORDER BY customer_id
"""

NEWEST_PLAN_SUBSCRIBERS_SQL = f"""
WITH m AS ({_MEMBERS_SQL})
SELECT customer_id, name, city, signup_date, tariff_name FROM m
WHERE signup_date = (SELECT max(signup_date) FROM m)
"""

NEWEST_PLAN_SUBSCRIBERS_RANKED_SQL = f"""
WITH m AS ({_MEMBERS_SQL}),
r AS (SELECT *, CAST(rank() OVER (ORDER BY signup_date DESC NULLS LAST) AS INTEGER) AS rnk
      FROM m)
SELECT customer_id, name, city, signup_date, tariff_name, rnk FROM r
WHERE rnk = 1 AND signup_date IS NOT NULL
"""

NEWEST_SUBSCRIBERS_PER_PLAN_NAME_SQL = """
WITH m AS (SELECT p.name AS tariff_name, s.customer_id, s.name, s.city, s.signup_date
           FROM subscribers s JOIN plans p ON p.tariff_id = s.tariff_id)
SELECT m.* FROM m
JOIN (SELECT tariff_name, max(signup_date) AS d FROM m GROUP BY tariff_name) x
  ON x.tariff_name = m.tariff_name AND x.d = m.signup_date
"""

PLAN_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT p.tariff_id, p.name AS tariff_name, p.monthly_fee, count(*) AS n
           FROM subscribers s JOIN plans p ON p.tariff_id = s.tariff_id
           GROUP BY p.tariff_id, p.name, p.monthly_fee),
t AS (SELECT *, sum(n) OVER () AS total, sum(n) OVER (ORDER BY n DESC) AS cum FROM c)
SELECT tariff_id, tariff_name, monthly_fee, n AS subscriber_count,
       {pct_of_counts('n', 'total')} AS percentage_share, CAST(cum AS BIGINT) AS cumulative_count
FROM t ORDER BY subscriber_count DESC, tariff_id
"""

EARLIEST_CUSTOMERS_SQL = """
SELECT s.customer_id, s.name, s.city, s.signup_date, p.name AS tariff_name
FROM subscribers s JOIN plans p ON p.tariff_id = s.tariff_id
WHERE s.signup_date = (SELECT min(signup_date) FROM subscribers)
ORDER BY s.customer_id
"""

EARLIEST_CUSTOMERS_BY_CITY_SQL = """
WITH c AS (SELECT city, count(*) AS customer_count FROM subscribers
           WHERE signup_date = (SELECT min(signup_date) FROM subscribers) GROUP BY city)
SELECT city, customer_count, CAST(sum(customer_count) OVER () AS BIGINT) AS total_earliest
FROM c ORDER BY customer_count DESC, city NULLS LAST
"""

SIGNUP_COHORTS_MONTHLY_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, tariff_id,
                  count(*) AS new_subscribers
           FROM subscribers WHERE signup_date IS NOT NULL GROUP BY 1, 2)
SELECT signup_month, tariff_id, new_subscribers,
       CAST(sum(new_subscribers) OVER (PARTITION BY tariff_id ORDER BY signup_month) AS BIGINT)
         AS cumulative_subscribers
FROM m ORDER BY tariff_id NULLS LAST, signup_month
"""

CITY_PLAN_MIX_SQL = f"""
WITH c AS (SELECT s.city, p.tariff_id, p.name AS tariff_name, count(*) AS subscriber_count
           FROM subscribers s JOIN plans p ON p.tariff_id = s.tariff_id
           GROUP BY s.city, p.tariff_id, p.name),
t AS (SELECT *, CAST(sum(subscriber_count) OVER (PARTITION BY city) AS BIGINT) AS city_total
      FROM c)
SELECT city, tariff_id, tariff_name, subscriber_count, city_total,
       {pct_of_counts('subscriber_count', 'city_total')} AS pct_of_city
FROM t ORDER BY city NULLS LAST, subscriber_count DESC, tariff_id
"""

SUBSCRIBER_CONFLICTS_SQL = """
SELECT customer_id, count(*) AS rows,
       count(DISTINCT (name, city, signup_date, tariff_id)) AS versions
FROM subscribers WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT (name, city, signup_date, tariff_id)) >= 2
"""
