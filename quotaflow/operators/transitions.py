"""How payment statuses follow each other from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.schema import PAYMENT_STATUSES

WORST_LAST = ("PAID", "UNPAID", "LATE")


def payment_status_transitions(history: DataFrame) -> DataFrame:
    """Transitions between the worst statuses of consecutive months, and the way to LATE.

    The statuses are taken as a Markov chain: ``expected_months_to_late`` is the mean number of
    months until a customer with ``from_status`` is first late if the shares held every month.
    """
    months = (history.where(F.col("payment_status").isin(*PAYMENT_STATUSES))
              .groupBy("customer_id", F.trunc("billing_month", "month").alias("month"))
              .agg(F.max(F.array_position(F.lit(list(WORST_LAST)), F.col("payment_status"))).alias("status")))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    follows = F.lead("month").over(by_month) == F.add_months("month", 1)
    steps = (months.select(F.col("status").alias("a"), F.when(follows, F.lead("status").over(by_month)).alias("b"))
             .where("b IS NOT NULL"))
    pairs = [(a, b) for a in range(3) for b in range(3)]
    counts = steps.agg(*(F.count_if((F.col("a") == a + 1) & (F.col("b") == b + 1)).alias(f"n{a}{b}")
                         for a, b in pairs))
    for a in range(3):
        counts = counts.withColumn(f"n{a}", F.expr(f"n{a}0 + n{a}1 + n{a}2"))
    expected = [_months_to_late(0, 1), _months_to_late(1, 0), F.lit(0.0)]
    rows = F.array(*(F.struct(
        F.lit(WORST_LAST[a]).alias("from_status"), F.lit(WORST_LAST[b]).alias("to_status"),
        F.col(f"n{a}{b}").alias("transitions"), F.try_divide(f"n{a}{b}", f"n{a}").alias("share"),
        expected[a].alias("expected_months_to_late")) for a, b in pairs))
    return counts.select(F.inline(rows))


def _months_to_late(a: int, b: int) -> Column:
    """Mean months from status ``a`` when ``b`` is the other status that is not late.

    The two equations e(a) = 1 + p(a,a) e(a) + p(a,b) e(b) are solved with counts instead of
    shares; status b matters only if a leads to it.
    """
    leave_a, leave_b = (F.expr(f"double(n{s} - n{s}{s})") for s in (a, b))
    to_b, to_a = F.col(f"n{a}{b}").cast("double"), F.col(f"n{b}{a}").cast("double")
    both = leave_a * leave_b - to_b * to_a
    through_b = F.when(both > 0, (leave_b * F.col(f"n{a}") + to_b * F.col(f"n{b}")) / both)
    return F.when(to_b > 0, through_b).when(leave_a > 0, F.col(f"n{a}") / leave_a)


PAYMENT_STATUS_TRANSITIONS_SQL = """
WITH s(status, rank) AS (VALUES ('PAID', 1), ('UNPAID', 2), ('LATE', 3)),
m AS (
  SELECT customer_id, CAST(date_trunc('month', billing_month) AS DATE) AS month, max(rank) AS rank
  FROM usage_history JOIN s ON status = payment_status GROUP BY ALL),
n AS (
  SELECT a.status AS f, b.status AS t, count(y.rank) AS n
  FROM s a CROSS JOIN s b LEFT JOIN m x ON x.rank = a.rank
  LEFT JOIN m y ON y.customer_id = x.customer_id AND y.month = x.month + INTERVAL 1 MONTH AND y.rank = b.rank
  GROUP BY ALL),
p AS (SELECT *, n / nullif(sum(n) OVER (PARTITION BY f), 0) AS share FROM n),
w AS (
  SELECT max(share) FILTER (f = 'PAID' AND t = 'PAID') AS pp, max(share) FILTER (f = 'PAID' AND t = 'UNPAID') AS pu,
         max(share) FILTER (f = 'UNPAID' AND t = 'PAID') AS up, max(share) FILTER (f = 'UNPAID' AND t = 'UNPAID') AS uu
  FROM p)
SELECT f, t, n, share, CASE f
  WHEN 'LATE' THEN 0
  WHEN 'PAID' THEN CASE WHEN pu > 0 THEN (1 - uu + pu) / nullif((1 - pp) * (1 - uu) - pu * up, 0)
                        ELSE 1 / nullif(1 - pp, 0) END
  ELSE CASE WHEN up > 0 THEN (1 - pp + up) / nullif((1 - pp) * (1 - uu) - pu * up, 0)
            ELSE 1 / nullif(1 - uu, 0) END END
FROM p, w
"""
