"""Jobs that bring delivered lines and closed months into tables that already hold rows."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.functions.spelling import clean_texts
from quotaflow.operators.common import join_summary
from quotaflow.plans.catalog import create_table
from quotaflow.plans.loads import keep_rejects
from quotaflow.plans.publish import publish, switch_to, write_version
from quotaflow.session import stored
from quotaflow.sources import feeds

PENDING = "quotaflow.rollover"  # table property: versions of both tables that belong together
_DELIVERY = ["received_at", "file_name", "line_no"]  # the later line of a record wins


def _latest(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last delivered line of each key, found by a maximum: no group is gathered."""
    return (lines.groupBy(key)
            .agg(F.max_by(F.struct(*columns), F.struct(*_DELIVERY)).alias("_line"))
            .select(key, "_line.*"))


def _quarantine(namespace: str, feed: str, accepted: DataFrame, rules: dict) -> DataFrame:
    """The accepted lines that break no rule; the others go to ``quarantined_lines``.

    ``rules`` maps the name of each rule to the condition that breaks it.  The lines are read
    twice, so they should come from stored ones.
    """
    broken = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    checked = accepted.withColumn("reason", F.nullif(broken, F.lit("")))
    keep_rejects(namespace, feed, checked, S.QUARANTINED_LINES)
    return checked.where(F.col("reason").isNull())


def publish_clean_usage(spark: SparkSession, namespace: str, usage_feed: DataFrame,
                        subscribers: DataFrame) -> DataFrame:
    """Publish the latest usable line of each usage record; returns ``usage_records``.

    Lines that cannot be parsed go to ``rejected_lines``; lines of unknown customers, with
    negative usage or an unknown payment status go to ``quarantined_lines`` and do not hold
    up the others.  The table keeps its rows when no line is usable.
    """
    usable = _usable_usage(namespace, usage_feed, subscribers)
    create_table(spark, namespace, S.USAGE_RECORDS)
    if not usable.isEmpty():
        columns = [f.name for f in S.USAGE_RECORDS_SCHEMA.fields if f.name != "stat_id"]
        publish(_latest(usable, "stat_id", columns), namespace, S.USAGE_RECORDS)
    return spark.table(f"{namespace}.{S.USAGE_RECORDS}")


def _usable_usage(namespace: str, usage_feed: DataFrame, subscribers: DataFrame) -> DataFrame:
    """The lines that can become usage records; the others are set aside with their reasons."""
    parsed = stored(feeds.parse_usage_lines(usage_feed), "parsed-usage")
    keep_rejects(namespace, "usage_feed", parsed)
    accepted = parsed.where(F.col("reason").isNull())
    known = subscribers.select("customer_id").distinct()
    # Stored first: so few ids are known to be few, and the lines needn't be shuffled to join them.
    unknown = stored(accepted.select("customer_id").distinct().join(known, "customer_id", "left_anti")
                     .withColumn("_unknown", F.lit(True)), "unknown-customers")
    checked = join_summary(accepted, unknown, ["customer_id"], "left")
    return _quarantine(namespace, "usage_feed", checked, {
        "unknown_customer": F.col("_unknown"),
        "negative_usage": F.least("data_usage", "minute_usage", "sms_usage") < 0,
        "payment_status": ~F.col("payment_status").isin(*S.PAYMENT_STATUSES),
    })


def merge_subscribers(spark: SparkSession, namespace: str, customer_feed: DataFrame,
                      plans: DataFrame) -> DataFrame:
    """Add new customers and update known ones from delivered files; returns ``subscribers``.

    A customer's latest usable line replaces all rows of that customer; other rows stay.
    Lines that cannot be parsed go to ``rejected_lines``; lines without a name or city, with
    too long ones or on an unknown plan go to ``quarantined_lines``.
    """
    return replace_customers(spark, namespace, delivered_customers(namespace, customer_feed, plans))


def delivered_customers(namespace: str, customer_feed: DataFrame, plans: DataFrame) -> DataFrame:
    """The latest usable line of each customer; the other lines are set aside with their reasons."""
    offered = plans.select("tariff_id").distinct().withColumn("_offered", F.lit(True))
    widths = S.TEXT_WIDTHS[S.SUBSCRIBERS]
    parsed = stored(feeds.parse_customer_lines(customer_feed), "parsed-customers")
    keep_rejects(namespace, "customer_feed", parsed)
    accepted = stored(parsed.where(F.col("reason").isNull()).join(offered, "tariff_id", "left"), "checked-customers")
    usable = _quarantine(namespace, "customer_feed", accepted, {
        "missing_text": F.col("name").isNull() | F.col("city").isNull(),
        "text_width": ((F.char_length("name") > widths["name"])
                       | (F.char_length("city") > widths["city"])),
        "unknown_plan": F.col("_offered").isNull(),
    })
    return _latest(usable, "customer_id", ["name", "city", "signup_date", "tariff_id"])


def replace_customers(spark: SparkSession, namespace: str, delivered: DataFrame) -> DataFrame:
    """Publish ``subscribers`` with the delivered row of each customer in place of its old rows."""
    create_table(spark, namespace, S.SUBSCRIBERS)
    current = spark.table(f"{namespace}.{S.SUBSCRIBERS}")
    merged = (current.join(delivered.select("customer_id"), "customer_id", "left_anti")
              .unionByName(delivered))
    publish(merged, namespace, S.SUBSCRIBERS)
    return spark.table(f"{namespace}.{S.SUBSCRIBERS}")


def archive_usage_month(spark: SparkSession, namespace: str, usage: DataFrame,
                        subscribers: DataFrame, month: datetime.date,
                        replace: bool = False) -> DataFrame:
    """Add the usage records of a closed month to ``usage_history``; returns the history.

    A month that the history already holds is kept unless ``replace`` is set, and without
    usage records nothing changes.  Each record gets the customer's plan, or null when the
    customer's rows name several plans or none.
    """
    create_table(spark, namespace, S.USAGE_HISTORY)
    history = spark.table(f"{namespace}.{S.USAGE_HISTORY}")
    rows = _with_month(history, usage, subscribers, month, replace)
    if rows is not None:
        publish(rows, namespace, S.USAGE_HISTORY)
    return spark.table(f"{namespace}.{S.USAGE_HISTORY}")


def _in_month(month: datetime.date) -> Column:
    """Whether a row was billed in ``month``; as a range of days, so that files of other months are skipped."""
    first_day = F.lit(month.replace(day=1))
    return F.col("billing_month").between(first_day, F.last_day(first_day))


def _with_month(history: DataFrame, usage: DataFrame, subscribers: DataFrame, month: datetime.date,
                replace: bool = False) -> DataFrame | None:
    """The history with ``usage`` as its ``month``, or None if there is nothing to add."""
    first_day = F.lit(month.replace(day=1))
    in_month = _in_month(month)
    if usage.isEmpty() or (not replace and not history.where(in_month).isEmpty()):
        return None
    plan = F.col("tariff_id")
    # Stored first: a join of two plain tables can split a customer with very many records.
    held = stored(subscribers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                  .agg(F.when((F.min(plan) == F.max(plan)) & (F.count(plan) == F.count("*")),
                              F.min(plan)).alias("tariff_id")), "plans-held")
    closed = usage.join(held, "customer_id", "left").withColumn("billing_month", first_day)
    return history.where(~F.coalesce(in_month, F.lit(False))).unionByName(closed.select(*history.columns))


def month_end_rollover(spark: SparkSession, namespace: str, usage_feed: DataFrame,
                       subscribers: DataFrame, month: datetime.date) -> bool:
    """Move ``usage_stats`` to the history as ``month`` and fill it from delivered files, both or neither.

    Returns whether the month was closed.  Nothing changes when the history already holds the
    month, ``usage_stats`` is empty or no line is usable.  Both new versions are written and noted
    in one catalog operation before either table changes; a run that stops after that is completed
    by the next one, and one that stops before has changed nothing.
    """
    for table in (S.USAGE_HISTORY, S.USAGE_STATS):
        create_table(spark, namespace, table)
    _complete_rollover(spark, namespace)
    history, usage = (spark.table(f"{namespace}.{t}") for t in (S.USAGE_HISTORY, S.USAGE_STATS))
    closed = _with_month(history, usage, subscribers, month)
    if closed is None:
        return False
    usable = _usable_usage(namespace, usage_feed, subscribers)
    if usable.isEmpty():
        return False
    columns = [f.name for f in S.USAGE_SCHEMA.fields if f.name != "stat_id"]
    paths = [write_version(closed, namespace, S.USAGE_HISTORY),
             write_version(_latest(usable, "stat_id", columns), namespace, S.USAGE_STATS)]
    spark.sql(f"ALTER TABLE {namespace}.{S.USAGE_HISTORY} SET TBLPROPERTIES ('{PENDING}' = '{'|'.join(paths)}')")
    _complete_rollover(spark, namespace)
    return True


def _complete_rollover(spark: SparkSession, namespace: str) -> None:
    """Make the versions of a noted rollover, if there is one, the rows of both tables."""
    history = f"{namespace}.{S.USAGE_HISTORY}"
    noted = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {history}").collect()}.get(PENDING)
    if noted:
        for table, path in zip((S.USAGE_HISTORY, S.USAGE_STATS), noted.split("|")):
            switch_to(spark, namespace, table, path)
        spark.sql(f"ALTER TABLE {history} UNSET TBLPROPERTIES ('{PENDING}')")


def clean_subscribers(spark: SparkSession, namespace: str, subscribers: DataFrame, versions: DataFrame,
                      plans: DataFrame) -> DataFrame:
    """Publish one repaired record per customer; returns ``subscribers``.

    Rows of a customer that agree once names and cities are cleaned are its record; otherwise its
    latest saved version is.  Customers without a usable record go to ``quarantined_subscribers``
    with the reasons.
    """
    columns = ["name", "city", "signup_date", "tariff_id"]
    own = clean_texts(subscribers).where(F.col("customer_id").isNotNull()).distinct().groupBy("customer_id").agg(
        F.count("*").alias("_rows"), F.min(F.struct(*columns)).alias("_own"))
    latest = versions.groupBy("customer_id").agg(
        F.max_by(F.struct(*columns), F.struct("recorded_at", "version_id")).alias("_saved"))
    latest = clean_texts(latest.select("customer_id", "_saved.*")).select(
        "customer_id", F.struct(*columns).alias("_saved"))
    record = F.when(F.col("_rows") == 1, F.col("_own")).otherwise(F.col("_saved"))
    offered = plans.select("tariff_id").distinct().withColumn("_offered", F.lit(True))
    widths = S.TEXT_WIDTHS[S.SUBSCRIBERS]
    rules = {
        "rows_disagree": (F.col("_rows") > 1) & F.col("_saved").isNull(),
        "missing_value": F.greatest(*(F.col(c).isNull() for c in columns)),
        "text_width": (F.char_length("name") > widths["name"]) | (F.char_length("city") > widths["city"]),
        "unknown_plan": F.col("tariff_id").isNotNull() & F.col("_offered").isNull(),
    }
    reason = F.concat_ws(",", *(F.when(broken, F.lit(rule)) for rule, broken in rules.items()))
    checked = stored(own.join(latest, "customer_id", "left").withColumn("_record", record)
                     .select("customer_id", "_rows", "_saved", "_record.*").join(offered, "tariff_id", "left")
                     .withColumn("reason", reason), "clean-subscribers")
    publish(checked.where("reason <> ''"), namespace, S.QUARANTINED_SUBSCRIBERS)
    publish(checked.where("reason = ''"), namespace, S.SUBSCRIBERS)
    return spark.table(f"{namespace}.{S.SUBSCRIBERS}")
