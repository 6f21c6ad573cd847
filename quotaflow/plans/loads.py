"""Loading the landing feeds into the published tables.

Each load parses its feed once into a stored table.  Lines that cannot be parsed go to the
lasting table of rejected lines; the others are written as the next version of the table,
checked against its rules, and published only when they break none.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.operators import quality
from quotaflow.plans.catalog import create_table, create_tables
from quotaflow.plans.publish import (PublishResult, discard, read_version, switch_to,
                                     write_version)
from quotaflow.session import stored
from quotaflow.sources import feeds


@dataclass
class LoadOutcome:
    """What a load did: counts, violations per rule and whether the table was replaced."""
    table: str
    accepted: DataFrame
    rejects: DataFrame
    accepted_count: int = 0
    rejected_count: int = 0
    violations: dict = field(default_factory=dict)
    published: bool = False
    table_rows: int | None = None
    message: str = ""


def keep_rejects(namespace: str, feed: str, parsed: DataFrame,
                 table: str = S.REJECTED_LINES) -> None:
    """Add the lines of a parsed feed that have a ``reason`` to a lasting table, each once.

    Lines that the table already holds are left out, so loading files again, or going on
    after a stop, repeats nothing.
    """
    create_table(parsed.sparkSession, namespace, table)
    kept = parsed.sparkSession.table(f"{namespace}.{table}")
    key = ["feed", "file_name", "line_no"]
    (parsed.where(F.col("reason").isNotNull()).withColumn("feed", F.lit(feed))
     .dropDuplicates(key).join(kept.select(*key), key, "left_anti")
     .select(*kept.columns).write.insertInto(f"{namespace}.{table}"))


def archive_rejects(namespace: str, plan_feed: DataFrame, customer_feed: DataFrame,
                    usage_feed: DataFrame) -> DataFrame:
    """Keep the rejected lines of all three feeds; returns the table of rejected lines."""
    keep_rejects(namespace, "plan_feed", feeds.parse_plan_lines(plan_feed))
    keep_rejects(namespace, "customer_feed", feeds.parse_customer_lines(customer_feed))
    keep_rejects(namespace, "usage_feed", feeds.parse_usage_lines(usage_feed))
    return plan_feed.sparkSession.table(f"{namespace}.{S.REJECTED_LINES}")


def line_counts(parsed: DataFrame) -> tuple[int, int]:
    """Accepted and rejected lines of a parsed feed."""
    found = parsed.agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                       F.count_if(F.col("reason").isNotNull()).alias("rejected")).first()
    return found.accepted, found.rejected


def _load(namespace: str, table: str, feed: str, parsed: DataFrame, columns: list[str],
          rules: list[str], parent: DataFrame | None = None) -> LoadOutcome:
    spark = parsed.sparkSession
    create_tables(spark, namespace)
    parsed = stored(parsed, f"parsed-{feed}")
    keep_rejects(namespace, feed, parsed)
    outcome = LoadOutcome(table, feeds.accepted(parsed, columns), feeds.rejects(parsed),
                          *line_counts(parsed))
    if outcome.accepted_count == 0:
        outcome.message = "no line was accepted; nothing loaded"
        return outcome
    path = write_version(outcome.accepted, namespace, table)
    batch = read_version(spark, table, path)
    outcome.violations = {r.rule: r.violations for r in
                          quality.count_violations(batch, table, rules, parent).collect()}
    written = batch.count()
    if any(outcome.violations.values()):
        outcome.message = "batch failed validation; previous rows kept"
    elif written != outcome.accepted_count:
        outcome.message = f"wrote {written} rows for {outcome.accepted_count} accepted lines"
    else:
        switch_to(spark, namespace, table, path)
        outcome.published, outcome.table_rows, outcome.message = True, written, "published"
        return outcome
    discard(spark, path)
    return outcome


def load_plans(spark: SparkSession, plan_feed: DataFrame, namespace: str) -> LoadOutcome:
    """Load plans: unique ids, fees above zero, no negative limit, names within their width."""
    return _load(namespace, S.PLANS, "plan_feed", feeds.parse_plan_lines(plan_feed),
                 feeds.PLAN_COLUMNS, ["primary_key", "range", "text_width"])


def load_subscribers(spark: SparkSession, customer_feed: DataFrame, plans: DataFrame,
                     namespace: str) -> LoadOutcome:
    """Load subscribers: no nulls, unique ids, known plans, texts within their width."""
    return _load(namespace, S.SUBSCRIBERS, "customer_feed",
                 feeds.parse_customer_lines(customer_feed), feeds.CUSTOMER_COLUMNS,
                 ["not_null", "primary_key", "foreign_key", "text_width"], plans)


def load_usage(spark: SparkSession, usage_feed: DataFrame, subscribers: DataFrame,
               namespace: str) -> LoadOutcome:
    """Load usage: unique ids, known customers, no negative usage, known payment statuses."""
    return _load(namespace, S.USAGE_STATS, "usage_feed", feeds.parse_usage_lines(usage_feed),
                 feeds.USAGE_COLUMNS, ["primary_key", "foreign_key", "range", "allowed_values"],
                 subscribers)


def reload_usage_table(spark: SparkSession, namespace: str, usage_feed: DataFrame,
                       subscribers: DataFrame, replace: bool = False) -> PublishResult:
    """Replace the published usage table with a new batch only on request; never append.

    A populated table is kept unless ``replace`` is set.  The batch must have rows
    and pass load_usage's validation; otherwise the table is unchanged and the
    result reports the failure.
    """
    create_tables(spark, namespace)
    current = spark.table(f"{namespace}.{S.USAGE_STATS}")
    if not replace and not current.isEmpty():
        return PublishResult(S.USAGE_STATS, False, current.count(),
                             "table already holds rows; pass replace=True to reload it")
    outcome = load_usage(spark, usage_feed, subscribers, namespace)
    rows = outcome.table_rows if outcome.published else current.count()
    return PublishResult(S.USAGE_STATS, outcome.published, rows, outcome.message)


def full_refresh(spark: SparkSession, namespace: str, plan_feed: DataFrame,
                 customer_feed: DataFrame, usage_feed: DataFrame) -> DataFrame:
    """Create the tables, load all three feeds, validate the batch together, publish it.

    The three tables are published only when the whole batch passes; the result is
    one row per table with its accepted and rejected lines, violations, whether it
    was published and its row count afterwards.
    """
    create_tables(spark, namespace)
    feeds_of = {
        S.PLANS: ("plan_feed", feeds.parse_plan_lines(plan_feed)),
        S.SUBSCRIBERS: ("customer_feed", feeds.parse_customer_lines(customer_feed)),
        S.USAGE_STATS: ("usage_feed", feeds.parse_usage_lines(usage_feed)),
    }
    paths, counts = {}, {}
    for table, (feed, lines) in feeds_of.items():
        parsed = stored(lines, f"parsed-{feed}")
        keep_rejects(namespace, feed, parsed)
        counts[table] = line_counts(parsed)
        paths[table] = write_version(parsed.where(F.col("reason").isNull()), namespace, table)
    report = quality.validate_batch(*(read_version(spark, t, paths[t]) for t in S.TABLES))
    violations = dict.fromkeys(S.TABLES, 0)
    for r in report.collect():
        violations[r.table_name] += r.violations
    passed = not any(violations.values()) and all(accepted for accepted, _ in counts.values())
    for table, path in paths.items():
        if passed:
            switch_to(spark, namespace, table, path)
        else:
            discard(spark, path)
    rows = [(t, *counts[t], violations[t], passed, spark.table(f"{namespace}.{t}").count())
            for t in S.TABLES]
    return spark.createDataFrame(rows, "table_name string, accepted_count bigint, "
                                       "rejected_count bigint, violations bigint, "
                                       "published boolean, row_count bigint")
