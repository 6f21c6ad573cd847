"""Parsing the landing feeds: typed rows for accepted lines, reasons for the rest.

Every feed has the shape (file_name, line_no, line, received_at), one row per
physical line.  Line 1 of each file is the header and is skipped unread.  A data
line loses one trailing carriage return and is split as CSV.  Lines that cannot be
typed are set aside with a reason ('field_count', 'bad_number', 'bad_date') and the
raw text; everything else goes on.  Parsing is one projection per line, so it runs
fully in parallel with no shuffle.

Usage lines carry a repair: an unquoted decimal comma in the data usage splits a
6-field line into 7 fields, so with 7 fields fields 3 and 4 are joined back with a
dot as text ('512','05' is 512.05 and '512','5' is 512.50); with 6 fields any comma
in field 3 becomes a dot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.functions.csvtext import (csv_fields, parse_day_first_date, parse_decimal,
                                         parse_integer, strip_cr, trim_blanks, trim_space)
from quotaflow.session import stored

REJECT_COLUMNS = ["file_name", "line_no", "reason", "raw"]
PLAN_COLUMNS = ["file_name", "line_no", "tariff_id", "name", "monthly_fee", "data_limit",
                "minute_limit", "sms_limit"]
CUSTOMER_COLUMNS = ["file_name", "line_no", "customer_id", "name", "city", "signup_date",
                    "tariff_id"]
USAGE_COLUMNS = ["file_name", "line_no", "stat_id", "customer_id", "data_usage", "minute_usage",
                 "sms_usage", "payment_status"]


def _parsed(feed: DataFrame, fields: Callable[[Callable[[int], Column], Column], dict[str, Column]]) -> DataFrame:
    """Data lines with their field count ``_n`` and the typed ``fields``.

    ``fields`` gets a function from a field's number to its text, and the field count.  All of it
    comes out of a one-row generator of lambda functions.  So the optimizer never copies it into
    filters on the result (accepted or rejected), and Spark doesn't build one generated method from
    it, which would be too long for the JVM to compile.
    """
    def typed(texts: Column) -> Column:
        columns = fields(lambda i: F.try_element_at(texts, F.lit(i + 1)), F.size(texts))
        return F.struct(F.size(texts).alias("_n"), *(c.alias(name) for name, c in columns.items()))

    texts = F.transform(F.array(strip_cr("line")), csv_fields)
    return (feed.where(F.col("line_no") > 1)
            .select("file_name", "line_no", "received_at", F.col("line").alias("raw"),
                    F.inline(F.transform(texts, typed))))


def _empty_to_null(c: Column) -> Column:
    t = trim_space(c)
    return F.when(t != "", t)


def parse_plan_lines(feed: DataFrame) -> DataFrame:
    """Every data line of a plan feed with its typed fields and ``reason`` (null if accepted)."""
    typed = _parsed(feed, lambda text, count: {
        "tariff_id": parse_integer(text(0), "int"),
        "name": trim_space(text(1)),
        "monthly_fee": parse_decimal(text(2), "decimal(8,2)", marks=".,"),
        "data_limit": parse_integer(text(3), "bigint"),
        "minute_limit": parse_integer(text(4), "int"),
        "sms_limit": parse_integer(text(5), "int"),
    })
    numbers = ["tariff_id", "monthly_fee", "data_limit", "minute_limit", "sms_limit"]
    reason = (F.when(F.col("_n") != 6, "field_count")
              .when(_any_null(numbers), "bad_number"))
    return typed.withColumn("reason", reason).drop("_n")


def parse_customer_lines(feed: DataFrame) -> DataFrame:
    """Every data line of a customer feed with its typed fields and ``reason``."""
    typed = _parsed(feed, lambda text, count: {
        "customer_id": parse_integer(text(0), "bigint"),
        "name": _empty_to_null(text(1)),
        "city": _empty_to_null(text(2)),
        "signup_date": parse_day_first_date(text(3)),
        "tariff_id": parse_integer(text(4), "int"),
    })
    reason = (F.when(F.col("_n") != 5, "field_count")
              .when(_any_null(["customer_id", "tariff_id"]), "bad_number")
              .when(F.col("signup_date").isNull(), "bad_date"))
    return typed.withColumn("reason", reason).drop("_n")


def parse_usage_lines(feed: DataFrame) -> DataFrame:
    """Every data line of a usage feed, repaired and typed, with ``reason``."""
    def fields(text: Callable[[int], Column], count: Column) -> dict[str, Column]:
        seven = count == 7

        def shifted(i: int) -> Column:
            return F.when(seven, text(i + 1)).otherwise(text(i))

        used = F.when(seven, F.concat(text(2), F.lit("."), text(3))).otherwise(F.replace(text(2), F.lit(","), F.lit(".")))
        return {
            "stat_id": parse_integer(text(0), "bigint"),
            "customer_id": parse_integer(text(1), "bigint"),
            "data_usage": parse_decimal(used, "decimal(10,2)"),
            "minute_usage": parse_integer(shifted(3), "int"),
            "sms_usage": parse_integer(shifted(4), "int"),
            "payment_status": trim_blanks(shifted(5)),
        }
    typed = _parsed(feed, fields)
    numbers = ["stat_id", "customer_id", "data_usage", "minute_usage", "sms_usage"]
    reason = (F.when(~F.col("_n").isin(6, 7), "field_count")
              .when(_any_null(numbers), "bad_number"))
    return typed.withColumn("reason", reason).drop("_n")


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The accepted lines of a parsed feed, projected to ``columns``."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejects(parsed: DataFrame) -> DataFrame:
    """The rejected lines: file_name, line_no, reason, raw."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def plan_rejects(plan_feed: DataFrame) -> DataFrame:
    """Plan feed lines that cannot be parsed, with position, reason and raw text."""
    return rejects(parse_plan_lines(plan_feed))


def customer_rejects(customer_feed: DataFrame) -> DataFrame:
    """Customer feed lines that cannot be parsed, with position, reason and raw text."""
    return rejects(parse_customer_lines(customer_feed))


def usage_rejects(usage_feed: DataFrame) -> DataFrame:
    """Usage feed lines that cannot be parsed, with position, reason and raw text."""
    return rejects(parse_usage_lines(usage_feed))


def ingest_summary(parsed: DataFrame, sample: int = 10) -> DataFrame:
    """Accepted and rejected counts, the first ``sample`` rejects and how many more there are.

    The lines are parsed once, into a stored row for each stretch of a file with its counts and
    first rejects; both results come from these few rows.
    """
    reject = F.when(F.col("reason").isNotNull(), F.struct("file_name", "line_no", "reason"))
    stretches = stored(parsed.groupBy("file_name", F.expr("line_no div 1000").alias("stretch")).agg(
        F.count_if(reject.isNull()).alias("accepted"), F.count_if(reject.isNotNull()).alias("rejected"),
        F.slice(F.sort_array(F.collect_list(reject)), 1, sample).alias("rejects")), "ingest-summary")
    counts = stretches.agg(F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted_count"),
                           F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected_count"))
    first = (stretches.select(F.inline("rejects")).orderBy("file_name", "line_no").limit(sample)
             .agg(F.sort_array(F.collect_list(F.struct("file_name", "line_no", "reason")))
                  .alias("first_rejects")))
    return (counts.crossJoin(first)
            .select("accepted_count", "rejected_count", "first_rejects",
                    F.greatest(F.col("rejected_count") - F.size("first_rejects"), F.lit(0))
                    .cast("bigint").alias("more_rejects")))


def customer_ingest_summary(customer_feed: DataFrame) -> DataFrame:
    """Summary of a customer load: counts and the first ten rejects."""
    return ingest_summary(parse_customer_lines(customer_feed))


def usage_ingest_summary(usage_feed: DataFrame) -> DataFrame:
    """Summary of a usage load: counts and the first ten rejects."""
    return ingest_summary(parse_usage_lines(usage_feed))


def usage_feed_file_audit(usage_feed: DataFrame) -> DataFrame:
    """Per landed usage file: landing time, data lines, accepted and rejected counts, header check."""
    header = F.upper(F.regexp_replace(strip_cr(F.col("line")), "^\ufeff", ""))
    heads = (usage_feed.groupBy("file_name")
             .agg(F.max("received_at").alias("received_at"),
                  F.coalesce(F.max(F.when(F.col("line_no") == 1, header == S.USAGE_HEADER)),
                             F.lit(False)).alias("header_ok")))
    parsed = parse_usage_lines(usage_feed)
    counts = (parsed.groupBy("file_name")
              .agg(F.count("*").alias("data_lines"),
                   F.count_if(F.col("reason").isNull()).alias("accepted_count"),
                   F.count_if(F.col("reason").isNotNull()).alias("rejected_count")))
    return (heads.join(counts, "file_name", "left")
            .select("file_name", "received_at",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("data_lines", "accepted_count", "rejected_count")],
                    "header_ok"))


def usage_feed_resends(usage_feed: DataFrame) -> DataFrame:
    """Usage records delivered more than once, their first and last copy and whether they agree.

    Grouped on stat_id with plain min/max of structs, so no group is ever collected.
    """
    parsed = accepted(parse_usage_lines(usage_feed), USAGE_COLUMNS + ["received_at"])
    order = F.struct("received_at", "file_name", "line_no")
    values = F.struct("customer_id", "data_usage", "minute_usage", "sms_usage", "payment_status")
    grouped = (parsed.groupBy("stat_id")
               .agg(F.count("*").alias("copies"), F.min(order).alias("_first"),
                    F.max(order).alias("_last"), F.min(values).alias("_lo"),
                    F.max(values).alias("_hi"))
               .where(F.col("copies") >= 2))
    return grouped.select(
        "stat_id", "copies",
        F.col("_first.file_name").alias("first_file"), F.col("_first.line_no").alias("first_line"),
        F.col("_last.file_name").alias("last_file"), F.col("_last.line_no").alias("last_line"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def usage_record_history(usage_feed: DataFrame) -> DataFrame:
    """Every delivered version of each usage record, with the fields that changed since the last one."""
    values = ["customer_id", "data_usage", "minute_usage", "sms_usage", "payment_status"]
    parsed = accepted(parse_usage_lines(usage_feed), USAGE_COLUMNS + ["received_at"])
    delivered = Window.partitionBy("stat_id").orderBy("received_at", "file_name", "line_no")
    before = F.lag(F.struct(*values)).over(delivered)
    versions = parsed.select("*", F.row_number().over(delivered).alias("version"), before.alias("_before"))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values)))
    return versions.select(
        "stat_id", "version", "file_name", "line_no", "received_at", *values,
        F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"))
