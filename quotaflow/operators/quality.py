"""Integrity checks: the declared keys and business rules, run as validation jobs.

Parquet tables in the session catalog do not enforce NOT NULL, CHECK or key
constraints, so every rule is a job that returns its violations as rows
(table_name, rule, column_name, row_key, ...).  Row rules scan each table once and
emit one row per failed cell; key rules are grouped counts; references are anti
joins against the parent's distinct keys.  ``validate_batch`` counts everything and
decides whether a batch may be published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.operators.common import join_summary

VIOLATION = ["table_name", "rule", "column_name", "row_key"]

# (table, rule) pairs that validate_batch always reports, zero counts included.
BATCH_RULES = [
    (S.PLANS, "not_null"), (S.PLANS, "primary_key"), (S.PLANS, "range"), (S.PLANS, "width"),
    (S.SUBSCRIBERS, "not_null"), (S.SUBSCRIBERS, "primary_key"), (S.SUBSCRIBERS, "foreign_key"),
    (S.SUBSCRIBERS, "width"),
    (S.USAGE_STATS, "not_null"), (S.USAGE_STATS, "primary_key"), (S.USAGE_STATS, "foreign_key"),
    (S.USAGE_STATS, "range"), (S.USAGE_STATS, "allowed_values"), (S.USAGE_STATS, "width"),
]


def _key_text(table: str) -> Column:
    return F.col(S.KEYS[table]).cast("string")


def _cell_violations(df: DataFrame, table: str, rule: str,
                     failures: dict[str, Column]) -> DataFrame:
    """One row per (row, column) whose failure condition is true, in one pass over ``df``."""
    failed = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                       for name, cond in failures.items()]))
    return (df.select(_key_text(table).alias("row_key"), failed.alias("_failed"))
            .where(F.size("_failed") > 0)
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.explode("_failed").alias("column_name"), "row_key"))


def _tables(plans: DataFrame, subscribers: DataFrame, usage: DataFrame) -> dict[str, DataFrame]:
    return {S.PLANS: plans, S.SUBSCRIBERS: subscribers, S.USAGE_STATS: usage}


def check_not_null(plans: DataFrame, subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Every required cell that is null, one row per row and column."""
    parts = [_cell_violations(df, t, "not_null",
                              {f.name: F.col(f.name).isNull() for f in S.SCHEMAS[t].fields})
             for t, df in _tables(plans, subscribers, usage).items()]
    return _union(parts)


def _repeated_keys(df: DataFrame, table: str) -> DataFrame:
    key = S.KEYS[table]
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                    F.lit(key).alias("column_name"),
                    F.col(key).cast("string").alias("row_key"), "occurrences"))


def check_primary_keys(plans: DataFrame, subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Non-null key values held by two or more rows, with the number of rows holding them."""
    return _union([_repeated_keys(df, t)
                   for t, df in _tables(plans, subscribers, usage).items()])


def _missing_references(child: DataFrame, table: str, parent: DataFrame) -> DataFrame:
    """References without a parent row, each with its number of ``rows``.

    Rows are counted per reference first, so each value is looked up once, however many hold it.
    """
    column, _, parent_key = S.FOREIGN_KEYS[table]
    keys = parent.select(F.col(parent_key).alias(column))
    return (child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
            .join(keys, column, "left_anti"))


def _count_orphans(child: DataFrame, table: str, parent: DataFrame) -> DataFrame:
    return _missing_references(child, table, parent).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))


def _orphans(child: DataFrame, table: str, parent: DataFrame) -> DataFrame:
    column = S.FOREIGN_KEYS[table][0]
    missing = _missing_references(child, table, parent).select(column)
    return (join_summary(child, missing, [column])
            .select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                    F.lit(column).alias("column_name"), _key_text(table).alias("row_key"),
                    F.col(column).cast("string").alias("missing_value")))


def check_foreign_keys(plans: DataFrame, subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Child rows whose non-null reference matches no parent row."""
    tables = _tables(plans, subscribers, usage)
    return _union([_orphans(tables[child], child, tables[parent])
                   for child, (_, parent, _) in S.FOREIGN_KEYS.items()])


def count_violations(df: DataFrame, table: str, rules: list[str],
                     parent: DataFrame | None = None) -> DataFrame:
    """Violations of the given rules in one table (rule, violations), zeros included.

    ``parent`` is the table that ``foreign_key`` looks references up in.
    """
    parts = [_row_rule_counts(df, table).select("rule", "violations")
             .where(F.col("rule").isin(rules))]
    keyed = {"primary_key": lambda: _repeated_keys(df, table).agg(F.count("*").alias("violations")),
             "foreign_key": lambda: _count_orphans(df, table, parent)}
    parts += [found().select(F.lit(rule).alias("rule"), "violations")
              for rule, found in keyed.items() if rule in rules]
    return _union(parts)


def _compare(column: str, op: str, bound) -> Column:
    c = F.col(column)
    return {">": c > bound, ">=": c >= bound}[op]


def check_ranges(plans: DataFrame, usage: DataFrame) -> DataFrame:
    """Plans with a non-positive fee or negative limit; usage rows with negative usage."""
    tables = {S.PLANS: plans, S.USAGE_STATS: usage}
    parts = [_cell_violations(df, t, "range",
                              {col: ~_compare(col, op, bound)
                               for col, op, bound in S.RANGE_RULES[t]})
             for t, df in tables.items()]
    return _union(parts)


def check_payment_status_values(usage: DataFrame) -> DataFrame:
    """Usage rows whose status is not null and not exactly PAID, UNPAID or LATE."""
    status = F.col("payment_status")
    return (usage.where(status.isNotNull() & ~status.isin(*S.PAYMENT_STATUSES))
            .select(F.lit(S.USAGE_STATS).alias("table_name"),
                    F.lit("allowed_values").alias("rule"),
                    F.lit("payment_status").alias("column_name"),
                    _key_text(S.USAGE_STATS).alias("row_key"), status.alias("value")))


def _too_wide(column: str, bound) -> Column:
    """Compares with both bounds: the lowest integer has no absolute value of its own type."""
    return (F.col(column) >= F.lit(bound)) | (F.col(column) <= F.lit(-bound))


def check_widths(plans: DataFrame, subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Text longer than its declared width and numbers with more digits than declared."""
    parts = []
    for table, df in _tables(plans, subscribers, usage).items():
        failures = {col: F.char_length(F.col(col)) > width
                    for col, width in S.TEXT_WIDTHS.get(table, {}).items()}
        failures.update({col: _too_wide(col, bound)
                         for col, bound in S.NUMBER_BOUNDS.get(table, {}).items()})
        ordered = {f.name: failures[f.name] for f in S.SCHEMAS[table].fields if f.name in failures}
        parts.append(_cell_violations(df, table, "width", ordered))
    return _union(parts)


def check_one_record_per_customer(usage: DataFrame) -> DataFrame:
    """Customers with more than one usage record this month (a warning, never a failure)."""
    return (usage.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count("*").alias("record_count"))
            .where(F.col("record_count") >= 2))


def _row_rule_counts(df: DataFrame, table: str) -> DataFrame:
    """Failed cells per row rule of one table, all rules counted in a single pass."""
    def failures(conds):
        total = F.lit(0)
        for cond in conds:
            total = total + F.coalesce(cond, F.lit(False)).cast("int")
        return F.sum(total)

    fields = [f.name for f in S.SCHEMAS[table].fields]
    rules = {"not_null": failures([F.col(c).isNull() for c in fields])}
    if table in S.RANGE_RULES:
        rules["range"] = failures([~_compare(c, op, b) for c, op, b in S.RANGE_RULES[table]])
    if table == S.USAGE_STATS:
        status = F.col("payment_status")
        rules["allowed_values"] = F.count_if(status.isNotNull()
                                             & ~status.isin(*S.PAYMENT_STATUSES))
    texts = [F.char_length(F.col(c)) > w for c, w in S.TEXT_WIDTHS.get(table, {}).items()]
    numbers = [_too_wide(c, b) for c, b in S.NUMBER_BOUNDS.get(table, {}).items()]
    rules["text_width"] = failures(texts)
    rules["width"] = failures(texts + numbers)
    counts = df.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(r)
                      for r, expr in rules.items()])
    pairs = ", ".join(f"'{r}', {r}" for r in rules)
    return counts.selectExpr(f"'{table}' AS table_name",
                             f"stack({len(rules)}, {pairs}) AS (rule, violations)")


def validate_batch(plans: DataFrame, subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Violations per table and rule (all 14 pairs, zeros included) across every check.

    Row rules (nulls, ranges, allowed values, widths) are counted in one aggregate pass
    per table; key rules are grouped counts and anti joins.
    """
    tables = _tables(plans, subscribers, usage)
    repeated = (check_primary_keys(plans, subscribers, usage)
                .groupBy("table_name", "rule").agg(F.count("*").alias("violations")))
    orphans = [_count_orphans(tables[child], child, tables[parent])
               .select(F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"), "violations")
               for child, (_, parent, _) in S.FOREIGN_KEYS.items()]
    found = _union([_row_rule_counts(df, t) for t, df in tables.items()] + [repeated, *orphans])
    spark = plans.sparkSession
    rules = _rule_list(spark)
    return (rules.join(F.broadcast(found), ["table_name", "rule"], "left")
            .select("_order", "table_name", "rule",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
            .orderBy("_order").drop("_order"))


def _rule_list(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, t, r) for i, (t, r) in enumerate(BATCH_RULES)],
                                 "_order int, table_name string, rule string")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_NOT_NULL_PARTS = []
for _t in S.TABLES:
    for _f in S.SCHEMAS[_t].fields:
        _NOT_NULL_PARTS.append(
            f"SELECT '{_t}' AS table_name, 'not_null' AS rule, '{_f.name}' AS column_name, "
            f"CAST({S.KEYS[_t]} AS VARCHAR) AS row_key FROM {_t} WHERE {_f.name} IS NULL")
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(_NOT_NULL_PARTS)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'primary_key' AS rule, '{S.KEYS[t]}' AS column_name, "
    f"CAST({S.KEYS[t]} AS VARCHAR) AS row_key, count(*) AS occurrences FROM {t} "
    f"WHERE {S.KEYS[t]} IS NOT NULL GROUP BY {S.KEYS[t]} HAVING count(*) > 1"
    for t in S.TABLES)

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'subscribers' AS table_name, 'foreign_key' AS rule, 'tariff_id' AS column_name,
       CAST(customer_id AS VARCHAR) AS row_key, CAST(tariff_id AS VARCHAR) AS missing_value
FROM subscribers s
WHERE tariff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plans p WHERE p.tariff_id = s.tariff_id)
UNION ALL
SELECT 'usage_stats', 'foreign_key', 'customer_id', CAST(stat_id AS VARCHAR),
       CAST(customer_id AS VARCHAR)
FROM usage_stats u
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.customer_id = u.customer_id)
"""

CHECK_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'range' AS rule, '{col}' AS column_name, "
    f"CAST({S.KEYS[t]} AS VARCHAR) AS row_key FROM {t} WHERE NOT ({col} {op} {bound})"
    for t in (S.PLANS, S.USAGE_STATS) for col, op, bound in S.RANGE_RULES[t])

CHECK_PAYMENT_STATUS_VALUES_SQL = """
SELECT 'usage_stats' AS table_name, 'allowed_values' AS rule, 'payment_status' AS column_name,
       CAST(stat_id AS VARCHAR) AS row_key, payment_status AS value
FROM usage_stats
WHERE payment_status IS NOT NULL AND payment_status NOT IN ('PAID', 'UNPAID', 'LATE')
"""

CHECK_WIDTHS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'width' AS rule, '{col}' AS column_name, "
     f"CAST({S.KEYS[t]} AS VARCHAR) AS row_key FROM {t} WHERE length({col}) > {w}"
     for t in S.TABLES for col, w in S.TEXT_WIDTHS.get(t, {}).items()]
    + [f"SELECT '{t}', 'width', '{col}', CAST({S.KEYS[t]} AS VARCHAR) FROM {t} "
       f"WHERE abs({col}) >= {b}"
       for t in S.TABLES for col, b in S.NUMBER_BOUNDS.get(t, {}).items()])

CHECK_ONE_RECORD_PER_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS record_count FROM usage_stats
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
"""

VALIDATE_BATCH_SQL = f"""
WITH v AS (
  SELECT table_name, rule FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_PRIMARY_KEYS_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_RANGES_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_PAYMENT_STATUS_VALUES_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_WIDTHS_SQL})),
r(o, table_name, rule) AS (VALUES {", ".join(f"({i}, '{t}', '{r}')"
                                            for i, (t, r) in enumerate(BATCH_RULES))})
SELECT r.table_name, r.rule, count(v.rule) AS violations
FROM r LEFT JOIN v ON v.table_name = r.table_name AND v.rule = r.rule
GROUP BY r.o, r.table_name, r.rule ORDER BY r.o
"""
