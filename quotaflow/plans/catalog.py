"""Creating, describing and laying out the published tables in a catalog namespace.

Tables are Parquet tables in Spark's catalog.  Descriptions are attached as table
and column comments when the tables are created and read back from the catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.session import scratch_path

LAYOUT_PROPERTY = "quotaflow.layout"  # table property: columns the files are ordered by


def new_namespace(spark: SparkSession, prefix: str = "quotaflow") -> str:
    """Create a namespace with a unique name whose data lives under the checkpoint root."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, name)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def _ddl_columns(table: str) -> str:
    cols = []
    for field in S.SCHEMAS[table].fields:
        comment = S.COLUMN_DESCRIPTIONS[table][field.name].replace("'", "\\'")
        cols.append(f"{field.name} {field.dataType.simpleString()} COMMENT '{comment}'")
    return ", ".join(cols)


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def create_table(spark: SparkSession, namespace: str, table: str) -> None:
    """Create one declared table with its descriptions, unless it exists."""
    comment = S.TABLE_DESCRIPTIONS[table].replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{table} ({_ddl_columns(table)}) "
              f"USING parquet COMMENT '{comment}'")


def create_tables(spark: SparkSession, namespace: str, reset: bool = False) -> DataFrame:
    """Create plans, subscribers and usage_stats (parents first), repeatably.

    With ``reset`` existing tables are dropped first, children before parents, and
    recreated empty; without it, existing tables and their rows are kept.  Absent
    tables are never an error; other errors surface.  Returns the column listing.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    if reset:
        for table in reversed(S.TABLES):
            spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table} PURGE")
    for table in S.TABLES:
        create_table(spark, namespace, table)
    return describe_tables(spark, namespace)


def describe_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """table_name, position (from 1), column_name, data_type of the three tables."""
    rows = []
    for table in S.TABLES:
        for pos, col in enumerate(spark.catalog.listColumns(f"{namespace}.{table}"), start=1):
            rows.append((table, pos, col.name, col.dataType))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, "
                                       "data_type string")


def data_dictionary(spark: SparkSession, namespace: str) -> DataFrame:
    """The description of each table (column_name null) and of each of its columns."""
    rows = []
    for table in S.TABLES:
        rows.append((table, None, spark.catalog.getTable(f"{namespace}.{table}").description))
        for col in spark.catalog.listColumns(f"{namespace}.{table}"):
            rows.append((table, col.name, col.description))
    return spark.createDataFrame(rows, "table_name string, column_name string, description string")


def layout_columns(spark: SparkSession, namespace: str, table: str) -> list[str]:
    """Columns the table's files are ordered by, sorted by name."""
    properties = {r.key: r.value
                  for r in spark.sql(f"SHOW TBLPROPERTIES {namespace}.{table}").collect()}
    return sorted(c for c in properties.get(LAYOUT_PROPERTY, "").split(",") if c)


def table_inventory(spark: SparkSession, namespace: str) -> DataFrame:
    """Published tables with their row counts and layout columns."""
    out = spark.createDataFrame([], "table_name string, row_count bigint, layout_columns array<string>")
    for table in S.TABLES:
        if not table_exists(spark, namespace, table):
            continue
        layout = layout_columns(spark, namespace, table)
        out = out.union(spark.table(f"{namespace}.{table}").agg(F.count("*").alias("row_count"))
                        .select(F.lit(table).alias("table_name"), "row_count",
                                F.array(*[F.lit(c) for c in layout]).cast("array<string>")))
    return out


def verify_load(spark: SparkSession, namespace: str) -> DataFrame:
    """Row count of each of the three published tables (0 for an empty or absent table)."""
    parts = []
    for table in S.TABLES:
        if table_exists(spark, namespace, table):
            parts.append(spark.table(f"{namespace}.{table}").agg(F.count("*").alias("row_count"))
                         .select(F.lit(table).alias("table_name"), "row_count"))
        else:
            parts.append(spark.range(1).select(F.lit(table).alias("table_name"),
                                               F.lit(0).cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
