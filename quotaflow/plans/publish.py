"""Publishing a table's new rows all at once.

Every batch is written to a folder of its own, which nobody reads yet.  One catalog
operation then points the table at that folder, so readers see the old rows or the new
ones and a job that stops midway leaves the table as it was.  The table itself stays,
with its descriptions.  Folders of earlier versions are kept for queries still reading
them; remove them when their time has passed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotaflow import schema as S
from quotaflow.plans.catalog import LAYOUT_PROPERTY, create_table


@dataclass
class PublishResult:
    table: str
    published: bool
    rows: int
    message: str


def write_version(df: DataFrame, namespace: str, table: str) -> str:
    """Write the table's declared columns of ``df`` into a new folder; returns its path."""
    home = df.sparkSession.catalog.getDatabase(namespace).locationUri.rstrip("/")
    path = f"{home}/{table}_{uuid.uuid4().hex}"
    columns = [df[f.name].cast(f.dataType).alias(f.name) for f in S.SCHEMAS[table].fields]
    df.select(*columns).write.mode("errorifexists").parquet(path)
    return path


def read_version(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(S.SCHEMAS[table]).parquet(path)


def switch_to(spark: SparkSession, namespace: str, table: str, path: str,
              layout: list[str] | None = None) -> None:
    """Make the rows in ``path`` the table's rows."""
    target = f"{namespace}.{table}"
    spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES "
              f"('{LAYOUT_PROPERTY}' = '{','.join(layout or [])}')")


def discard(spark: SparkSession, path: str) -> None:
    """Remove a version that this job wrote and did not publish."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def publish(df: DataFrame, namespace: str, table: str, expected_rows: int | None = None,
            layout: list[str] | None = None) -> PublishResult:
    """Replace the rows of ``namespace.table`` with those of ``df``.

    If ``expected_rows`` is given and another number was written, the table keeps its rows.
    ``df`` may read the table itself.
    """
    spark = df.sparkSession
    create_table(spark, namespace, table)
    path = write_version(df, namespace, table)
    rows = read_version(spark, table, path).count()
    if expected_rows is not None and rows != expected_rows:
        discard(spark, path)
        return PublishResult(table, False, rows,
                             f"wrote {rows} rows, expected {expected_rows}; kept previous rows")
    switch_to(spark, namespace, table, path, layout)
    return PublishResult(table, True, rows, "published")
