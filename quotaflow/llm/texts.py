"""Text helpers shared by the corpus operators.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed
and carriage return.  Lower-casing touches A-Z only, so results never depend on a locale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_text(text) -> Column:
    """The text, with null counting as empty."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def lower_ascii(text) -> Column:
    """The text with A-Z lower-cased and every other character as it is (null: empty)."""
    t = whole_text(text)
    return (F.when(F.octet_length(t) == F.char_length(t), F.lower(t))
            .otherwise(F.translate(t, UPPER, UPPER.lower())))


def utf8(text) -> Column:
    """The text's UTF-8 bytes (null: empty), the form in which Python code takes texts."""
    return whole_text(text).cast("binary")


def word_count(text) -> Column:
    """Number of words as bigint."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("bigint")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
