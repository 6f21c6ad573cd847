"""One spelling for names and cities."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_spelling(city: str | None) -> str | None:
    """A city without surrounding white space, in upper case and composed; empty counts as null.

    Upper case follows Unicode's rules for no language in particular: i becomes I, and i with a
    combining dot becomes one letter, the dotted capital.
    """
    return unicodedata.normalize("NFC", city.strip().upper()) or None if city is not None else None


def city_spelling(column: str) -> Column:
    """``one_spelling`` of a column; Spark has no function that composes letters."""
    @F.pandas_udf("string")
    def spelled(cities: pd.Series) -> pd.Series:
        return cities.map({c: one_spelling(c) for c in cities.unique()})
    return spelled(column)


def clean_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with tidy ``name`` and ``city``: no surrounding white space, cities in one spelling."""
    name = F.regexp_replace("name", r"(?U)^\s+|\s+\z", "")
    return rows.withColumns({"name": F.nullif(name, F.lit("")), "city": city_spelling("city")})
