"""Shared helpers: DuckDB over the Parquet tables and order-aware result comparison."""

from __future__ import annotations

import datetime
import decimal

import duckdb

TABLES = ["plans", "subscribers", "usage_stats", "plan_feed", "customer_feed", "usage_feed",
          "usage_history", "subscriber_versions"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def same_multiset(a, b) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))
