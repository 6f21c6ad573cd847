"""Exact percentages and ratio tests on decimals.

Shares are computed in decimal arithmetic and rounded half away from zero to two
places from the exact quotient.  Going through a double would round 80.125 down to
80.12 for some inputs, so counts are cast to decimal before dividing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PCT_TYPE = "decimal(12,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part, whole) -> Column:
    """``part * 100 / whole`` rounded half away from zero to 2 places, as decimal(12,2).

    Null when ``whole`` is zero or null.  Both arguments may be counts or decimals.
    """
    p = _col(part).cast("decimal(20,2)")
    w = _col(whole).cast("decimal(20,2)")
    quotient = F.try_divide(p * F.lit(100), w)
    return F.round(quotient, 2).cast(PCT_TYPE)


def usage_pct(usage, limit) -> Column:
    """Share of an allowance used, ``usage * 100 / limit``; null when the limit is 0 or null."""
    u = _col(usage).cast("decimal(20,2)")
    lim = _col(limit).cast("decimal(20,0)")
    quotient = F.when(lim != 0, F.try_divide(u * F.lit(100), lim))
    return F.round(quotient, 2).cast(PCT_TYPE)


def as_decimal(value) -> Decimal:
    """A threshold given as float, string or Decimal, turned into an exact Decimal."""
    return value if isinstance(value, Decimal) else Decimal(str(value))


def at_least_share(usage, limit, share) -> Column:
    """``usage >= limit * share`` compared exactly in decimal arithmetic; null usage fails."""
    share = as_decimal(share)
    return F.coalesce(_col(usage) >= _col(limit).cast("decimal(20,0)") * F.lit(share), F.lit(False))


def pct_exact(part, whole) -> Column:
    """``part * 100 / whole`` rounded half away from zero to 2 places, without a first rounding.

    For amounts with 2 places of any size; null when ``whole`` is null, zero or negative.
    """
    p = (_col(part).cast("decimal(20,2)") * 100).cast("decimal(24,0)")
    w = (_col(whole).cast("decimal(20,2)") * 100).cast("decimal(24,0)")
    w = F.when(w > 0, w)
    doubled = F.abs(p) * 20000 + w
    hundredths = ((doubled - doubled % (w * 2)) / (w * 2)).cast("decimal(30,0)")
    return F.when(p < 0, -hundredths).otherwise(hundredths) / 100
