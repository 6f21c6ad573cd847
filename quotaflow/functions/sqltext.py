"""Text snippets for the DuckDB reference SQL kept beside each report.

DuckDB divides decimals through doubles, so the reference statements round with
integer arithmetic: hundredths of a percent, half away from zero.
"""


def pct_of_counts(part: str, whole: str) -> str:
    """SQL for ``part * 100 / whole`` rounded half away from zero to 2 places (counts >= 0)."""
    return (f"CAST(CAST((20000 * CAST({part} AS HUGEINT) + ({whole})) // (2 * ({whole})) "
            f"AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2))")


def pct_of_limit(usage: str, limit: str) -> str:
    """SQL for ``usage * 100 / limit`` (usage with 2 decimals) rounded half away from zero."""
    n = f"(CAST(ROUND({usage} * 100) AS HUGEINT) * 100)"
    d = f"CAST({limit} AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 OR {usage} IS NULL THEN NULL ELSE CAST(CAST(sign({n}) * "
            f"((2 * abs({n}) + {d}) // (2 * {d})) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END")


# The joined usage rows most reports start from.
JOINED_USAGE = """
    SELECT u.stat_id, u.customer_id, u.data_usage, u.minute_usage, u.sms_usage,
           u.payment_status, s.name, s.city, s.signup_date, s.tariff_id,
           p.name AS tariff_name, p.monthly_fee, p.data_limit, p.minute_limit, p.sms_limit
    FROM usage_stats u
    JOIN subscribers s ON s.customer_id = u.customer_id
    JOIN plans p ON p.tariff_id = s.tariff_id
"""
