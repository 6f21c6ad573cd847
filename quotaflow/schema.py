"""Declared tables: columns, types, descriptions and business rules.

The three published tables are ``plans`` (the plan catalogue), ``subscribers`` (one
row per customer) and ``usage_stats`` (the current month's usage, meant to be one
record per customer).  The landing feeds hold raw CSV lines.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLANS = "plans"
SUBSCRIBERS = "subscribers"
USAGE_STATS = "usage_stats"
USAGE_HISTORY = "usage_history"
SUBSCRIBER_VERSIONS = "subscriber_versions"
USAGE_RECORDS = "usage_records"
REJECTED_LINES = "rejected_lines"
QUARANTINED_LINES = "quarantined_lines"
QUARANTINED_SUBSCRIBERS = "quarantined_subscribers"
PLAN_COUNTS = "plan_counts"
TABLES = (PLANS, SUBSCRIBERS, USAGE_STATS)  # parents first

PLANS_SCHEMA = T.StructType([
    T.StructField("tariff_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("monthly_fee", T.DecimalType(8, 2)),
    T.StructField("data_limit", T.LongType()),
    T.StructField("minute_limit", T.IntegerType()),
    T.StructField("sms_limit", T.IntegerType()),
])

SUBSCRIBERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("tariff_id", T.IntegerType()),
])

USAGE_SCHEMA = T.StructType([
    T.StructField("stat_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("data_usage", T.DecimalType(10, 2)),
    T.StructField("minute_usage", T.IntegerType()),
    T.StructField("sms_usage", T.IntegerType()),
    T.StructField("payment_status", T.StringType()),
])

# Usage records of closed months, with the plan the customer had.
USAGE_HISTORY_SCHEMA = T.StructType([
    T.StructField("stat_id", T.LongType()),
    T.StructField("billing_month", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("tariff_id", T.IntegerType()),
    *USAGE_SCHEMA.fields[2:],
])

# Usage records with the delivered line that each one comes from.
USAGE_RECORDS_SCHEMA = T.StructType([
    *USAGE_SCHEMA.fields,
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

SUBSCRIBER_VERSIONS_SCHEMA = T.StructType([
    T.StructField("version_id", T.LongType()),
    *SUBSCRIBERS_SCHEMA.fields,
    T.StructField("recorded_at", T.TimestampType()),
])

# Lines set aside, for rejected and for quarantined lines alike.
SET_ASIDE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])

# Customers whose records cannot be published, with the reasons.
QUARANTINED_SUBSCRIBERS_SCHEMA = T.StructType([
    *SUBSCRIBERS_SCHEMA.fields, T.StructField("reason", T.StringType())])

PLAN_COUNTS_SCHEMA = T.StructType([
    T.StructField("tariff_id", T.IntegerType()),
    T.StructField("customer_count", T.LongType()),
])

SCHEMAS = {PLANS: PLANS_SCHEMA, SUBSCRIBERS: SUBSCRIBERS_SCHEMA, USAGE_STATS: USAGE_SCHEMA,
           USAGE_HISTORY: USAGE_HISTORY_SCHEMA, SUBSCRIBER_VERSIONS: SUBSCRIBER_VERSIONS_SCHEMA,
           USAGE_RECORDS: USAGE_RECORDS_SCHEMA, REJECTED_LINES: SET_ASIDE_SCHEMA,
           QUARANTINED_LINES: SET_ASIDE_SCHEMA,
           QUARANTINED_SUBSCRIBERS: QUARANTINED_SUBSCRIBERS_SCHEMA, PLAN_COUNTS: PLAN_COUNTS_SCHEMA}

# The first column of each table is its key.
KEYS = {PLANS: "tariff_id", SUBSCRIBERS: "customer_id", USAGE_STATS: "stat_id"}

# Child table -> (referencing column, parent table, parent key).
FOREIGN_KEYS = {
    SUBSCRIBERS: ("tariff_id", PLANS, "tariff_id"),
    USAGE_STATS: ("customer_id", SUBSCRIBERS, "customer_id"),
}

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Header line of each landing file.
PLAN_HEADER = "TARIFF_ID,NAME,MONTHLY_FEE,DATA_LIMIT,MINUTE_LIMIT,SMS_LIMIT"
CUSTOMER_HEADER = "CUSTOMER_ID,NAME,CITY,SIGNUP_DATE,TARIFF_ID"
USAGE_HEADER = "STAT_ID,CUSTOMER_ID,DATA_USAGE,MINUTE_USAGE,SMS_USAGE,PAYMENT_STATUS"

# Allowed payment statuses, exactly as stored.
PAYMENT_STATUSES = ("PAID", "UNPAID", "LATE")

# Declared text widths (characters) per table and column.
TEXT_WIDTHS = {
    PLANS: {"name": 50},
    SUBSCRIBERS: {"name": 50, "city": 50},
    USAGE_STATS: {"payment_status": 10},
}

# Declared numeric widths: a value must stay below this bound in absolute value.
NUMBER_BOUNDS = {
    PLANS: {"monthly_fee": 10 ** 6, "data_limit": 10 ** 10, "minute_limit": 10 ** 6,
            "sms_limit": 10 ** 6},
    USAGE_STATS: {"data_usage": 10 ** 8, "minute_usage": 10 ** 6, "sms_usage": 10 ** 6},
}

# Range rules: (column, comparison, bound); a null value passes.
RANGE_RULES = {
    PLANS: [("monthly_fee", ">", 0), ("data_limit", ">=", 0), ("minute_limit", ">=", 0),
            ("sms_limit", ">=", 0)],
    USAGE_STATS: [("data_usage", ">=", 0), ("minute_usage", ">=", 0), ("sms_usage", ">=", 0)],
}

TABLE_DESCRIPTIONS = {
    PLANS: "Plan catalogue: the plans offered with their monthly fee and included allowances.",
    SUBSCRIBERS: "Subscribers: one row per customer with home city, signup date and current plan.",
    USAGE_STATS: "Current month usage: data, minutes and messages used and the payment status "
                 "of the month, meant to be one record per customer.",
    USAGE_HISTORY: "Usage records of closed billing months.",
    USAGE_RECORDS: "Usage records from delivered files, one per record id.",
    REJECTED_LINES: "Feed lines that could not be parsed, kept after their files are gone.",
    QUARANTINED_LINES: "Feed lines that were parsed but break a rule of their table.",
    QUARANTINED_SUBSCRIBERS: "Customers left out of subscribers because their record is unusable.",
    PLAN_COUNTS: "Customers per plan, kept in step with subscribers.",
}

COLUMN_DESCRIPTIONS = {
    PLANS: {
        "tariff_id": "Plan key.",
        "name": "Plan name as marketed; two plans may share a name.",
        "monthly_fee": "Monthly fee in the local currency; must be above zero.",
        "data_limit": "Included mobile data per month in MB; 0 means data is not included.",
        "minute_limit": "Included voice minutes per month; 0 means calls are not included.",
        "sms_limit": "Included text messages per month; 0 means messages are not included.",
    },
    SUBSCRIBERS: {
        "customer_id": "Customer key.",
        "name": "Customer's first name(s).",
        "city": "Home city, written in upper case.",
        "signup_date": "Day the customer signed up, without a time of day.",
        "tariff_id": "Current plan of the customer; refers to plans.",
    },
    USAGE_STATS: {
        "stat_id": "Usage record key.",
        "customer_id": "Customer the record belongs to; refers to subscribers.",
        "data_usage": "Mobile data used this month in MB.",
        "minute_usage": "Voice minutes used this month.",
        "sms_usage": "Text messages sent this month.",
        "payment_status": "Payment state of the month's bill: PAID, UNPAID or LATE (overdue).",
    },
}
COLUMN_DESCRIPTIONS[USAGE_HISTORY] = {
    **COLUMN_DESCRIPTIONS[USAGE_STATS],
    "billing_month": "First day of the billing month.",
    "tariff_id": "Plan of the customer in that month; refers to plans.",
}
COLUMN_DESCRIPTIONS[USAGE_RECORDS] = {
    **COLUMN_DESCRIPTIONS[USAGE_STATS],
    "file_name": "Landed file that delivered the record.",
    "line_no": "Line number in the file, from 1.",
}
COLUMN_DESCRIPTIONS[REJECTED_LINES] = {
    "feed": "Kind of feed: plan_feed, customer_feed or usage_feed.",
    "file_name": "Landed file that held the line.",
    "line_no": "Line number in the file, from 1.",
    "received_at": "When the file landed.",
    "reason": "Why the line was set aside.",
    "raw": "The line as it was delivered.",
}
COLUMN_DESCRIPTIONS[QUARANTINED_LINES] = COLUMN_DESCRIPTIONS[REJECTED_LINES]
COLUMN_DESCRIPTIONS[QUARANTINED_SUBSCRIBERS] = {
    **COLUMN_DESCRIPTIONS[SUBSCRIBERS], "reason": "Broken rules, comma-separated."}
COLUMN_DESCRIPTIONS[PLAN_COUNTS] = {
    "tariff_id": "Plan key; null for customers without a plan.",
    "customer_count": "Customers with a record on the plan."}
