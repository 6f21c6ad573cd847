"""quotaflow: subscriber, usage and billing analytics for mobile operators on Spark.

The library ingests plan, customer and monthly usage feeds, checks them against the
declared keys and business rules, publishes them as Spark tables and answers the
operator's reports (plan mix, signup cohorts, missing usage records, quota
consumption, payment status).  Every job is a plain function from DataFrames to a
DataFrame, built from Spark's own DataFrame and SQL functions.
"""

__version__ = "0.1.0"
