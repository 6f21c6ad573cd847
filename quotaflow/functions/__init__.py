"""Column-level helpers shared by the jobs (all built-in Spark expressions)."""
