"""Reports, checks and estimates over the published tables."""
