"""Operators for preparing text corpora: deduplication, mixing, search, scoring, scans and tokens."""
