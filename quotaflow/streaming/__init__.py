"""Structured Streaming jobs over landing folders of CSV files."""
