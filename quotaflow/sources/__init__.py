"""Readers for the published tables and the raw landing feeds."""
