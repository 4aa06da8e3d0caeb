"""Readers: delimited feeds, raw text lines, landed Parquet tables and published tables."""
