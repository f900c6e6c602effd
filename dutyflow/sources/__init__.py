"""Readers and writers: parquet tables, raw CSV file bodies and run-log folders."""
