"""End-to-end jobs; each public job takes ``(spark, tables_dir)`` and returns a DataFrame."""
