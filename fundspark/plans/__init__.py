"""End-to-end jobs.  Each public job takes ``(spark, tables_dir, ...)`` where
``tables_dir`` holds the raw Parquet tables, and returns a DataFrame."""
