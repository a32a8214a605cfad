"""Batch jobs over the workload's tables; each takes ``(spark, tables_dir)`` and returns a DataFrame."""
