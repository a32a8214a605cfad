"""Declared schemas, table readers and writers, and versioned Parquet tables."""
