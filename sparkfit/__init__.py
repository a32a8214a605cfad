"""Robust model fitting on large tables with outliers, and the table work around it, on Spark DataFrames."""
