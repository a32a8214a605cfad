"""Aggregates: set unions, row counts and hit ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_union_agg(c: Column) -> Column:
    """Union of the values into an ascending, duplicate-free array; NULLs dropped, ``[]`` when empty.

    ``collect_set`` merges partial sets on each task before the shuffle, so only
    distinct values travel. For an array column, ``explode`` it first.
    """
    return F.sort_array(F.collect_set(c))


def count_rows(df: DataFrame) -> DataFrame:
    """The row count as a one-row table ``n`` (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def hit_ratio(df: DataFrame, predicate: Column, group_cols: list[str], scale: float = 1.0) -> DataFrame:
    """Per group: ``total`` rows, ``hits`` passing ``predicate``, ``ratio = scale * hits / total``.

    True division; a group exists only when it has rows, so the ratio is never
    a division by zero.
    """
    hits = F.count_if(predicate)
    return df.groupBy(*group_cols).agg(hits.alias("hits"), F.count(F.lit(1)).alias("total")).select(
        *group_cols, "hits", "total",
        F.try_divide(F.lit(float(scale)) * F.col("hits"), F.col("total")).alias("ratio"),
    )
