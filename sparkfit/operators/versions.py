"""Collapse re-sent and corrected records to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIXED_WIDTH = (T.BooleanType, T.IntegralType, T.FractionalType, T.DateType, T.TimestampType)


def latest_versions(
    df: DataFrame, key: str, order: str, count_versions: str | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, all columns unchanged.

    Rows equal in ``key`` and ``order`` must be identical copies, so which copy
    wins does not matter. Columns of fixed width are aggregated one by one in a
    hash aggregate that merges copies before the shuffle. Strings and nested
    values need a sort aggregate; there the rows are shuffled first, so that they
    are sorted once only. With ``count_versions``, that column holds the number
    of distinct ``order`` values seen for the key.
    """
    rest = [c for c in df.columns if c != key]
    extra = [F.count_distinct(F.col(order)).cast("int").alias(count_versions)] if count_versions else []
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in rest):
        return df.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in rest], *extra)
    latest = F.max_by(F.struct(*rest), F.col(order)).alias("_latest")
    return df.repartition(F.col(key)).groupBy(key).agg(latest, *extra).select(
        key, *[F.col("_latest." + c).alias(c) for c in rest], *([count_versions] if count_versions else [])
    )
