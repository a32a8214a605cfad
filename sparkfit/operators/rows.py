"""Row-level table operators: naming and casting, preview, doubling, replication, grouped maps."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.draws import uniform

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def name_and_cast(df: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Select ``(source, name, type)`` triples: each source column renamed and cast.

    Casts are exact: a value that does not fit the target type is an error under
    ANSI mode, so check or filter such rows first (``fits_int``).
    """
    return df.select(*[F.col(src).cast(typ).alias(name) for src, name, typ in columns])


def fits_int(c: Column) -> Column:
    """True when a non-NULL integer value lies inside the 32-bit range."""
    return c.between(F.lit(INT_MIN), F.lit(INT_MAX))


def preview(df: DataFrame, n: int = 20, truncate: bool | int = False, show: bool = True) -> DataFrame:
    """The first ``n`` rows; printed like ``show`` when ``show`` is set, with cells cut or whole.

    Returns the previewed rows, values unchanged, as a DataFrame.
    """
    head = df.limit(n)
    if show:
        head.show(n, truncate=truncate)
    return head


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions without changing them (round robin)."""
    return df.repartition(partitions)


def double_rows(df: DataFrame) -> DataFrame:
    """Every row twice: ``T UNION ALL T`` in one scan, whatever the grouping key."""
    return df.withColumn("_copy", F.explode(F.array(F.lit(1), F.lit(2)))).drop("_copy")


def replicate_with_tag(
    df: DataFrame,
    key_cols: list[str],
    copies: int = 1000,
    tag_col: str = "v1",
    tag_high: int = 1000,
    seed=42,
    slices: int = 1,
) -> DataFrame:
    """``copies`` copies of every row, each with a tag drawn uniformly from ``[0, tag_high)``.

    The tag of copy ``c`` of a row is a repeatable draw keyed by the row's
    ``key_cols`` (which must identify the row; NULL is a value of its own) and
    ``c``. With ``slices > 1`` the copies of a row are split into that many
    contiguous ranges, one row per range, and the caller may shuffle those
    (``slices`` times more rows than the input, far fewer than the output)
    before ``explode_slices`` produces the copies.
    """
    if copies < 0:
        raise ValueError("copies must not be negative")
    return explode_slices(slice_copies(df, copies, slices), key_cols, tag_col, tag_high, seed)


def slice_copies(df: DataFrame, copies: int, slices: int) -> DataFrame:
    """One row per ``(row, slice)`` with the copy range ``[_from, _to)`` of that slice."""
    slices = max(1, min(slices, copies)) if copies > 0 else 1
    if copies == 0:
        return df.where(F.lit(False)).withColumn("_from", F.lit(0)).withColumn("_to", F.lit(0))
    s = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice")
    return (
        df.select("*", s)
        .withColumn("_from", F.floor(F.col("_slice") * F.lit(copies) / F.lit(slices)).cast("int"))
        .withColumn("_to", F.floor((F.col("_slice") + 1) * F.lit(copies) / F.lit(slices)).cast("int"))
        .drop("_slice")
    )


def explode_slices(sliced: DataFrame, key_cols: list[str], tag_col: str, tag_high: int, seed) -> DataFrame:
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in key_cols]
    copy = F.explode(F.sequence(F.col("_from"), F.col("_to") - F.lit(1))).alias("_copy")
    return (
        sliced.where(F.col("_to") > F.col("_from"))
        .select("*", copy)
        .withColumn(tag_col, F.floor(uniform(seed, "tag", *keys, F.col("_copy")) * F.lit(tag_high)).cast("int"))
        .drop("_from", "_to", "_copy")
    )


class GroupFailure(ValueError):
    """A grouped map failed on one group; the message names the group's key and size."""


def grouped_map(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Run a pandas function on each group; it may change the row count and columns.

    Every group is handed to ``fn`` whole, so a group must fit in a Python
    worker's memory: use it for transforms that need all of a bounded group,
    never for hot keys. An exception inside ``fn`` is re-raised naming the
    group's key and row count. A NULL key forms one group of its own.
    """

    def run(key, pdf):
        try:
            return fn(pdf)
        except Exception as err:
            named = {k: (v.item() if hasattr(v, "item") else v) for k, v in zip(keys, key)}
            raise GroupFailure(f"group {named} with {len(pdf)} rows failed: {err}") from err

    return df.groupBy(*keys).applyInPandas(run, schema)
