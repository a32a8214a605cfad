"""Exact positions of rows in an order of the whole table, and pairing two tables by position.

The table is cut into ranges of the order, one per task, and every task sorts
its range. A row's position is its place in its range plus the rows of all
ranges before it; those are counted, one number per range. No task sees more
than its range, and the numbers have no holes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.session import checkpointed

# monotonically_increasing_id puts the partition above this many bits, and the place in it below.
PLACE_BITS = 33


def number_rows(df: DataFrame, *order: Column | str, name: str = "pos") -> DataFrame:
    """``df`` with ``name``, counting its rows from 1 in the given order.

    The order should tell rows apart: equal rows stay in one range, and which of
    them comes first is arbitrary. The numbered table is saved to the shared
    folder, so that a lost executor does not number it anew.
    """
    places = checkpointed(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    )
    part = F.shiftrightunsigned("place", PLACE_BITS)
    sizes = places.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: few enough for one task, and to send to all.
    starts = sizes.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    inside = F.col("place") - F.shiftleft(part, PLACE_BITS) + 1
    return places.join(F.broadcast(starts), part == F.col("part")).select(
        *[F.col(f"row.`{c}`").alias(c) for c in df.columns if c != name], (F.col("before") + inside).alias(name)
    )


def zip_by_position(
    left: DataFrame, right: DataFrame, left_order: list[Column | str], right_order: list[Column | str]
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``, each table in its own order.

    Returns ``pos``, counted from 1, and all columns of both tables, named
    ``left_<column>`` and ``right_<column>``. Tables of unequal length are refused.
    """
    sides = []
    for prefix, df, order in (("left_", left, left_order), ("right_", right, right_order)):
        numbered = number_rows(df, *order, name=" pos")
        sides.append(numbered.select(F.col("` pos`").alias("pos"), *[F.col(f"`{c}`").alias(prefix + c) for c in df.columns]))
    n, m = (side.count() for side in sides)
    if n != m:
        raise ValueError(f"tables paired by position must be equally long: the left one has {n} rows, the right one {m}")
    return sides[0].join(sides[1], "pos")
