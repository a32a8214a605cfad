"""Column expressions for straight-line models ``y = a*x + b``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stand-in for a zero x-difference, so that a pair with equal x still gives a line.
ZERO_DX_STANDIN = 1e-4


def line_from_pair(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """The line through two points, as ``struct<a, b>``.

    ``dx = x1 - x2``, replaced by 1e-4 when it is exactly 0; ``a = (y1 - y2) / dx``
    and ``b = y1 - a * x1``. A point paired with itself gives ``a = 0, b = y``.
    """
    raw_dx = x1 - x2
    dx = F.when(raw_dx == F.lit(0.0), F.lit(ZERO_DX_STANDIN)).otherwise(raw_dx)
    a = (y1 - y2) / dx
    return F.struct(a.alias("a"), (y1 - a * x1).alias("b"))


def predict_line(a: Column, b: Column, x: Column) -> Column:
    """The line's value at ``x``."""
    return a * x + b


def truncated_residual(y: Column, prediction: Column, cutoff: float) -> Column:
    """``min(|y - prediction|, cutoff)``: the vertical distance, capped.

    NULL stays NULL; a NaN distance counts as the cutoff.
    """
    distance = F.abs(y - prediction)
    return F.when(distance.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(distance, F.lit(float(cutoff)))
    )
