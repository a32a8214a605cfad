"""Repeatable random draws computed from row keys.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on a
different cluster, or a retried task, can draw different values. Every random
operator in this library instead hashes a seed, a stream name and the row's
own keys, which makes a draw a pure function of the row: the same on any
partitioning, on task retries and in any SQL engine that has MD5.

``uniform(seed, stream, k1, k2, ...)``
    MD5 of ``"seed:stream:k1:k2..."``; the first 13 hex digits (52 bits) are
    read as an integer ``h`` and the draw is ``(h + 0.5) / 2**52``, strictly
    inside (0, 1).

``gaussian(seed, stream, keys...)``
    Box-Muller over the uniform streams ``stream + "1"`` and ``stream + "2"``,
    rounded to 6 decimals so that engines with different ``log``/``cos``
    implementations agree.

Keys must be non-NULL and unique within a stream; give each use its own stream
name so that draws are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def _as_text(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def draw_key(seed, stream: str, *keys) -> Column:
    """The text that is hashed for a draw: ``seed:stream:key1:key2...``."""
    return F.concat_ws(":", _as_text(seed), F.lit(stream), *[_as_text(k) for k in keys])


def uniform(seed, stream: str, *keys) -> Column:
    """A uniform draw strictly between 0 and 1, fixed by seed, stream and keys."""
    digits = F.substring(F.md5(draw_key(seed, stream, *keys)), 1, 13)
    return (F.conv(digits, 16, 10).cast("bigint").cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def gaussian(seed, stream: str, *keys) -> Column:
    """A standard normal draw (Box-Muller), rounded to 6 decimals."""
    u1 = uniform(seed, stream + "1", *keys)
    u2 = uniform(seed, stream + "2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.floor(z * F.lit(1e6) + F.lit(0.5)).cast("double") / F.lit(1e6)


def uniform_int(seed, stream: str, high: int, *keys) -> Column:
    """A uniform integer on ``[0, high)``."""
    return F.floor(uniform(seed, stream, *keys) * F.lit(float(high))).cast("int")
