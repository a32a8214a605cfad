"""Joins of a large table to a table with a few rows per key.

The small side is broadcast only when its row count, measured by the caller,
is under a bound. Beyond the bound both sides are shuffled on the key. A key
can hold a third of all rows; when the caller knows which keys are that hot
(``HotKeys``, from measured group sizes) only those are salted: their large-side
rows get ``salt = hash(salt_by) % salts`` and their small-side rows are copied
once per salt, so a hot key is spread over ``salts`` tasks while every other key
is joined as it is. Without that knowledge Spark's adaptive skew join splits
oversized partitions at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Row bound under which the small side of a join is broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
#: Rows of one key that one task should handle at most before the key is salted.
ROWS_PER_TASK = 2_000_000
#: Hot keys broadcast as a list at most; there are at most total rows / ROWS_PER_TASK of them.
MAX_HOT_KEYS = 100_000

SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys holding more rows than one task should take, with the salt count each needs."""

    table: DataFrame  # key columns and ``_salts``
    count: int


def join_per_key(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    small_rows: int,
    how: str = "inner",
    hot: HotKeys | None = None,
    salt_by: Column | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``; broadcast or shuffle by the measured size of ``small``.

    With ``nulls_match``, a NULL key meets a NULL key, as grouping has it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    join = join_with_nulls if nulls_match else DataFrame.join
    if small_rows <= broadcast_rows:
        return join(big, F.broadcast(small), keys, how)
    if hot is None or hot.count == 0 or salt_by is None:
        return join(big, small, keys, how)
    salted_big, salted_small = salted(big, small, keys, hot, salt_by, nulls_match)
    return join(salted_big, salted_small, keys + [SALT], how).drop(SALT)


def salted(
    big: DataFrame, small: DataFrame, keys: list[str], hot: HotKeys, salt_by: Column, nulls_match: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``SALT``: hot keys' rows of ``big`` are dealt over salts, those of ``small`` copied to each."""
    join = join_with_nulls if nulls_match else DataFrame.join
    # The list of hot keys is broadcast, so only the hottest are salted if there are very many.
    salts = hot.table.select(*keys, "_salts")
    if hot.count > MAX_HOT_KEYS:
        salts = salts.orderBy(F.desc("_salts"), *keys).limit(MAX_HOT_KEYS)
    salts = F.broadcast(salts)
    salted_big = join(big, salts, keys, "left").withColumn(
        SALT,
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(salt_by), F.col("_salts"))).cast("int"),
    ).drop("_salts")
    salted_small = join(small, salts, keys, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - F.lit(1)))
    ).drop("_salts")
    return salted_big, salted_small


def join_with_nulls(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the keys of ``left`` are kept."""
    others = {key: "_right_" + key for key in keys}
    same = [F.col(key).eqNullSafe(F.col(other)) for key, other in others.items()]
    return left.join(right.withColumnsRenamed(others), same, how).drop(*others.values())
