"""Small column helpers for validity checks and normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    """True when the value is non-NULL, not NaN and not infinite."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def normal_form(c: Column) -> Column:
    """Leading and trailing white space removed, letters in lower case; NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def first_line(c: Column) -> Column:
    """The text before the first line break, trimmed of outer white space."""
    return normal_trim(F.regexp_extract(c, r"^([^\r\n]*)", 1))


def normal_trim(c: Column) -> Column:
    """Leading and trailing white space removed; case kept."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)
