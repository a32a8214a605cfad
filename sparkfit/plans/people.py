"""Jobs over the people table: positional preview, age cast checks, and doubling by age group.

``age`` arrives as a 64-bit integer and is cast to a 32-bit one. Rows whose
age does not fit are set aside (and reported by ``people_age_cast_check``);
NULL ages are kept and form a group of their own. Names pass through exactly
as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators.rows import double_rows, fits_int, name_and_cast, preview, rebalance
from sparkfit.sources.tables import read_table


def as_pairs(people: DataFrame) -> DataFrame:
    """The table as bare pairs with positional names ``_1`` (name) and ``_2`` (age, uncast)."""
    return people.select(F.col("name").alias("_1"), F.col("age").alias("_2"))


def people_show(spark: SparkSession, tables_dir: str, n: int = 20, show: bool = True) -> DataFrame:
    """The first ``n`` rows of the positional table, printed with cells uncut, and returned."""
    return preview(as_pairs(read_table(spark, tables_dir, "people")), n, truncate=False, show=show)


def castable(people: DataFrame) -> DataFrame:
    """Rows whose age is NULL or fits a 32-bit integer."""
    return people.where(F.col("age").isNull() | fits_int(F.col("age")))


def typed_people(people: DataFrame) -> DataFrame:
    """``name STRING, age INT`` for the rows that can be cast: the positional pairs named and cast."""
    return name_and_cast(castable(people).transform(as_pairs), [("_1", "name", "string"), ("_2", "age", "int")])


def people_age_cast_check_of(people: DataFrame) -> DataFrame:
    """Distinct ``(name, age)`` pairs whose non-NULL age is outside the 32-bit range, with row counts."""
    bad = people.where(F.col("age").isNotNull() & ~fits_int(F.col("age")))
    return bad.groupBy("name", "age").agg(F.count(F.lit(1)).alias("rows"))


def people_age_cast_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_age_cast_check_of(read_table(spark, tables_dir, "people"))


def people_age_groups_of(people: DataFrame) -> DataFrame:
    """Rows and distinct exact names per cast age, NULL ages as one group."""
    return typed_people(people).groupBy("age").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("names")
    )


def people_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_age_groups_of(read_table(spark, tables_dir, "people"))


def people_double_by_age_of(people: DataFrame, partitions: int = 20, show: bool = False) -> DataFrame:
    """Cast, spread over ``partitions``, preview 20 rows, then every age group appended to itself.

    With ``show``, the rows set aside because their age does not fit 32 bits
    are printed first, then the 20-row preview of the cast table.
    """
    if show:
        people_age_cast_check_of(people).show(truncate=False)
    typed = rebalance(typed_people(people), partitions)
    preview(typed, 20, truncate=False, show=show)
    return double_rows(typed)


def people_double_by_age(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    return people_double_by_age_of(read_table(spark, tables_dir, "people"), show=show)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of what the jobs above return.

_KEPT = "(age IS NULL OR age BETWEEN -2147483648 AND 2147483647)"

PEOPLE_AGE_CAST_CHECK_SQL = """
SELECT name, age, count(*) AS rows FROM people
WHERE age IS NOT NULL AND age NOT BETWEEN -2147483648 AND 2147483647 GROUP BY name, age
"""

PEOPLE_AGE_GROUPS_SQL = f"""
SELECT CAST(age AS INTEGER) AS age, count(*) AS rows, count(DISTINCT name) AS names
FROM people WHERE {_KEPT} GROUP BY 1
"""

PEOPLE_DOUBLE_BY_AGE_SQL = f"""
SELECT name, CAST(age AS INTEGER) AS age FROM people WHERE {_KEPT}
UNION ALL
SELECT name, CAST(age AS INTEGER) AS age FROM people WHERE {_KEPT}
"""
