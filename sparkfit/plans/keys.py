"""Jobs over the key table: profiling keys and expanding each distinct key into tagged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.operators.rows import explode_slices, slice_copies
from sparkfit.session import new_run_dir
from sparkfit.sources.tables import read_table, write_parquet


def top_keys_of(keys: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-NULL keys, ranked by count, ties to the smaller key."""
    counts = keys.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("v").asc()).limit(n)
    order = Window.orderBy(F.col("rows").desc(), F.col("v").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "v", "rows")


def top_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_keys_of(read_table(spark, tables_dir, "random_keys"))


def approx_distinct_keys_of(keys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-NULL keys (relative error ``rsd``)."""
    return keys.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("v", rsd).cast("long").alias("distinct_estimate"),
    )


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_keys_of(read_table(spark, tables_dir, "random_keys"))


def expand_keys(keys: DataFrame, copies: int = 1000, files: int = 100, tag_high: int = 1000, seed=42) -> DataFrame:
    """Each distinct key (NULL is one key) as ``copies`` rows ``(v, v1)`` with a uniform tag ``v1``.

    The distinct keys are cut into ``files`` slices of copies and those slice
    rows are rebalanced round robin before the copies are made, so the shuffle
    moves ``copies / files`` times fewer rows than the output holds and every
    one of the ``files`` partitions gets an equal share.
    """
    distinct = keys.select("v").distinct()
    sliced = slice_copies(distinct, copies, files).repartition(files)
    return explode_slices(sliced, ["v"], "v1", tag_high, seed)


def expand_keys_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, copies: int = 1000, files: int = 100,
    seed=42,
) -> DataFrame:
    """De-duplicate the key table, expand every key into tagged rows and write them as Parquet.

    Writes to ``out_dir`` (a new folder under the shared folder when not given)
    and returns the written table.
    """
    out_dir = out_dir or new_run_dir(spark, "expand-keys")
    write_parquet(expand_keys(read_table(spark, tables_dir, "random_keys"), copies, files, seed=seed), out_dir)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of what the jobs above return; the tag draw is the same
# MD5 rule as ``sparkfit.functions.draws.uniform`` with seed 42 and stream "tag".

TOP_KEYS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, v, rows FROM (
  SELECT v, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, v ASC) AS rank
  FROM random_keys WHERE v IS NOT NULL GROUP BY v
) WHERE rank <= 10
"""

EXPANDED_KEYS_SQL = """
SELECT v,
  CAST(floor((CAST(CAST(('0x' || substr(md5('42:tag:' || coalesce(CAST(v AS VARCHAR), 'null') || ':' || copy), 1, 13))
              AS BIGINT) AS DOUBLE) + 0.5) / 4503599627370496 * 1000) AS INTEGER) AS v1
FROM (SELECT v, unnest(range(1000)) AS copy FROM (SELECT DISTINCT v FROM random_keys))
"""
