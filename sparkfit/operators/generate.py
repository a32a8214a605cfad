"""Generated and altered tables: keys, linear samples, uniform points and injected outliers.

Every draw is a repeatable hash of the row's id (``sparkfit.functions.draws``),
so generated tables are the same on any cluster and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.draws import gaussian, uniform, uniform_int


def random_int_table(spark: SparkSession, n: int, high: int, seed=42, column: str = "v") -> DataFrame:
    """``n`` integers drawn uniformly from ``[0, high)``, repeats allowed."""
    return spark.range(n).select(uniform_int(seed, column, high, F.col("id")).alias(column))


def linear_samples(
    spark: SparkSession, n: int, slope: float, noise: float = 10.0, seed=42
) -> DataFrame:
    """``id, x, y`` with standard normal ``x`` and ``y = slope*x + noise*N(0,1)``."""
    ids = spark.range(n)
    x = gaussian(seed, "x", F.col("id"))
    return ids.select("id", x.alias("x")).withColumn(
        "y", F.lit(float(slope)) * F.col("x") + F.lit(float(noise)) * gaussian(seed, "e", F.col("id"))
    )


def uniform_points(df: DataFrame, id_col: str = "id", seed=42) -> DataFrame:
    """Adds ``x`` and ``y``, independent uniforms on (0, 1), to every row."""
    return df.withColumns({"x": uniform(seed, "x", F.col(id_col)), "y": uniform(seed, "y", F.col(id_col))})


def inject_outliers(
    df: DataFrame, selected: Column, scales: dict[str, float], id_col: str = "id", seed=42
) -> DataFrame:
    """On rows where ``selected`` holds, replace each column of ``scales`` by ``scale * N(0,1)``.

    The normal draw of column ``c`` uses stream ``c`` keyed by the row's id.
    """
    return df.withColumns(
        {
            c: F.when(selected, F.lit(float(s)) * gaussian(seed, c, F.col(id_col))).otherwise(F.col(c))
            for c, s in scales.items()
        }
    )
