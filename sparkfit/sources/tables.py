"""Reading the workload's tables and building small tables from records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkfit.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def table_from_rows(
    spark: SparkSession, rows: Iterable, schema: T.StructType | list[str] | str | None = None
) -> DataFrame:
    """A table from records, with a declared schema, column names, or positional names.

    Without a schema, tuples get Spark's positional names ``_1, _2, ...`` and
    inferred types (Python ints become ``BIGINT``).
    """
    return spark.createDataFrame(list(rows), schema)


def range_table(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """Integers ``id`` in ``[0, n)``, generated on the executors."""
    return spark.range(0, n, 1, num_partitions)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing earlier output at ``path``: a rerun leaves one copy."""
    df.write.mode("overwrite").parquet(path)
