"""A Parquet table that grows part by part: what a batch adds is written once, and nothing else is touched.

Each part lies in a folder of its own. Writing a part again replaces it, so a
batch that is repeated after a stop leaves one copy. Readers get the rows of all
parts with the part's name; where later rows replace earlier ones, they pick the
latest as they read.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.session import settings


def few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """While it lasts, tables of very many folders are listed by a few tasks per core, not by a task for each folder."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    return settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)})


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class PartedTable:
    """Parts of one table under ``root``, told apart by the column ``part``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part_type: T.DataType | None = None):
        self.spark, self.root, self.columns = spark, root.rstrip("/"), schema.names
        self.schema = T.StructType([*schema.fields, T.StructField("part", part_type or T.LongType())])

    def read(self) -> DataFrame:
        return read_if_there(self.spark, self.root, self.schema)

    def write(self, rows: DataFrame, part: int) -> DataFrame:
        """Write one part and return it as saved, so that its rows are not computed again."""
        folder = f"{self.root}/part={part}"
        rows.select(*self.columns).write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(T.StructType(self.schema.fields[:-1])).parquet(folder)

    def write_parts(self, rows: DataFrame) -> None:
        """Write many parts at once, named by the column ``part`` of ``rows``."""
        rows.select(*self.columns, "part").hint("rebalance", "part").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("part").parquet(self.root)

    def newest(self, *keys: str) -> DataFrame:
        """For every key only the rows of the last part that has it."""
        rows = self.read()
        last = rows.groupBy(*keys).agg(F.max("part").alias("part"))
        return rows.join(last, [*keys, "part"]).select(*self.columns)
