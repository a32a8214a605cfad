"""Streaming reads of landed Parquet files, and running a query to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparkfit.sources.schemas import TABLES
from sparkfit.sources.tables import table_path


def landed_files(
    spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of ``<tables_dir>/<table>.parquet``, read with the table's declared schema.

    The table is a folder, whose files are read in the order they landed, or a
    single file. A missing table is an error, not an empty stream.
    ``max_files_per_trigger`` bounds a micro-batch.
    """
    location = table_path(tables_dir, table)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    reader = spark.readStream.schema(TABLES[table])
    if status.isFile():
        # A stream watches folders: the file's own folder, for exactly this name.
        reader, location = reader.option("pathGlobFilter", path.getName()), tables_dir
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(location)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    Progress is kept in ``checkpoint``: a query stopped part way and started
    again with the same checkpoint resumes after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query

