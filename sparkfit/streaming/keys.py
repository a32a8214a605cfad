"""Expanding keys as they land: each key, the first time it is seen anywhere in the stream, becomes tagged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfit.operators.rows import explode_slices, slice_copies
from sparkfit.session import new_run_dir
from sparkfit.streaming.sources import landed_files, run_until_caught_up


def expand_key_stream(keys: DataFrame, out_dir: str, checkpoint: str, copies: int = 1000, seed=42) -> None:
    """Append ``copies`` tagged rows per new distinct key to the Parquet folder ``out_dir``.

    ``dropDuplicates`` keeps every key seen so far in the state store, across
    batches and restarts, so a key is expanded once; the Parquet sink's commit
    log makes each batch's files appear exactly once.
    """
    first_seen = keys.select("v").dropDuplicates(["v"])
    rows = explode_slices(slice_copies(first_seen, copies, 1), ["v"], "v1", 1000, seed)
    writer = rows.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    run_until_caught_up(writer, checkpoint)


def stream_expand_keys(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Expand landed keys as a stream; returns the output folder once caught up."""
    root = root or new_run_dir(spark, "stream-keys")
    keys = landed_files(spark, tables_dir, "random_keys", max_files_per_trigger=max_files_per_trigger)
    expand_key_stream(keys, root + "/rows", root + "/checkpoint")
    return spark.read.parquet(root + "/rows")
