"""Ingesting road samples into a clean table, once or batch by batch.

The clean table holds one row per sample id: the sample's latest version, all
eleven columns unchanged, when that version has finite x and y and a
catalogued patch. A latest version failing either check goes to the quarantine
table with its reason, and no earlier version of the sample replaces it.

``upsert_clean_samples`` builds the same table from daily batches. Each is
written once, as it came, and the latest versions are taken when the table is
read. So a batch costs what it holds, the order of batches does not matter, and a
stale batch merged late can never resurrect a sample whose newer version was
rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.plans.samples import clean_samples_of, latest_with_reason
from sparkfit.session import new_run_dir
from sparkfit.sources.parts import PartedTable
from sparkfit.sources.schemas import ROAD_SAMPLES
from sparkfit.sources.tables import read_table

SAMPLE_COLUMNS = [f.name for f in ROAD_SAMPLES.fields]


def ingest(
    road_samples: DataFrame, patches: DataFrame, clean_dir: str, quarantine_dir: str,
    observation: Observation | None = None,
) -> None:
    """Write the clean table and the quarantine table, replacing earlier output.

    The latest versions are computed once and kept (memory, spilling to disk)
    for both writes. With ``observation``, the distinct sensor strings of the
    clean rows are gathered while the clean table is written.
    """
    latest = latest_with_reason(road_samples, patches).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = latest.where(F.col("reason").isNotNull()).select(
            "sample_id", "patch_id", "ingest_ts", "x", "y", "reason"
        )
        quarantine.write.mode("overwrite").parquet(quarantine_dir)
        clean = latest.where(F.col("reason").isNull()).select(*SAMPLE_COLUMNS)
        if observation is not None:
            clean = clean.observe(observation, F.sort_array(F.collect_set("sensor")).alias("sensors"))
        clean.write.mode("overwrite").parquet(clean_dir)
    finally:
        latest.unpersist()


def ingest_road_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest job into ``out_dir`` (new under the shared folder if not given); return the clean table."""
    out_dir = out_dir or new_run_dir(spark, "ingest")
    ingest(read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"),
           out_dir + "/clean", out_dir + "/quarantine")
    return spark.read.schema(ROAD_SAMPLES).parquet(out_dir + "/clean")


def observe_sensor_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest job and return the sensor set gathered on the side of the clean write.

    The set is collected with ``DataFrame.observe`` during the write itself,
    with no second pass. It holds the distinct sensor spellings only, a handful
    of strings, so it is small enough to return through the driver.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest")
    observation = Observation("clean_sensors")
    ingest(read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"),
           out_dir + "/clean", out_dir + "/quarantine", observation)
    sensors = observation.get.get("sensors") or []
    schema = T.StructType([T.StructField("sensors", T.ArrayType(T.StringType()))])
    return spark.createDataFrame([(list(sensors),)], schema)


# ---------------------------------------------------------------- daily batches


DAY_MICROS = 86_400_000_000


def utc_day(ts: str) -> Column:
    """Days since 1970-01-01 of an instant, in UTC whatever the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("long")


def daily_batches(road_samples: DataFrame) -> list[tuple[int, str]]:
    """The UTC days of ``ingest_ts`` in the input, ascending, as ``(days since 1970-01-01, label)``.

    The label names the date and how far the day has come: its latest ingest time
    and its rows. A day that has grown since it was merged gets a new label.
    """
    days = road_samples.groupBy(utc_day("ingest_ts").alias("d")).agg(
        F.max(F.unix_micros("ingest_ts")).alias("latest"), F.count(F.lit(1)).alias("n")
    )
    return [
        (int(r["d"]), f"{dt.date(1970, 1, 1) + dt.timedelta(days=r['d'])} to {r['latest']}, {r['n']} rows")
        for r in days.orderBy("d").collect()
    ]


def sample_table(spark: SparkSession, root: str, part_type: T.DataType | None = None) -> PartedTable:
    return PartedTable(spark, f"{root}/samples", ROAD_SAMPLES, part_type)


def merge_daily(spark: SparkSession, road_samples: DataFrame, patches: DataFrame, table_root: str) -> DataFrame:
    """Add every daily batch of ``road_samples`` that is not yet in the table; return the clean table.

    Only the new days are written. A day that received rows since it was added is
    added again under a new label; repeated rows collapse when the table is read.
    A run stopped part way adds the missing days when it is repeated, and
    rerunning a finished run changes nothing.
    """
    table = sample_table(spark, table_root, T.StringType())
    merged = {row.part for row in table.read().select("part").distinct().collect()}
    new = [(day, label) for day, label in daily_batches(road_samples) if label not in merged]
    if new:
        # One row per day of the input's period: always small.
        days = F.broadcast(spark.createDataFrame(new, "day long, part string"))
        table.write_parts(road_samples.join(days, utc_day("ingest_ts") == F.col("day")))
    return clean_samples_of(table.read().drop("part"), patches)


def upsert_clean_samples(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The clean sample table built by merging each day's ingested samples in date order."""
    table_root = table_root or new_run_dir(spark, "clean-samples")
    return merge_daily(
        spark, read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"), table_root
    )

