"""Streaming jobs over road samples as they land.

* ``ingest_stream`` keeps the samples received so far, from which the clean table
  is read: a later version replaces an earlier one even days later, and a later
  invalid version removes the sample.
* ``late_stream`` keeps the late-sample list current from a streaming
  aggregation of each sample's latest version.
* ``hourly_count_stream`` keeps per-patch, per-capture-hour counts, late rows
  included.
* ``patch_fit_stream`` refits the road line of every patch a micro-batch touched.
* ``drive_trip_stream`` splits drives into trips, and joins trips again when a
  late sample closes the pause between them.

A micro-batch writes only what it adds or changes, in a part of its own. Progress
lives in the query's checkpoint folder and a repeated batch replaces its part, so
a query stopped at any point and restarted neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.text import seconds_between
from sparkfit.operators.joins import join_per_key
from sparkfit.operators.versions import latest_versions
from sparkfit.plans.fits import CUTOFF, ITERATIONS, SEED, fit_lines_per_patch, fit_rows
from sparkfit.plans.ingest import sample_table
from sparkfit.plans.refits import MODEL_SCHEMA, upsert_models
from sparkfit.plans.samples import LATENESS_MICROS, clean_samples_of
from sparkfit.session import checkpointed, new_run_dir
from sparkfit.sources.parts import PartedTable
from sparkfit.sources.schemas import ROAD_SAMPLES
from sparkfit.sources.tables import read_table
from sparkfit.sources.versioned import VersionedTable
from sparkfit.streaming.sources import landed_files, run_until_caught_up

LATE_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("patch_id", T.LongType()),
        T.StructField("capture_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("delay_s", T.DoubleType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("patch_id", T.LongType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)

CAPTURE_SCHEMA = T.StructType([ROAD_SAMPLES[name] for name in ("drive_id", "capture_ts", "sample_id", "patch_id")])

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("drive_id", T.LongType()),
        T.StructField("trip_start", T.TimestampType()),
        T.StructField("trip_end", T.TimestampType()),
        T.StructField("samples", T.LongType()),
        T.StructField("patches", T.LongType()),
    ]
)

#: A drive that captures nothing for longer than this begins a new trip.
MAX_PAUSE_MICROS = 6 * 3600 * 1_000_000


# ---------------------------------------------------------------- ingest


def ingest_stream(samples: DataFrame, root: str) -> DataFrame:
    """Keep streamed samples under ``root``; returns all rows received so far."""
    table = sample_table(samples.sparkSession, root)
    run_until_caught_up(samples.writeStream.foreachBatch(table.write), root + "/checkpoint")
    return table.read().drop("part")


def stream_ingest_road_samples(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest landed road samples as a stream; returns the clean table once the stream is caught up."""
    root = root or new_run_dir(spark, "stream-ingest")
    samples = landed_files(spark, tables_dir, "road_samples", max_files_per_trigger=max_files_per_trigger)
    return clean_samples_of(ingest_stream(samples, root), read_table(spark, tables_dir, "patches"))


# ---------------------------------------------------------------- late samples


def late_stream(samples: DataFrame, root: str, lateness_micros: int = LATENESS_MICROS) -> DataFrame:
    """The late list of the latest versions seen so far, kept under ``<root>/latest``.

    A streaming aggregation keeps each sample's latest version in the state store
    and hands on, per micro-batch, the samples it updated. Reading takes each
    sample's newest row, late or not.
    """
    table = PartedTable(samples.sparkSession, root + "/latest", LATE_SCHEMA)
    latest = (
        samples.groupBy("sample_id")
        .agg(F.max_by(F.struct("patch_id", "capture_ts", "ingest_ts"), F.col("ingest_ts")).alias("_v"))
        .select("sample_id", "_v.*")
        .withColumn("delay_s", seconds_between(F.col("ingest_ts"), F.col("capture_ts")))
    )
    run_until_caught_up(latest.writeStream.outputMode("update").foreachBatch(table.write), root + "/checkpoint")
    newest = latest_versions(table.read().drop("part"), "sample_id", "ingest_ts")
    return newest.where(F.unix_micros("ingest_ts") - F.unix_micros("capture_ts") > lateness_micros)


def stream_late_samples(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Late samples flagged as road samples stream in; returns the list once caught up."""
    root = root or new_run_dir(spark, "stream-late")
    samples = landed_files(spark, tables_dir, "road_samples", max_files_per_trigger=max_files_per_trigger)
    return late_stream(samples, root).select(*LATE_SCHEMA.names)


# ---------------------------------------------------------------- hourly counts


HOUR_MICROS = 3_600_000_000


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def hourly_count_stream(samples: DataFrame, root: str, lateness_micros: int = LATENESS_MICROS) -> DataFrame:
    """Per patch and capture hour: distinct samples, all rows and late rows, kept under ``<root>/hourly``.

    Each micro-batch adds its own counts per sample. Every hour stays open: rows
    however late still count in their hour.
    """
    table = PartedTable(samples.sparkSession, root + "/hourly", HOURLY_SCHEMA)
    late = (F.unix_micros("ingest_ts") - F.unix_micros("capture_ts")) > F.lit(lateness_micros)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("patch_id", utc_hour(F.col("capture_ts")).alias("hour"), "sample_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
        )
        table.write(counts, batch_id)

    run_until_caught_up(samples.writeStream.foreachBatch(handle), root + "/checkpoint")
    return table.read().groupBy("patch_id", "hour").agg(
        F.count_distinct("sample_id").alias("samples"), F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows")
    )


def stream_patch_hourly_counts(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-patch hourly counts kept as road samples stream in; returns them once caught up."""
    root = root or new_run_dir(spark, "stream-hourly")
    samples = landed_files(spark, tables_dir, "road_samples", max_files_per_trigger=max_files_per_trigger)
    return hourly_count_stream(samples, root)


# ---------------------------------------------------------------- patch fits


def patch_fit_stream(
    samples: DataFrame, patches: DataFrame, root: str, k: int = ITERATIONS, cutoff: float = CUTOFF, seed=SEED
) -> VersionedTable:
    """Keep a model table under ``<root>/models`` with the current road line of every patch.

    Each micro-batch adds its samples, then every patch it touched is refitted
    over that patch's current clean samples. Both steps give the same when a
    batch is repeated.
    """
    spark = samples.sparkSession
    table = sample_table(spark, root)
    models = VersionedTable(spark, root + "/models", MODEL_SCHEMA)
    patch_count = patches.count()

    def handle(batch: DataFrame, batch_id: int) -> None:
        saved = table.write(batch, batch_id)
        through = saved.agg(F.max(F.unix_micros("ingest_ts")).alias("t")).first()["t"]
        if through is None:
            return
        received = table.read().where(F.col("part") <= batch_id)
        # A correction can move a sample, so the patches of all its versions change.
        touched = checkpointed(
            received.join(saved.select("sample_id").distinct(), "sample_id", "left_semi").select("patch_id").distinct()
        )
        rows = join_per_key(fit_rows(received, patches), touched, ["patch_id"], patch_count, how="left_semi")
        fits = fit_lines_per_patch(rows, k, cutoff, seed)
        upsert_models(models, fits, f"batch-{batch_id}", int(through), patch_count, replaced=touched)

    run_until_caught_up(samples.writeStream.foreachBatch(handle), root + "/checkpoint")
    return VersionedTable(spark, root + "/models", MODEL_SCHEMA)


def stream_patch_fit(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-patch road lines kept current as road samples stream in; returns the model table."""
    root = root or new_run_dir(spark, "stream-fit")
    samples = landed_files(spark, tables_dir, "road_samples", max_files_per_trigger=max_files_per_trigger)
    return patch_fit_stream(samples, read_table(spark, tables_dir, "patches"), root).read_or_empty()


# ---------------------------------------------------------------- trips


def trips_of(captures: DataFrame, max_pause_micros: int = MAX_PAUSE_MICROS) -> DataFrame:
    """Every drive cut into trips at pauses longer than the given one.

    Captures in one slice of time as long as that pause always share a trip, so
    only the first and last of each slice are put in order, however many samples
    a drive has.
    """
    sliced = captures.where(F.col("drive_id").isNotNull()).withColumn(
        "slice", F.floor(F.unix_micros("capture_ts") / F.lit(max_pause_micros))
    )
    slices = sliced.groupBy("drive_id", "slice").agg(F.min("capture_ts").alias("first"), F.max("capture_ts").alias("last"))
    in_order = Window.partitionBy("drive_id").orderBy("slice")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(pause.isNull() | (pause > max_pause_micros), F.col("first"))
    starts = slices.withColumn("begins", begins).select(
        "drive_id", "slice", F.last("begins", ignorenulls=True).over(in_order).alias("trip_start")
    )
    return sliced.join(starts, ["drive_id", "slice"]).groupBy("drive_id", "trip_start").agg(
        F.max("capture_ts").alias("trip_end"),
        F.count_distinct("sample_id").alias("samples"),
        F.count_distinct("patch_id").alias("patches"),
    )


def drive_trip_stream(samples: DataFrame, root: str) -> DataFrame:
    """Keep the trips of every drive under ``<root>/trips``; returns the current ones.

    A micro-batch works out the trips of the drives it touched anew, from all
    their captures so far. They replace the drives' earlier trips, so a trip can
    grow, and two can become one, however late a sample comes.
    """
    spark = samples.sparkSession
    captures = PartedTable(spark, root + "/captures", CAPTURE_SCHEMA)
    trips = PartedTable(spark, root + "/trips", TRIP_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = batch.where(F.col("drive_id").isNotNull()).select(*CAPTURE_SCHEMA.names)
        touched = captures.write(named.distinct(), batch_id).select("drive_id").distinct()
        so_far = captures.read().where(F.col("part") <= batch_id)
        trips.write(trips_of(so_far.join(touched, "drive_id", "left_semi")), batch_id)

    run_until_caught_up(samples.writeStream.foreachBatch(handle), root + "/checkpoint")
    return trips.newest("drive_id")


def stream_drive_trips(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Trips of every drive kept as road samples stream in; returns them once caught up."""
    root = root or new_run_dir(spark, "stream-trips")
    samples = landed_files(spark, tables_dir, "road_samples", max_files_per_trigger=max_files_per_trigger)
    return drive_trip_stream(samples, root)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the trips and the hourly counts once the whole stream is processed.

DRIVE_TRIPS_SQL = """
WITH paused AS (
  SELECT *, epoch_us(capture_ts) - lag(epoch_us(capture_ts)) OVER drive > 21600000000 AS new_trip
  FROM road_samples WHERE drive_id IS NOT NULL WINDOW drive AS (PARTITION BY drive_id ORDER BY capture_ts)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE new_trip) OVER (PARTITION BY drive_id ORDER BY capture_ts) AS trip FROM paused
)
SELECT drive_id, min(capture_ts) AS trip_start, max(capture_ts) AS trip_end,
  count(DISTINCT sample_id) AS samples, count(DISTINCT patch_id) AS patches
FROM numbered GROUP BY drive_id, trip
"""

HOURLY_COUNTS_SQL = """
SELECT patch_id, date_trunc('hour', capture_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
  count(DISTINCT sample_id) AS samples, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(capture_ts) > 86400000000) AS late_rows
FROM road_samples GROUP BY ALL
"""
