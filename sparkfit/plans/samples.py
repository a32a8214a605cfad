"""Jobs over captured road samples: versions, validity, catalogue checks and profiles.

Every job takes a folder of tables (``tables_dir``) and returns a DataFrame;
the ``*_of`` functions take DataFrames and hold the logic.

A sample's *latest version* is its row with the greatest ``ingest_ts``; rows
equal in ``sample_id`` and ``ingest_ts`` are identical re-sends. A latest
version is *valid* when x and y are non-NULL, not NaN and finite, and *known*
when its patch is in the ``patches`` catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.functions.text import is_finite, normal_form, seconds_between
from sparkfit.operators.aggregates import count_rows as count_all
from sparkfit.operators.aggregates import hit_ratio as ratio_of_hits
from sparkfit.operators.aggregates import set_union_agg
from sparkfit.operators.joins import join_per_key
from sparkfit.operators.positions import zip_by_position
from sparkfit.operators.versions import latest_versions
from sparkfit.sources.tables import read_table

#: A sample is late when it reached the store more than this long after capture.
LATENESS_MICROS = 24 * 3600 * 1_000_000


def valid_xy() -> Column:
    return is_finite(F.col("x")) & is_finite(F.col("y"))


def latest_samples(road_samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every sample, projected to ``columns`` (plus the keys) first."""
    if columns is not None:
        keep = ["sample_id", "ingest_ts"] + [c for c in columns if c not in ("sample_id", "ingest_ts")]
        road_samples = road_samples.select(*keep)
    return latest_versions(road_samples, "sample_id", "ingest_ts")


def with_catalogue(
    samples: DataFrame, patches: DataFrame, how: str = "inner", columns: tuple[str, ...] = ("patch_id",)
) -> DataFrame:
    """Join samples to the patch catalogue; broadcast only when the catalogue's row count allows.

    Beyond that, both sides shuffle on ``patch_id`` and Spark's adaptive skew
    join splits the partition of a patch holding a large share of the samples.
    """
    catalogue = patches.select(*columns)
    return join_per_key(samples, catalogue, ["patch_id"], patches.count(), how=how)


# ---------------------------------------------------------------- versions


def latest_sample_versions_of(road_samples: DataFrame) -> DataFrame:
    """One row per sample id: its latest row unchanged, and ``versions``, its distinct ingest times."""
    return latest_versions(road_samples, "sample_id", "ingest_ts", count_versions="versions")


def latest_sample_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_sample_versions_of(read_table(spark, tables_dir, "road_samples"))


def duplicate_sample_report_of(road_samples: DataFrame) -> DataFrame:
    """Sample ids seen in more than one row, with re-sends told apart from corrections."""
    return (
        road_samples.groupBy("sample_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ingest_ts").alias("versions"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .where(F.col("rows") > 1)
        .select(
            "sample_id", "rows", "versions",
            (F.col("rows") - F.col("versions")).alias("resends"),
            "first_ingest_ts", "last_ingest_ts",
        )
    )


def duplicate_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_sample_report_of(read_table(spark, tables_dir, "road_samples"))


# ---------------------------------------------------------------- validity


def rejection_reason() -> Column:
    """Why a latest version is rejected, given a ``_known`` flag; NULL when it is clean."""
    return (
        F.when(~valid_xy(), F.lit("bad_coordinates"))
        .when(~F.col("_known"), F.lit("unknown_patch"))
    )


def latest_with_reason(road_samples: DataFrame, patches: DataFrame) -> DataFrame:
    """Latest version of every sample with ``reason`` (NULL for clean rows)."""
    latest = latest_samples(road_samples)
    flagged = with_catalogue(
        latest,
        patches.select("patch_id").withColumn("_known", F.lit(True)),
        "left",
        columns=("patch_id", "_known"),
    ).withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
    return flagged.withColumn("reason", rejection_reason()).drop("_known")


def clean_samples_of(road_samples: DataFrame, patches: DataFrame) -> DataFrame:
    """The clean table: one latest, valid, known row per sample id, all columns unchanged."""
    return with_catalogue(latest_samples(road_samples).where(valid_xy()), patches, "left_semi").select(
        *road_samples.columns
    )


def quarantine_of(road_samples: DataFrame, patches: DataFrame) -> DataFrame:
    """Rejected latest versions with their reason."""
    return latest_with_reason(road_samples, patches).where(F.col("reason").isNotNull()).select(
        "sample_id", "patch_id", "ingest_ts", "x", "y", "reason"
    )


def quarantine_road_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_of(read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"))


def orphan_samples_of(road_samples: DataFrame, patches: DataFrame) -> DataFrame:
    """Rows naming a patch missing from the catalogue, counted per unknown patch."""
    rows = road_samples.select("sample_id", "patch_id", "capture_ts")
    orphans = with_catalogue(rows, patches, "left_anti")
    return orphans.groupBy("patch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sample_id").alias("samples"),
        F.min("capture_ts").alias("first_capture_ts"),
    )


def orphan_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_samples_of(read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"))


def sensor_spellings_of(road_samples: DataFrame) -> DataFrame:
    """Every raw sensor spelling, its normal form and its row count."""
    counts = road_samples.groupBy(F.col("sensor").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "raw",
        normal_form(F.col("raw")).alias("normal"),
        "rows",
        (~F.col("raw").eqNullSafe(normal_form(F.col("raw")))).alias("variant"),
    )


def sensor_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_spellings_of(read_table(spark, tables_dir, "road_samples"))


# ---------------------------------------------------------------- lateness


def late_samples_of(road_samples: DataFrame, lateness_micros: int = LATENESS_MICROS) -> DataFrame:
    """Latest versions that reached the store more than ``lateness`` after capture."""
    latest = latest_samples(road_samples, ["patch_id", "capture_ts"])
    gap = F.unix_micros("ingest_ts") - F.unix_micros("capture_ts")
    return latest.where(gap > F.lit(lateness_micros)).select(
        "sample_id", "patch_id", "capture_ts", "ingest_ts",
        seconds_between(F.col("ingest_ts"), F.col("capture_ts")).alias("delay_s"),
    )


def late_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_samples_of(read_table(spark, tables_dir, "road_samples"))


def capture_against_arrival_of(road_samples: DataFrame) -> DataFrame:
    """The i-th sample captured beside the i-th that arrived: how far the order of arrival strays.

    ``shift_s`` is how much later the arrived one was captured, in seconds.
    """
    latest = latest_samples(road_samples, ["capture_ts"])
    pairs = zip_by_position(latest, latest, ["capture_ts", "sample_id"], ["ingest_ts", "sample_id"])
    return pairs.select(
        "pos",
        F.col("left_sample_id").alias("captured_id"),
        F.col("right_sample_id").alias("arrived_id"),
        seconds_between(F.col("right_capture_ts"), F.col("left_capture_ts")).alias("shift_s"),
    )


def capture_against_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_against_arrival_of(read_table(spark, tables_dir, "road_samples"))


def ingest_delay_quantiles_of(road_samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of the ingest delay per normalised sensor.

    ``percentile_approx`` keeps a bounded sketch per group and returns actual
    values whose rank is within ``1/accuracy`` of the exact rank.
    """
    latest = latest_samples(road_samples, ["capture_ts", "sensor"])
    delay = seconds_between(F.col("ingest_ts"), F.col("capture_ts"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        latest.groupBy(normal_form(F.col("sensor")).alias("sensor"))
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
        .select("sensor", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                F.col("_q")[2].alias("p99"))
    )


def ingest_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_delay_quantiles_of(read_table(spark, tables_dir, "road_samples"))


# ---------------------------------------------------------------- profiles


def patch_sample_stats_of(road_samples: DataFrame) -> DataFrame:
    """Per patch: rows, distinct samples, valid latest versions, drives, capture span, x range."""
    everything = road_samples.groupBy("patch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sample_id").alias("samples"),
        F.count_distinct("drive_id").alias("drives"),
        F.min("capture_ts").alias("first_capture_ts"),
        F.max("capture_ts").alias("last_capture_ts"),
    )
    valid = (
        latest_samples(road_samples, ["patch_id", "x", "y"])
        .where(valid_xy())
        .groupBy("patch_id")
        .agg(F.count(F.lit(1)).alias("valid"), F.min("x").alias("min_x"), F.max("x").alias("max_x"))
    )
    return everything.join(valid, "patch_id", "left").select(
        "patch_id", "rows", "samples",
        F.coalesce(F.col("valid"), F.lit(0)).alias("valid"),
        "drives", "first_capture_ts", "last_capture_ts", "min_x", "max_x",
    )


def patch_sample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patch_sample_stats_of(read_table(spark, tables_dir, "road_samples"))


def sensor_mix_per_patch_of(road_samples: DataFrame) -> DataFrame:
    """Per patch and normalised sensor: valid latest samples and their share of the patch."""
    counts = (
        latest_samples(road_samples, ["patch_id", "x", "y", "sensor"])
        .where(valid_xy())
        .groupBy("patch_id", normal_form(F.col("sensor")).alias("sensor"))
        .agg(F.count(F.lit(1)).alias("samples"))
    )
    per_patch = Window.partitionBy("patch_id")
    return counts.withColumn("share", F.col("samples") / F.sum("samples").over(per_patch))


def sensor_mix_per_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_mix_per_patch_of(read_table(spark, tables_dir, "road_samples"))


def approx_drives_per_patch_of(road_samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct drives per patch (HyperLogLog++, relative error ``rsd``)."""
    return road_samples.groupBy("patch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("drive_id", rsd).alias("drives_estimate"),
    )


def approx_drives_per_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_drives_per_patch_of(read_table(spark, tables_dir, "road_samples"))


# ---------------------------------------------------------------- sets


def drive_patch_sets_of(road_samples: DataFrame) -> DataFrame:
    """Per drive, the ascending set of patches it captured and its first capture time."""
    return (
        road_samples.where(F.col("drive_id").isNotNull())
        .groupBy("drive_id")
        .agg(set_union_agg(F.col("patch_id")).alias("patches"), F.min("capture_ts").alias("first_capture_ts"))
        .select("drive_id", "patches", F.size("patches").alias("n_patches"), "first_capture_ts")
    )


def drive_patch_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drive_patch_sets_of(read_table(spark, tables_dir, "road_samples"))


def patch_drive_sets_of(road_samples: DataFrame) -> DataFrame:
    """Per patch, the ascending set of drives that captured it (``[]`` when all are NULL)."""
    return road_samples.groupBy("patch_id").agg(set_union_agg(F.col("drive_id")).alias("drives"))


def patch_drive_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patch_drive_sets_of(read_table(spark, tables_dir, "road_samples"))


def tile_link_key_sets_of(patches: DataFrame) -> DataFrame:
    """Per normalised tile code, its patch count and the union of its road link ids."""
    return (
        patches.select(normal_form(F.col("tile")).alias("tile"), "patch_id",
                       F.explode_outer("link_key").alias("link_id"))
        .groupBy("tile")
        .agg(F.count_distinct("patch_id").alias("patches"), set_union_agg(F.col("link_id")).alias("link_ids"))
    )


def tile_link_key_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tile_link_key_sets_of(read_table(spark, tables_dir, "patches"))


# ---------------------------------------------------------------- radius


def inside_radius() -> Column:
    """Strictly inside the patch radius around the patch origin; the circle itself is outside."""
    return F.col("x") * F.col("x") + F.col("y") * F.col("y") < F.col("radius_m") * F.col("radius_m")


def with_radius(road_samples: DataFrame, patches: DataFrame) -> DataFrame:
    latest = latest_samples(road_samples, ["patch_id", "x", "y"]).where(valid_xy())
    return with_catalogue(latest, patches, "inner", columns=("patch_id", "radius_m"))


def within_radius_of(road_samples: DataFrame, patches: DataFrame) -> DataFrame:
    """Valid latest versions strictly inside their patch's radius."""
    return with_radius(road_samples, patches).where(inside_radius()).select("sample_id", "patch_id", "x", "y")


def within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    return within_radius_of(read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_all(within_radius(spark, tables_dir))


def hit_ratio(spark: SparkSession, tables_dir: str, scale: float = 1.0) -> DataFrame:
    rows = with_radius(read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"))
    return ratio_of_hits(rows, inside_radius(), ["patch_id"], scale)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of what the jobs above return, over the tables registered
# as views under their own names. Tests compare each job with its statement.

_LATEST = """
latest AS (
  SELECT * FROM road_samples
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingest_ts DESC) = 1
)"""

_VALID = "(x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y))"

_NORMAL_SENSOR = "lower(regexp_replace(sensor, '^\\s+|\\s+$', '', 'g'))"

LATEST_SAMPLE_VERSIONS_SQL = f"""
WITH {_LATEST},
versions AS (SELECT sample_id, count(DISTINCT ingest_ts) AS versions FROM road_samples GROUP BY sample_id)
SELECT l.sample_id, patch_id, drive_id, seq, capture_ts, ingest_ts, x, y, sensor, quality, meta,
       CAST(v.versions AS INTEGER) AS versions
FROM latest l JOIN versions v USING (sample_id)
"""

DUPLICATE_SAMPLE_REPORT_SQL = """
SELECT sample_id, count(*) AS rows, count(DISTINCT ingest_ts) AS versions,
       count(*) - count(DISTINCT ingest_ts) AS resends,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM road_samples GROUP BY sample_id HAVING count(*) > 1
"""

QUARANTINE_ROAD_SAMPLES_SQL = f"""
WITH {_LATEST}
SELECT sample_id, patch_id, ingest_ts, x, y,
       CASE WHEN NOT {_VALID} THEN 'bad_coordinates' ELSE 'unknown_patch' END AS reason
FROM latest
WHERE NOT {_VALID} OR NOT EXISTS (SELECT 1 FROM patches p WHERE p.patch_id = latest.patch_id)
"""

CLEAN_SAMPLES_SQL = f"""
WITH {_LATEST}
SELECT sample_id, patch_id, drive_id, seq, capture_ts, ingest_ts, x, y, sensor, quality, meta
FROM latest
WHERE {_VALID} AND EXISTS (SELECT 1 FROM patches p WHERE p.patch_id = latest.patch_id)
"""

OBSERVED_SENSORS_SQL = f"""
SELECT list_sort(list_distinct(list(sensor))) AS sensors FROM ({CLEAN_SAMPLES_SQL})
"""

ORPHAN_SAMPLES_SQL = """
SELECT patch_id, count(*) AS rows, count(DISTINCT sample_id) AS samples, min(capture_ts) AS first_capture_ts
FROM road_samples r
WHERE NOT EXISTS (SELECT 1 FROM patches p WHERE p.patch_id = r.patch_id)
GROUP BY patch_id
"""

SENSOR_SPELLINGS_SQL = f"""
SELECT sensor AS raw, {_NORMAL_SENSOR} AS normal, count(*) AS rows,
       sensor IS DISTINCT FROM {_NORMAL_SENSOR} AS variant
FROM road_samples GROUP BY sensor
"""

LATE_SAMPLES_SQL = f"""
WITH {_LATEST}
SELECT sample_id, patch_id, capture_ts, ingest_ts,
       CAST(epoch_us(ingest_ts) - epoch_us(capture_ts) AS DOUBLE) / 1e6 AS delay_s
FROM latest WHERE epoch_us(ingest_ts) - epoch_us(capture_ts) > 86400000000
"""

CAPTURE_AGAINST_ARRIVAL_SQL = f"""
WITH {_LATEST},
captured AS (SELECT *, row_number() OVER (ORDER BY capture_ts, sample_id) AS pos FROM latest),
arrived AS (SELECT *, row_number() OVER (ORDER BY ingest_ts, sample_id) AS pos FROM latest)
SELECT pos, c.sample_id AS captured_id, a.sample_id AS arrived_id,
       CAST(epoch_us(a.capture_ts) - epoch_us(c.capture_ts) AS DOUBLE) / 1e6 AS shift_s
FROM captured c JOIN arrived a USING (pos)
"""

PATCH_SAMPLE_STATS_SQL = f"""
WITH {_LATEST},
valid AS (
  SELECT patch_id, count(*) AS valid, min(x) AS min_x, max(x) AS max_x
  FROM latest WHERE {_VALID} GROUP BY patch_id
)
SELECT r.patch_id, count(*) AS rows, count(DISTINCT sample_id) AS samples,
       coalesce(any_value(v.valid), 0) AS valid, count(DISTINCT drive_id) AS drives,
       min(capture_ts) AS first_capture_ts, max(capture_ts) AS last_capture_ts,
       any_value(v.min_x) AS min_x, any_value(v.max_x) AS max_x
FROM road_samples r LEFT JOIN valid v USING (patch_id)
GROUP BY r.patch_id
"""

SENSOR_MIX_PER_PATCH_SQL = f"""
WITH {_LATEST},
counts AS (
  SELECT patch_id, {_NORMAL_SENSOR} AS sensor, count(*) AS samples
  FROM latest WHERE {_VALID} GROUP BY ALL
)
SELECT patch_id, sensor, samples,
       CAST(samples AS DOUBLE) / sum(samples) OVER (PARTITION BY patch_id) AS share
FROM counts
"""

DRIVE_PATCH_SETS_SQL = """
SELECT drive_id, list_sort(list_distinct(list(patch_id))) AS patches,
       CAST(count(DISTINCT patch_id) AS INTEGER) AS n_patches, min(capture_ts) AS first_capture_ts
FROM road_samples WHERE drive_id IS NOT NULL GROUP BY drive_id
"""

PATCH_DRIVE_SETS_SQL = """
SELECT patch_id, list_sort(list_distinct(list(drive_id))) AS drives FROM road_samples GROUP BY patch_id
"""

TILE_LINK_KEY_SETS_SQL = """
SELECT lower(regexp_replace(tile, '^\\s+|\\s+$', '', 'g')) AS tile, count(*) AS patches,
       list_sort(list_distinct(flatten(list(coalesce(link_key, []::BIGINT[]))))) AS link_ids
FROM patches GROUP BY 1
"""

_WITH_RADIUS = f"""
WITH {_LATEST},
with_radius AS (
  SELECT l.sample_id, l.patch_id, l.x, l.y, p.radius_m
  FROM latest l JOIN patches p USING (patch_id) WHERE {_VALID}
)"""

WITHIN_RADIUS_SQL = f"""{_WITH_RADIUS}
SELECT sample_id, patch_id, x, y FROM with_radius WHERE x * x + y * y < radius_m * radius_m
"""

COUNT_ROWS_SQL = f"""{_WITH_RADIUS}
SELECT count(*) AS n FROM with_radius WHERE x * x + y * y < radius_m * radius_m
"""

HIT_RATIO_SQL = f"""{_WITH_RADIUS}
SELECT patch_id, count(*) FILTER (WHERE x * x + y * y < radius_m * radius_m) AS hits, count(*) AS total,
       1.0 * count(*) FILTER (WHERE x * x + y * y < radius_m * radius_m) / count(*) AS ratio
FROM with_radius GROUP BY patch_id
"""
