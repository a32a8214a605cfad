"""A lasting per-patch model table, refitted incrementally as samples arrive.

The model table holds one road line per patch (the ``ransac_fit_per_patch``
rule), the run that fitted it and the ingest time it was fitted through. A run
refits only the patches that received samples after the previous completed
run's watermark, using all their samples up to the new watermark, and merges
those fits into the table: a refitted patch's model replaces the old one, other
patches keep theirs. The watermark is logged with each commit, so a stopped
schedule resumes after the last completed run, and a rerun of a completed run
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.operators.joins import join_per_key
from sparkfit.plans.fits import CUTOFF, ITERATIONS, SEED, fit_lines_per_patch, fit_rows
from sparkfit.session import checkpointed, new_run_dir
from sparkfit.sources.tables import read_table
from sparkfit.sources.versioned import VersionedTable

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("patch_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("fitted_through", T.TimestampType()),
    ]
)


def micros(value: int) -> Column:
    """An instant given as microseconds since the epoch."""
    return F.timestamp_micros(F.lit(int(value)))


def upsert_models(table: VersionedTable, fits: DataFrame, run: str, through: int, patch_count: int,
                  replaced: DataFrame | None = None) -> int:
    """Merge per-patch fits into the model table: refitted patches replace their old model.

    ``replaced`` lists the patch ids whose old model goes (default: the fitted
    ones); a listed patch without a new fit, having lost all its valid samples,
    then has no model. ``through`` (epoch microseconds) is logged as the run's
    watermark.
    """
    fresh = fits.select(
        "patch_id", "model_id", "left_id", "right_id", "a", "b", "score", "n_rows",
        F.lit(run).alias("run"), micros(through).alias("fitted_through"),
    )
    gone = (replaced if replaced is not None else fresh).select("patch_id")
    kept = join_per_key(table.read_or_empty(), gone, ["patch_id"], patch_count, how="left_anti")
    return table.commit(kept.unionByName(fresh), run, note=str(through))


def changed_patches(road_samples: DataFrame, since: int | None, through: int) -> DataFrame:
    """Patches whose samples changed by rows ingested in ``(since, through]`` (epoch microseconds).

    A correction can move a sample to another patch, so the patches of all
    versions of the samples in those rows count.
    """
    received = road_samples.where(F.col("ingest_ts") <= micros(through)).select("sample_id", "patch_id", "ingest_ts")
    if since is not None:
        fresh = received.where(F.col("ingest_ts") > micros(since)).select("sample_id").distinct()
        received = received.join(fresh, "sample_id", "left_semi")
    return received.select("patch_id").distinct()


def refit_changed(
    spark: SparkSession, table: VersionedTable, road_samples: DataFrame, patches: DataFrame,
    through: int, k: int = ITERATIONS, cutoff: float = CUTOFF, seed=SEED,
) -> bool:
    """One scheduled run: refit the patches changed since the last watermark, through ``through``.

    Watermarks are epoch microseconds. Returns False when the run was already
    completed (its watermark is not later than the logged one).
    """
    note = table.last_note()
    since = int(note) if note else None
    if since is not None and through <= since:
        return False
    patch_count = patches.count()
    # Saved, as the fit and the merge both read it.
    changed = checkpointed(changed_patches(road_samples, since, through))
    rows = fit_rows(road_samples.where(F.col("ingest_ts") <= micros(through)), patches)
    rows = join_per_key(rows, changed, ["patch_id"], patch_count, how="left_semi")
    fits = fit_lines_per_patch(rows, k, cutoff, seed)
    upsert_models(table, fits, run=f"through-{through}", through=through, patch_count=patch_count,
                  replaced=changed)
    return True


def schedule(road_samples: DataFrame, runs: int) -> list[int]:
    """``runs`` watermarks (epoch microseconds) evenly spaced over the ingest times, the last at the latest."""
    span = road_samples.agg(
        F.min(F.unix_micros("ingest_ts")).alias("lo"), F.max(F.unix_micros("ingest_ts")).alias("hi")
    ).first()
    lo, hi = span["lo"], span["hi"]
    if lo is None:
        return []
    return [lo + (hi - lo) * (i + 1) // runs for i in range(runs - 1)] + [hi]


def refit_on_schedule(
    spark: SparkSession, road_samples: DataFrame, patches: DataFrame, table_root: str, runs: int = 4,
    k: int = ITERATIONS, cutoff: float = CUTOFF, seed=SEED,
) -> DataFrame:
    """Run the refit schedule; completed runs are skipped, so a stopped schedule resumes. Returns the table."""
    table = VersionedTable(spark, table_root, MODEL_SCHEMA)
    for through in schedule(road_samples, runs):
        refit_changed(spark, table, road_samples, patches, through, k, cutoff, seed)
    return table.read_or_empty()


def incremental_patch_refit(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                            runs: int = 4) -> DataFrame:
    """The model table after a schedule of incremental refits over the ingest period."""
    table_root = table_root or new_run_dir(spark, "patch-models")
    return refit_on_schedule(
        spark, read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"),
        table_root, runs,
    )


def patch_model_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Two fitting runs merged into one model table: the first half of the ingest period, then all of it.

    Patches that received samples in the second half are refitted and their
    models replaced; the others keep the first run's model.
    """
    return incremental_patch_refit(spark, tables_dir, table_root, runs=2)


def line_drift_of(road_samples: DataFrame, patches: DataFrame, through: int,
                  k: int = ITERATIONS, cutoff: float = CUTOFF, seed=SEED) -> DataFrame:
    """How each patch's line moved between a fit through ``through`` and a fit of all samples.

    Per catalogued patch with samples: both lines, the change of heading in
    degrees (between the undirected lines, so at most 90), the change of offset at the patch origin
    (``b``), and the samples each fit used. A patch first seen after
    ``through`` has no earlier line.
    """
    early = fit_lines_per_patch(fit_rows(road_samples.where(F.col("ingest_ts") <= micros(through)), patches),
                                k, cutoff, seed)
    late = fit_lines_per_patch(fit_rows(road_samples, patches), k, cutoff, seed)
    turned = F.degrees(F.abs(F.atan(F.col("a_after")) - F.atan(F.col("a_before"))))
    heading = F.least(turned, F.lit(180.0) - turned)
    return (
        early.select("patch_id", F.col("a").alias("a_before"), F.col("b").alias("b_before"),
                     F.col("n_rows").alias("n_before"))
        .join(late.select("patch_id", F.col("a").alias("a_after"), F.col("b").alias("b_after"),
                          F.col("n_rows").alias("n_after")), "patch_id", "right")
        .select(
            "patch_id", "a_before", "b_before", "a_after", "b_after",
            heading.alias("heading_change_deg"),
            F.abs(F.col("b_after") - F.col("b_before")).alias("offset_change"),
            F.coalesce(F.col("n_before"), F.lit(0)).alias("n_before"), "n_after",
        )
    )


def patch_line_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line movement per patch between the first half of the ingest period and all of it."""
    road_samples = read_table(spark, tables_dir, "road_samples")
    marks = schedule(road_samples, 2)
    if not marks:
        return line_drift_of(road_samples, read_table(spark, tables_dir, "patches"), 0)
    return line_drift_of(road_samples, read_table(spark, tables_dir, "patches"), marks[0])
