"""Drives aligned with each other.

A vehicle's position can be off to one side for a whole drive. ``align_drives``
finds that offset for every drive together with the road lines of all patches,
so that samples of different drives over one road agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.operators.joins import join_per_key
from sparkfit.plans.fits import CUTOFF, ITERATIONS, SEED, fit_lines_per_patch, fit_rows
from sparkfit.session import checkpointed
from sparkfit.sources.tables import read_table

ROUNDS = 3
# Offsets are counted in steps of a tenth of a millimetre, up to 100 km.
STEPS_PER_M = 10_000
MOST_STEPS = 10**9


def best_offsets(residuals: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``drive_id, offset``: per drive, the offset with the least sum of ``min(|residual - offset|, cutoff)``.

    Such a sum is least at one of the residuals. Residuals are counted by step
    before they are shuffled, so a long drive shrinks to its distinct steps, and
    running counts and sums over these give the score of each one. Ties go to the
    offset nearest to 0. Rows without a drive are left out.
    """
    step = F.round(F.col("residual") * STEPS_PER_M)
    step = F.greatest(F.least(step, F.lit(float(MOST_STEPS))), F.lit(-float(MOST_STEPS))).cast("long")
    steps = residuals.where("drive_id is not null").groupBy("drive_id", step.alias("step")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    reach = round(cutoff * STEPS_PER_M)
    ordered = Window.partitionBy("drive_id").orderBy("step")

    def up_to(distance: int) -> tuple[Column, Column]:
        window = ordered.rangeBetween(Window.unboundedPreceding, distance)
        total = F.sum(F.col("rows") * F.col("step")).over(window)
        return F.coalesce(F.sum("rows").over(window), F.lit(0)), F.coalesce(total, F.lit(0))

    (rows_below, sum_below), (rows_here, sum_here), (rows_above, sum_above) = up_to(-reach), up_to(0), up_to(reach)
    # Distances to the rows on either side within reach; all others count as the cutoff.
    near = F.col("step") * (2 * rows_here - rows_below - rows_above) - (2 * sum_here - sum_below - sum_above)
    far = F.sum("rows").over(Window.partitionBy("drive_id")) - (rows_above - rows_below)
    scored = steps.select("drive_id", "step", (near + far * reach).alias("score"))
    best = scored.groupBy("drive_id").agg(F.min(F.struct("score", F.abs("step"), "step")).alias("best"))
    return best.select("drive_id", (F.col("best.step") / STEPS_PER_M).alias("offset"))


def aligned_drives_of(
    road_samples: DataFrame, patches: DataFrame, rounds: int = ROUNDS, k: int = ITERATIONS, cutoff: float = CUTOFF, seed=SEED
) -> DataFrame:
    """Every fitted sample with its patch's line, its drive's offset, and ``y`` without that offset.

    Lines and offsets are found in turns, each with the other held. Moving all
    offsets one way and all lines the other changes no distance, so offsets are
    kept at a mean of 0. Samples without a drive have offset 0.
    """
    rows = checkpointed(fit_rows(road_samples, patches, ("drive_id",)))
    offset = F.coalesce("offset", F.lit(0.0))
    aligned = rows.withColumn("offset", F.lit(0.0))
    for _ in range(rounds):
        straight = aligned.select("patch_id", "sample_id", "x", (F.col("y") - F.col("offset")).alias("y"))
        lines = checkpointed(fit_lines_per_patch(straight, k, cutoff, seed).select("patch_id", "a", "b"))
        placed = join_per_key(rows, lines, ["patch_id"], lines.count())
        residual = F.col("y") - (F.col("a") * F.col("x") + F.col("b"))
        offsets = checkpointed(best_offsets(placed.select("drive_id", residual.alias("residual")), cutoff))
        mean = offsets.agg(F.avg("offset")).first()[0] or 0.0
        centred = offsets.withColumn("offset", F.col("offset") - mean)
        # Not saved: the next fit saves the columns it needs, and lines and offsets are small.
        aligned = placed.withColumn("b", F.col("b") + mean).join(centred, "drive_id", "left").withColumn("offset", offset)
    return aligned.select(
        "sample_id", "patch_id", "drive_id", "a", "b", "offset", (F.col("y") - F.col("offset")).alias("y_aligned")
    )


def align_drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected samples of all drives."""
    return aligned_drives_of(read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"))
