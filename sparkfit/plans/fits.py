"""Robust road-line fits over road samples.

Each patch's samples lie near one straight road line ``y = a*x + b``; about one
sample in fifteen is far off it. The fits here use random sample consensus
(``sparkfit.operators.consensus``) on the latest version of every sample whose
x and y are finite: lines through pairs of samples, scored by the vertical
distance capped at ``cutoff`` and summed over the patch, lowest score wins.

All patches are fitted in one plan (``ransac_fit_per_patch``); a single-patch
fit is the same plan on one patch, so both give the same line for a patch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators.consensus import (
    ConsensusModel,
    Fields,
    best_by_iterations,
    best_model,
    consensus_candidates,
    line_model,
    ransac_fit,
    spread_for_scoring,
)
from sparkfit.operators.joins import join_per_key
from sparkfit.operators.sampling import sample_exact
from sparkfit.operators.versions import latest_versions
from sparkfit.plans.samples import latest_samples, valid_xy, with_catalogue
from sparkfit.session import checkpointed
from sparkfit.sources.tables import read_table

#: The patch that holds about a tenth of all samples; the default for single-patch fits.
DEFAULT_PATCH = 7340032000000001
ITERATIONS = 256
CUTOFF = 20.0
SEED = 42
FIT_COLUMNS = ["model_id", "left_id", "right_id", "a", "b", "score"]


def fit_rows(road_samples: DataFrame, patches: DataFrame | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """``patch_id, sample_id, x, y`` and the columns ``more`` of latest versions with finite x and y (in the catalogue,
    if given)."""
    rows = latest_samples(road_samples, ["patch_id", "x", "y", *more]).where(valid_xy())
    if patches is not None:
        rows = with_catalogue(rows, patches, "left_semi")
    return rows.select("patch_id", "sample_id", "x", "y", *more)


def patch_rows(road_samples: DataFrame, patch_id: int) -> DataFrame:
    """``fit_rows`` of one patch, without collapsing the versions of the whole table.

    The latest version is taken among the patch's own rows first; a sample is
    then dropped if any row of it outside the patch is newer (its latest
    version lies elsewhere). That check joins the other rows, by sample id, to
    the patch's samples, whose count is measured so the join broadcasts when it
    can: the table is scanned, but only the patch's rows are shuffled.
    """
    rows = road_samples.select("sample_id", "ingest_ts", "patch_id", "x", "y")
    here = F.col("patch_id") == F.lit(patch_id)
    inside = checkpointed(latest_versions(rows.where(here), "sample_id", "ingest_ts"))
    newer_elsewhere = join_per_key(
        rows.where(~here).select("sample_id", F.col("ingest_ts").alias("_later")),
        inside.select("sample_id", F.col("ingest_ts").alias("_latest")),
        ["sample_id"],
        inside.count(),
    ).where(F.col("_later") > F.col("_latest")).select("sample_id")
    return (
        inside.join(newer_elsewhere, "sample_id", "left_anti")
        .where(valid_xy())
        .select("patch_id", "sample_id", "x", "y")
    )


def fit_lines_per_patch(
    rows: DataFrame, k: int = ITERATIONS, cutoff: float = CUTOFF, seed=SEED, **options
) -> DataFrame:
    """One robust line per patch of ``rows`` (``patch_id, sample_id, x, y``)."""
    return ransac_fit(rows, id_col="sample_id", group_cols=["patch_id"], k=k, cutoff=cutoff, seed=seed, **options)


# ---------------------------------------------------------------- single patch


def ransac_fit_patch(
    spark: SparkSession, tables_dir: str, patch_id: int = DEFAULT_PATCH, k: int = ITERATIONS,
    cutoff: float = CUTOFF, seed=SEED,
) -> DataFrame:
    """The flagship fit: one robust line for one patch."""
    rows = patch_rows(read_table(spark, tables_dir, "road_samples"), patch_id)
    return fit_lines_per_patch(rows, k, cutoff, seed).select(*FIT_COLUMNS, "n_rows")


def ransac_fit_parity(
    spark: SparkSession, tables_dir: str, patch_id: int = DEFAULT_PATCH, k: int = ITERATIONS,
    cutoff: float = CUTOFF, seed=SEED,
) -> DataFrame:
    """The flagship fit scored as older results were: the largest sample id is left out of every score."""
    rows = patch_rows(read_table(spark, tables_dir, "road_samples"), patch_id)
    return fit_lines_per_patch(rows, k, cutoff, seed, skip_last=True).select(
        *FIT_COLUMNS, F.col("n_rows").alias("n_scored")
    )


def ransac_fit_resampled(
    spark: SparkSession, tables_dir: str, patch_id: int = DEFAULT_PATCH, k: int = ITERATIONS,
    cutoff: float = CUTOFF, seed=SEED, attempts: int = 8,
) -> DataFrame:
    """The fit with candidates drawn with replacement, redrawn while their x are equal."""
    rows = patch_rows(read_table(spark, tables_dir, "road_samples"), patch_id)
    return fit_lines_per_patch(rows, k, cutoff, seed, with_replacement=True, attempts=attempts).select(
        *FIT_COLUMNS, "n_rows"
    )


def ransac_iteration_sweep(
    spark: SparkSession, tables_dir: str, patch_id: int = DEFAULT_PATCH, k: int = ITERATIONS,
    cutoff: float = CUTOFF, seed=SEED,
) -> DataFrame:
    """Best line among the first 1, 2, 4, ..., k candidates of one candidate sequence."""
    rows = patch_rows(read_table(spark, tables_dir, "road_samples"), patch_id)
    candidates = consensus_candidates(
        rows, line_model(cutoff), id_col="sample_id", group_cols=["patch_id"], k=k, seed=seed
    )
    return best_by_iterations(candidates, ["patch_id"]).select("iterations", "model_id", "a", "b", "score")


def ransac_seed_spread(
    spark: SparkSession, tables_dir: str, patch_id: int = DEFAULT_PATCH, seeds: int = 20,
    k: int = ITERATIONS, cutoff: float = CUTOFF,
) -> DataFrame:
    """The flagship fit under seeds ``0..seeds-1``, all in one plan."""
    rows = checkpointed(patch_rows(read_table(spark, tables_dir, "road_samples"), patch_id))
    # The rows are stored once; their copies for the seeds are made anew wherever they are read.
    copies = spread_for_scoring(rows, rows.count() * seeds * k).withColumn(
        "seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1)))
    )
    fits = ransac_fit(
        copies, id_col="sample_id", group_cols=["seed"], k=k, cutoff=cutoff, seed=F.col("seed"), materialize=False
    )
    return fits.select(F.col("seed").cast("int").alias("seed"), "model_id", "a", "b", "score")


def ransac_compare(
    spark: SparkSession, tables_dir: str, patch_id: int = DEFAULT_PATCH, k: int = ITERATIONS,
    cutoff: float = CUTOFF, seed=SEED,
) -> DataFrame:
    """Both candidate strategies on one patch, side by side, with a ``strategy`` column.

    ``distinct`` pairs two independent draws without replacement (the flagship
    rule); ``resampled`` draws each pair with replacement and redraws equal x.
    """
    rows = checkpointed(patch_rows(read_table(spark, tables_dir, "road_samples"), patch_id))
    distinct = fit_lines_per_patch(rows, k, cutoff, seed, materialize=False).withColumn(
        "strategy", F.lit("distinct")
    )
    resampled = fit_lines_per_patch(rows, k, cutoff, seed, with_replacement=True, materialize=False).withColumn(
        "strategy", F.lit("resampled")
    )
    return distinct.unionByName(resampled).select("strategy", *FIT_COLUMNS, "n_rows")


# ---------------------------------------------------------------- every patch


def ransac_fit_per_patch_of(
    road_samples: DataFrame, patches: DataFrame, k: int = ITERATIONS, cutoff: float = CUTOFF, seed=SEED
) -> DataFrame:
    return fit_lines_per_patch(fit_rows(road_samples, patches), k, cutoff, seed).select(
        "patch_id", *FIT_COLUMNS, "n_rows"
    )


def ransac_fit_per_patch(spark: SparkSession, tables_dir: str, k: int = ITERATIONS, cutoff: float = CUTOFF,
                         seed=SEED) -> DataFrame:
    """One robust line per catalogued patch, every patch by the flagship rule."""
    return ransac_fit_per_patch_of(
        read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"), k, cutoff, seed
    )


def label_rows(rows: DataFrame, fits: DataFrame, fit_count: int, cutoff: float = CUTOFF) -> DataFrame:
    """Attach each patch's line to its rows with the residual and the inlier flag."""
    lines = fits.select("patch_id", "a", "b")
    joined = join_per_key(rows, lines, ["patch_id"], fit_count)
    residual = F.abs(F.col("y") - (F.col("a") * F.col("x") + F.col("b")))
    return joined.withColumn("residual", residual).withColumn("inlier", F.col("residual") < F.lit(cutoff))


def patch_inlier_labels(spark: SparkSession, tables_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Every valid catalogued sample, labelled inlier or outlier of its patch's line."""
    road_samples, patches = read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches")
    rows = checkpointed(fit_rows(road_samples, patches))
    fits = checkpointed(fit_lines_per_patch(rows, cutoff=cutoff, materialize=False))
    return label_rows(rows, fits, patches.count(), cutoff).select(
        "sample_id", "patch_id", "a", "b", "residual", "inlier"
    )


def patch_fit_quality(spark: SparkSession, tables_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Per fitted patch: the line, its score, and how many samples it explains."""
    road_samples, patches = read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches")
    rows = checkpointed(fit_rows(road_samples, patches))
    fits = checkpointed(fit_lines_per_patch(rows, cutoff=cutoff, materialize=False))
    labelled = label_rows(rows, fits, patches.count(), cutoff)
    quality = labelled.groupBy("patch_id").agg(
        F.count_if("inlier").alias("inliers"),
        F.avg(F.when(F.col("inlier"), F.col("residual"))).alias("mean_inlier_residual"),
    )
    return fits.join(quality, "patch_id").select(
        "patch_id", "a", "b", "score", "n_rows", "inliers",
        (F.col("inliers") / F.col("n_rows")).alias("inlier_share"), "mean_inlier_residual",
    )


def sample_exact_per_patch(spark: SparkSession, tables_dir: str, k: int = 100, seed=SEED) -> DataFrame:
    """Exactly ``min(k, n)`` valid latest samples per patch, drawn without replacement."""
    rows = fit_rows(read_table(spark, tables_dir, "road_samples"))
    return sample_exact(rows, ["patch_id"], "sample_id", k, seed, "sample").select(
        "sample_id", "patch_id", "x", "y"
    )


# ---------------------------------------------------------------- other models


def robust_centre_model(cutoff: float = CUTOFF) -> ConsensusModel:
    """A point model: the midpoint of two samples, scored by the distance to it, capped.

    The winner is a robust centre of a patch's samples: outliers cost at most
    ``cutoff`` each, so they cannot drag it the way they drag the mean.
    """

    def build(left: Fields, right: Fields) -> dict[str, Column]:
        return {"cx": (left["x"] + right["x"]) / F.lit(2.0), "cy": (left["y"] + right["y"]) / F.lit(2.0)}

    def loss(model: Fields, row: Fields) -> Column:
        distance = F.sqrt((row["x"] - model["cx"]) ** 2 + (row["y"] - model["cy"]) ** 2)
        return F.least(distance, F.lit(float(cutoff)))

    return ConsensusModel(build, loss, ("x", "y"))


def ransac_custom_model(
    spark: SparkSession, tables_dir: str, patch_id: int = DEFAULT_PATCH, k: int = ITERATIONS,
    cutoff: float = CUTOFF, seed=SEED, model: ConsensusModel | None = None,
) -> DataFrame:
    """The consensus search with a caller-supplied model; by default a robust patch centre."""
    rows = patch_rows(read_table(spark, tables_dir, "road_samples"), patch_id)
    model = model or robust_centre_model(cutoff)
    candidates = consensus_candidates(rows, model, id_col="sample_id", group_cols=["patch_id"], k=k, seed=seed)
    return best_model(candidates, ["patch_id"]).drop("patch_id")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of what the fits above return. The draw of a row for a
# stream is the MD5 rule of ``sparkfit.functions.draws.uniform``: the first 13
# hex digits of md5('<seed>:<stream>:<keys>') plus 0.5, over 2^52. Scores are
# summed in fixed point, round(loss * 1e6), as the fits do.


def _u(text: str) -> str:
    return f"((CAST(CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT) AS DOUBLE) + 0.5) / 4503599627370496)"


def _fit_sql(rows_filter: str, catalogue: bool, k: int = ITERATIONS, skip_last: bool = False,
             seed_col: str | None = None, select: str = "") -> str:
    """Per-group robust line fit: groups are patches, or seeds when ``seed_col`` is given."""
    group = "g"
    seed = f"CAST({seed_col} AS VARCHAR)" if seed_col else "'42'"
    source = f"(SELECT *, unnest(range(20)) AS {seed_col} FROM base)" if seed_col else "base"
    group_expr = seed_col if seed_col else "patch_id"
    known = "AND EXISTS (SELECT 1 FROM patches p WHERE p.patch_id = latest.patch_id)" if catalogue else ""
    scored_rows = "pts WHERE id <> max_id" if skip_last else "pts"
    return f"""
WITH latest AS (
  SELECT * FROM road_samples
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingest_ts DESC) = 1
), base AS (
  SELECT patch_id, sample_id AS id, x, y FROM latest
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y) {known} AND {rows_filter}
), pts AS (
  SELECT {group_expr} AS {group}, id, x, y,
    {_u(f"{seed} || ':left:' || id")} AS ul, {_u(f"{seed} || ':right:' || id")} AS ur,
    max(id) OVER (PARTITION BY {group_expr}) AS max_id, count(*) OVER (PARTITION BY {group_expr}) AS n
  FROM {source}
), lft AS (
  SELECT {group}, row_number() OVER (PARTITION BY {group} ORDER BY ul, id, x, y) AS model_id, id, x, y FROM pts
  QUALIFY model_id <= {k}
), rgt AS (
  SELECT {group}, row_number() OVER (PARTITION BY {group} ORDER BY ur, id, x, y) AS model_id, id, x, y FROM pts
  QUALIFY model_id <= {k}
), models AS (
  SELECT {group}, model_id, left_id, right_id, a, ly - a * lx AS b FROM (
    SELECT l.{group}, l.model_id, l.id AS left_id, r.id AS right_id, l.x AS lx, l.y AS ly,
      (l.y - r.y) / (CASE WHEN l.x - r.x = 0 THEN 1e-4 ELSE l.x - r.x END) AS a
    FROM lft l JOIN rgt r USING ({group}, model_id))
), scored AS (
  SELECT m.{group}, m.model_id, m.left_id, m.right_id, m.a, m.b,
    coalesce(sum(CAST(floor(least(abs(p.y - (m.a * p.x + m.b)), 20.0) * 1e6 + 0.5) AS BIGINT)), 0) AS fp
  FROM models m LEFT JOIN (SELECT * FROM {scored_rows}) p USING ({group})
  GROUP BY ALL
), counts AS (
  SELECT {group}, count(*) AS n FROM pts GROUP BY {group}
), best AS (
  SELECT s.*, c.n FROM scored s JOIN counts c USING ({group})
  QUALIFY row_number() OVER (PARTITION BY {group} ORDER BY fp, model_id) = 1
)
{select}
"""


_FIT_COLUMNS = (
    "CAST(model_id AS BIGINT) AS model_id, left_id, right_id, a, b, CAST(fp AS DOUBLE) / 1e6 AS score"
)

RANSAC_FIT_SQL = _fit_sql(
    "patch_id = 7340032000000001", catalogue=False,
    select=f"SELECT {_FIT_COLUMNS}, CAST(n AS BIGINT) AS n_rows FROM best",
)

RANSAC_FIT_PARITY_SQL = _fit_sql(
    "patch_id = 7340032000000001", catalogue=False, skip_last=True,
    select=f"SELECT {_FIT_COLUMNS}, CAST(n - 1 AS BIGINT) AS n_scored FROM best",
)

RANSAC_FIT_PER_PATCH_SQL = _fit_sql(
    "true", catalogue=True,
    select=f"SELECT g AS patch_id, {_FIT_COLUMNS}, CAST(n AS BIGINT) AS n_rows FROM best",
)

RANSAC_SEED_SPREAD_SQL = _fit_sql(
    "patch_id = 7340032000000001", catalogue=False, seed_col="seed",
    select="SELECT CAST(g AS INTEGER) AS seed, CAST(model_id AS BIGINT) AS model_id, a, b, "
           "CAST(fp AS DOUBLE) / 1e6 AS score FROM best",
)

RANSAC_ITERATION_SWEEP_SQL = _fit_sql(
    "patch_id = 7340032000000001", catalogue=False,
    select="""SELECT CAST(model_id AS INTEGER) AS iterations, best.m AS model_id, best.a AS a, best.b AS b,
  CAST(best.fp AS DOUBLE) / 1e6 AS score
FROM (
  SELECT model_id, min({'fp': fp, 'm': CAST(model_id AS BIGINT), 'a': a, 'b': b})
    OVER (ORDER BY model_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM scored)
WHERE (model_id & (model_id - 1)) = 0""",
)

PATCH_INLIER_LABELS_SQL = _fit_sql(
    "true", catalogue=True,
    select="""SELECT p.id AS sample_id, b.g AS patch_id, b.a, b.b, abs(p.y - (b.a * p.x + b.b)) AS residual,
  abs(p.y - (b.a * p.x + b.b)) < 20.0 AS inlier
FROM best b JOIN pts p USING (g)""",
)

PATCH_FIT_QUALITY_SQL = _fit_sql(
    "true", catalogue=True,
    select="""SELECT b.g AS patch_id, any_value(b.a) AS a, any_value(b.b) AS b,
  CAST(any_value(b.fp) AS DOUBLE) / 1e6 AS score, CAST(any_value(b.n) AS BIGINT) AS n_rows,
  count(*) FILTER (WHERE abs(p.y - (b.a * p.x + b.b)) < 20.0) AS inliers,
  CAST(count(*) FILTER (WHERE abs(p.y - (b.a * p.x + b.b)) < 20.0) AS DOUBLE) / any_value(b.n) AS inlier_share,
  avg(abs(p.y - (b.a * p.x + b.b))) FILTER (WHERE abs(p.y - (b.a * p.x + b.b)) < 20.0) AS mean_inlier_residual
FROM best b JOIN pts p USING (g) GROUP BY b.g""",
)

SAMPLE_EXACT_PER_PATCH_SQL = f"""
WITH latest AS (
  SELECT * FROM road_samples
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingest_ts DESC) = 1
)
SELECT sample_id, patch_id, x, y FROM latest
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
QUALIFY row_number() OVER (PARTITION BY patch_id ORDER BY {_u("'42:sample:' || sample_id")}, sample_id) <= 100
"""

RANSAC_FIT_RESAMPLED_SQL = f"""
WITH latest AS (
  SELECT * FROM road_samples
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingest_ts DESC) = 1
), pts AS (
  SELECT patch_id, sample_id AS id, x, y,
    row_number() OVER (PARTITION BY patch_id ORDER BY {_u("'42:position:' || sample_id")}, sample_id) - 1 AS pos,
    count(*) OVER (PARTITION BY patch_id) AS n
  FROM latest
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y) AND patch_id = 7340032000000001
), slots AS (
  SELECT patch_id, n, model_id, unnest(range(1, 9)) AS try FROM (
    SELECT patch_id, n, unnest(range(1, 257)) AS model_id FROM (SELECT DISTINCT patch_id, n FROM pts))
), draws AS (
  SELECT patch_id, model_id, try,
    CAST(floor({_u("'42:left:' || patch_id || ':' || model_id || ':' || try")} * n) AS BIGINT) AS lpos,
    CAST(floor({_u("'42:right:' || patch_id || ':' || model_id || ':' || try")} * n) AS BIGINT) AS rpos
  FROM slots
), pairs AS (
  SELECT d.patch_id, d.model_id,
    arg_min({{'lid': l.id, 'lx': l.x, 'ly': l.y, 'rid': r.id, 'rx': r.x, 'ry': r.y}}, d.try) AS p
  FROM draws d JOIN pts l ON l.patch_id = d.patch_id AND l.pos = d.lpos
               JOIN pts r ON r.patch_id = d.patch_id AND r.pos = d.rpos
  WHERE l.x <> r.x GROUP BY d.patch_id, d.model_id
), models AS (
  SELECT patch_id, model_id, p.lid AS left_id, p.rid AS right_id, a, p.ly - a * p.lx AS b FROM (
    SELECT *, (p.ly - p.ry) / (p.lx - p.rx) AS a FROM pairs)
), scored AS (
  SELECT m.patch_id, m.model_id, m.left_id, m.right_id, m.a, m.b,
    sum(CAST(floor(least(abs(q.y - (m.a * q.x + m.b)), 20.0) * 1e6 + 0.5) AS BIGINT)) AS fp, any_value(q.n) AS n
  FROM models m JOIN pts q USING (patch_id) GROUP BY ALL
)
SELECT {_FIT_COLUMNS}, CAST(n AS BIGINT) AS n_rows FROM scored ORDER BY fp, model_id LIMIT 1
"""

RANSAC_COMPARE_SQL = f"""
SELECT 'distinct' AS strategy, * FROM ({RANSAC_FIT_SQL})
UNION ALL
SELECT 'resampled' AS strategy, * FROM ({RANSAC_FIT_RESAMPLED_SQL})
"""
