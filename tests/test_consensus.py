"""The consensus search on small tables built here, checked by hand or by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkfit.operators import consensus
from sparkfit.operators.consensus import (
    best_by_iterations,
    best_model,
    consensus_candidates,
    line_model,
    packed_models,
    ransac_fit,
    score_models,
)
from sparkfit.operators.generate import inject_outliers, linear_samples
from sparkfit.plans.fits import ransac_seed_spread, robust_centre_model
from sparkfit.session import checkpointed

# (id, x, y): four points on y = 2x + 1, one far above it, one below it with an x shared by another row.
SIX_POINTS = [(0, 0.0, 1.0), (1, 1.0, 3.0), (2, 2.0, 5.0), (3, 3.0, 7.0), (4, 4.0, 100.0), (5, 2.0, -5.0)]
# (model_id, left id, right id) -> expected a, b, score, score without the largest id
HAND_CHECKED = {
    1: (0, 1, 2.0, 1.0, 30.0, 20.0),
    2: (0, 4, 24.75, 1.0, 80.0, 60.0),
    3: (2, 2, 0.0, 5.0, 38.0, 28.0),
    4: (2, 5, 100000.0, -199995.0, 90.0, 80.0),
    5: (1, 3, 2.0, 1.0, 30.0, 20.0),
}


def six_points(spark):
    return spark.createDataFrame(SIX_POINTS, "id long, x double, y double").withColumn("g", F.lit(1))


def test_hand_checked_lines_and_scores(spark):
    from sparkfit.operators.consensus import build_models

    pairs = spark.createDataFrame(
        [(1, m, left, right) for m, (left, right, *_r) in HAND_CHECKED.items()], "g int, model_id long, l long, r long"
    )
    points = six_points(spark)
    left = points.select(F.col("id").alias("l"), F.col("x").alias("left_x"), F.col("y").alias("left_y"))
    right = points.select(F.col("id").alias("r"), F.col("x").alias("right_x"), F.col("y").alias("right_y"))
    joined = pairs.join(left, "l").join(right, "r").withColumnRenamed("l", "left_id").withColumnRenamed("r", "right_id")
    model = line_model(20.0)
    models = build_models(joined, model, ["g"], "id")
    got = {r["model_id"]: (r["model_a"], r["model_b"]) for r in models.collect()}
    for m, (_l, _r, a, b, _s, _s2) in HAND_CHECKED.items():
        assert got[m] == pytest.approx((a, b))
    sums = score_models(points, models, model, id_col="id", group_cols=["g"], model_count=5)
    scores = {r["model_id"]: r["score_fp"] / 1e6 for r in sums.collect()}
    assert scores == pytest.approx({m: v[4] for m, v in HAND_CHECKED.items()})
    weighted = points.withColumn("w", (F.col("id") != 5).cast("long"))
    sums = score_models(weighted, models, model, id_col="id", group_cols=["g"], model_count=5,
                        weight_col="w")
    assert {r["model_id"]: r["score_fp"] / 1e6 for r in sums.collect()} == pytest.approx(
        {m: v[5] for m, v in HAND_CHECKED.items()}
    )


def test_parity_scoring_leaves_out_the_largest_id(spark):
    (row,) = ransac_fit(six_points(spark).drop("g"), k=6, skip_last=True).collect()
    assert row["n_rows"] == 5
    (one,) = ransac_fit(spark.createDataFrame([(3, 1.0, 2.0)], "id long, x double, y double"), skip_last=True).collect()
    assert (one["score"], one["n_rows"]) == (0.0, 0)


def test_ties_go_to_the_lowest_model_id(spark):
    candidates = spark.createDataFrame(
        [(1, 5, 30_000_000, 1.0), (1, 1, 30_000_000, 2.0), (1, 2, 80_000_000, 3.0)],
        "g int, model_id long, score_fp long, a double",
    )
    best = best_model(candidates, ["g"]).collect()
    assert [(r["model_id"], r["a"]) for r in best] == [(1, 2.0)]


def test_no_rows_gives_no_fit(spark):
    empty = spark.createDataFrame([], "id long, x double, y double")
    assert ransac_fit(empty, k=8).count() == 0
    assert ransac_fit(empty, k=8, with_replacement=True).count() == 0


def test_one_row_gives_a_flat_line_through_it(spark):
    one = spark.createDataFrame([(7, 3.0, 4.5)], "id long, x double, y double")
    (row,) = ransac_fit(one, k=8).collect()
    assert (row["model_id"], row["left_id"], row["right_id"]) == (1, 7, 7)
    assert (row["a"], row["b"], row["score"], row["n_rows"]) == (0.0, 4.5, 0.0, 1)


def test_equal_x_uses_the_stand_in_difference_or_is_redrawn(spark):
    rows = spark.createDataFrame([(i, 1.0, float(i)) for i in range(5)], "id long, x double, y double")
    fits = consensus_candidates(rows, line_model(), id_col="id", k=8).collect()
    assert len(fits) == 5
    for r in fits:
        assert math.isfinite(r["a"])
    assert ransac_fit(rows, k=8, with_replacement=True).count() == 0


def test_invalid_coordinates_are_dropped(spark):
    rows = spark.createDataFrame(
        [(0, 0.0, 1.0), (1, 1.0, 3.0), (2, None, 5.0), (3, float("nan"), 7.0), (4, 2.0, float("inf")), (5, 3.0, 7.0)],
        "id long, x double, y double",
    )
    (row,) = ransac_fit(rows, k=8).collect()
    assert row["n_rows"] == 3
    assert {row["left_id"], row["right_id"]} <= {0, 1, 5}


def test_candidates_are_capped_by_the_row_count_without_replacement(spark):
    rows = spark.createDataFrame([(i, float(i), 2.0 * i) for i in range(10)], "id long, x double, y double")
    candidates = consensus_candidates(rows, line_model(), id_col="id", k=64)
    assert sorted(r["model_id"] for r in candidates.collect()) == list(range(1, 11))
    resampled = consensus_candidates(rows, line_model(), id_col="id", k=64, with_replacement=True, differ_col="x")
    assert resampled.count() == 64
    assert resampled.where(F.col("a") != 2.0).count() == 0


def test_resampled_pairs_never_share_x(spark):
    rows = spark.createDataFrame([(i, float(i % 3), float(i)) for i in range(30)], "id long, x double, y double")
    pairs = consensus_candidates(rows, line_model(), id_col="id", k=50, with_replacement=True, differ_col="x")
    xs = {r["id"]: r["x"] for r in rows.collect()}
    for r in pairs.collect():
        assert xs[r["left_id"]] != xs[r["right_id"]]


def test_the_fit_recovers_a_planted_line_better_than_least_squares(spark):
    clean = linear_samples(spark, 999, slope=80.0, seed=42)
    rows = inject_outliers(clean, F.col("id") < 50, {"x": 2.0, "y": 10.0}, "id", seed=7)
    (fit,) = ransac_fit(rows, k=999, seed=42).collect()
    stats = rows.agg(F.covar_samp("x", "y").alias("c"), F.var_samp("x").alias("v")).first()
    least_squares = stats["c"] / stats["v"]
    assert abs(fit["a"] - 80.0) < 3.0 and abs(fit["b"]) < 3.0
    assert abs(fit["a"] - 80.0) < abs(least_squares - 80.0)


def test_the_fit_does_not_depend_on_partitioning(spark):
    rows = linear_samples(spark, 500, slope=3.0, seed=1)
    one = ransac_fit(rows.repartition(1), k=32, seed=5).collect()
    many = ransac_fit(rows.repartition(7), k=32, seed=5).collect()
    assert one == many


def test_more_candidates_never_worsen_the_best_score(spark):
    rows = linear_samples(spark, 300, slope=-2.0, seed=3)
    candidates = consensus_candidates(rows.withColumn("g", F.lit(0)), line_model(), id_col="id", group_cols=["g"], k=40)
    sweep = best_by_iterations(candidates, ["g"]).orderBy("iterations").collect()
    assert [r["iterations"] for r in sweep] == [1, 2, 4, 8, 16, 32]
    scores = [r["score"] for r in sweep]
    assert scores == sorted(scores, reverse=True)
    assert all(r["model_id"] <= r["iterations"] for r in sweep)


def test_a_point_model_finds_the_dense_spot(spark):
    # Made-up points: a tight cluster around (10, -4) plus a scatter of far-off points.
    cluster = [(i, 10.0 + (i % 7) * 0.1, -4.0 + (i % 5) * 0.1) for i in range(200)]
    scatter = [(1000 + i, 200.0 + 13.0 * i, -300.0 + 7.0 * i) for i in range(40)]
    rows = spark.createDataFrame(cluster + scatter, "id long, x double, y double")
    (best,) = best_model(consensus_candidates(rows, robust_centre_model(5.0), id_col="id", k=64)).collect()
    assert abs(best["cx"] - 10.3) < 0.5 and abs(best["cy"] - (-3.8)) < 0.5


def test_scores_are_within_bounds(spark):
    rows = linear_samples(spark, 200, slope=1.0, noise=30.0, seed=9)
    for r in consensus_candidates(rows, line_model(20.0), id_col="id", k=16).collect():
        assert 0.0 <= r["score"] <= 20.0 * r["n_rows"]


def test_generated_samples_have_exactly_n_rows_and_k_must_be_positive(spark):
    rows = linear_samples(spark, 999, slope=80.0)
    assert rows.count() == 999 and rows.select("id").distinct().count() == 999
    with pytest.raises(ValueError):
        consensus_candidates(rows, line_model(), id_col="id", k=0)


def test_one_patch_rows_equal_the_whole_table_collapse(spark):
    from sparkfit.plans.fits import fit_rows, patch_rows

    # Made-up versions: sample 3 moves to patch 2 in its latest version; sample 4 is corrected inside patch 1.
    rows = spark.createDataFrame(
        [
            (1, 1, 10, 0.0, 1.0), (2, 1, 10, 1.0, 2.0), (3, 1, 10, 2.0, 3.0), (3, 2, 20, 2.0, 3.0),
            (4, 1, 10, 5.0, 9.0), (4, 1, 30, 5.0, 6.0), (5, 2, 10, 1.0, 1.0), (6, 1, 10, None, 1.0),
        ],
        "sample_id long, patch_id long, ingest_ts long, x double, y double",
    ).withColumn("ingest_ts", F.timestamp_seconds("ingest_ts"))
    expected = fit_rows(rows).where(F.col("patch_id") == 1)
    got = patch_rows(rows, 1)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(r["sample_id"] for r in got.collect()) == [1, 2, 4]


@pytest.mark.parametrize("with_replacement", [False, True])
def test_the_large_scale_paths_give_the_same_fit(spark, with_replacement):
    # Made-up skew: group 0 holds most rows; the others are small.
    hot = linear_samples(spark, 3000, slope=2.0, seed=11).withColumn("g", F.lit(0))
    cold = linear_samples(spark, 400, slope=-1.0, seed=12).selectExpr("id + 10000 AS id", "x", "y", "id % 4 + 1 AS g")
    rows = hot.unionByName(cold)
    local = ransac_fit(rows, group_cols=["g"], k=40, with_replacement=with_replacement)
    # Nothing broadcast, groups above 500 rows salted, every draw through the pooled path.
    at_scale = ransac_fit(rows, group_cols=["g"], k=40, with_replacement=with_replacement,
                          broadcast_rows=0, rows_per_task=500, direct_rank_rows=0)
    assert sorted(local.collect()) == sorted(at_scale.collect())


def test_rows_meet_packs_of_models_and_arrays_score_the_same(spark):
    rows = linear_samples(spark, 700, slope=2.0, noise=9.0, seed=4).withColumn("g", F.col("id") % 2)
    models = spark.range(80).selectExpr("id % 2 AS g", "id DIV 2 + 1 AS model_id", "id / 20 AS model_a", "id - 40D AS model_b")
    given = {"id_col": "id", "group_cols": ["g"], "model_count": 80}
    packed = score_models(rows, models, line_model(), **given)
    as_arrays = score_models(rows, models, line_model(), **given, broadcast_rows=0)
    one_by_one = rows.join(models, "g").groupBy("g", "model_id").agg(
        F.sum(F.expr("floor(least(abs(y - (model_a * x + model_b)), 20D) * 1e6 + 0.5)")).alias("score_fp")
    )
    expected = sorted(one_by_one.collect())
    assert len(expected) == 80 and sorted(packed.collect()) == expected and sorted(as_arrays.collect()) == expected
    # A row of the join for each pack, not for each model.
    assert packed_models(models, ["a", "b"], ["g"]).count() == 6


def test_the_best_alone_is_the_best_of_all_candidates(spark):
    rows = linear_samples(spark, 600, slope=2.0, noise=9.0, seed=4).withColumn("g", F.col("id") % 3)
    given = {"id_col": "id", "group_cols": ["g"], "k": 30}
    best = consensus_candidates(rows, line_model(), **given, best_only=True)
    every = consensus_candidates(rows, line_model(), **given)
    assert (best.count(), every.count()) == (3, 90)
    assert sorted(best_model(best, ["g"]).collect()) == sorted(best_model(every, ["g"]).collect())


def test_very_many_losses_are_scored_as_arrays_and_add_up_exactly(spark, capsys):
    rows = linear_samples(spark, 700, slope=2.0, noise=9.0, seed=4).withColumn("g", F.col("id") % 2)
    models = spark.range(80).selectExpr("id % 2 AS g", "id DIV 2 + 1 AS model_id", "id / 20 AS model_a", "id - 40D AS model_b")
    # At this scale the sums are beyond the whole numbers that floating point tells apart.
    given = {"id_col": "id", "group_cols": ["g"], "model_count": 80, "score_scale": 1e14}
    as_arrays = score_models(rows, models, line_model(), **given, pairs=10**9)
    as_arrays.explain()
    assert "FlatMapCoGroupsInArrow" in capsys.readouterr().out
    assert sorted(as_arrays.collect()) == sorted(score_models(rows, models, line_model(), **given).collect())


def test_copies_of_the_rows_for_the_seeds_are_not_stored(spark, small_tables, monkeypatch):
    stored = []

    def save(df):
        saved = checkpointed(df)
        stored.append(saved.count())
        return saved

    monkeypatch.setattr(consensus, "checkpointed", save)
    assert ransac_seed_spread(spark, small_tables, seeds=8, k=4).count() == 8
    assert max(stored) == 300
