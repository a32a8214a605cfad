"""Exact samples, row numbering and repeatable draws, checked against brute force."""

from __future__ import annotations

import hashlib

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkfit.functions.draws import gaussian, uniform
from sparkfit.operators import sampling
from sparkfit.operators.sampling import group_sizes, index_rows, sample_exact, sample_exact_streams


def groups_table(spark):
    # Made-up groups: one hot group of 3000 rows, a few small ones, one single row.
    rows = [(1, i) for i in range(3000)] + [(2, 10_000 + i) for i in range(40)] + [(3, 20_000)]
    rows += [(4, 30_000 + i) for i in range(450)]
    return spark.createDataFrame(rows, "g int, id long")


def brute_force(df, k, seed, stream):
    order = Window.partitionBy("g").orderBy(uniform(seed, stream, F.col("id")), F.col("id"))
    return {(r["g"], r["id"], r["rank"]) for r in
            df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect()}


def test_uniform_matches_the_documented_hash(spark):
    df = spark.createDataFrame([(5,), (123456789,)], "id long")
    got = [r["u"] for r in df.select(uniform(42, "left", F.col("id")).alias("u")).collect()]
    want = [(int(hashlib.md5(f"42:left:{i}".encode()).hexdigest()[:13], 16) + 0.5) / 2**52 for i in (5, 123456789)]
    assert got == want
    assert all(0.0 < u < 1.0 for u in got)


def test_gaussian_draws_look_standard_normal(spark):
    stats = spark.range(20_000).select(gaussian(1, "z", F.col("id")).alias("z")).agg(
        F.avg("z").alias("m"), F.stddev("z").alias("s")
    ).first()
    assert abs(stats["m"]) < 0.05 and abs(stats["s"] - 1.0) < 0.05


def test_sample_exact_equals_ranking_every_row(spark):
    df = groups_table(spark)
    got = {(r["g"], r["id"], r["draw_rank"]) for r in sample_exact(df, ["g"], "id", 100, 7, "s").collect()}
    assert got == brute_force(df, 100, 7, "s")
    pooled = sample_exact(df, ["g"], "id", 100, 7, "s", direct_rank_rows=0)
    assert {(r["g"], r["id"], r["draw_rank"]) for r in pooled.collect()} == got
    counts = {}
    for g, _id, _rank in got:
        counts[g] = counts.get(g, 0) + 1
    assert counts == {1: 100, 2: 40, 3: 1, 4: 100}


def test_short_pools_are_redrawn_over_the_whole_group(spark, monkeypatch):
    df = groups_table(spark)
    # A keep-probability far too small forces every large group down the exact second pass.
    monkeypatch.setattr(sampling, "pool_threshold", lambda k, n: F.lit(0.001))
    pooled = sample_exact(df, ["g"], "id", 100, 7, "s", direct_rank_rows=0)
    got = {(r["g"], r["id"], r["draw_rank"]) for r in pooled.collect()}
    assert got == brute_force(df, 100, 7, "s")


def test_streams_are_independent_and_repeatable(spark):
    df = groups_table(spark)
    drawn = sample_exact_streams(df, ["g"], "id", 50, 3, ["left", "right"])
    left = {r["id"] for r in drawn["left"].collect()}
    right = {r["id"] for r in drawn["right"].collect()}
    assert left != right
    again = sample_exact_streams(df.repartition(5), ["g"], "id", 50, 3, ["left", "right"])
    assert left == {r["id"] for r in again["left"].collect()}


def test_index_rows_numbers_each_group_from_zero(spark):
    df = groups_table(spark)
    sizes = group_sizes(df, ["g"], "id")
    indexed = index_rows(df, ["g"], "id", 11, sizes, bucket_rows=97)
    per_group = {}
    for r in indexed.collect():
        per_group.setdefault(r["g"], []).append(r["_pos"])
    assert {g: sorted(p) for g, p in per_group.items()} == {
        1: list(range(3000)), 2: list(range(40)), 3: [0], 4: list(range(450))
    }
