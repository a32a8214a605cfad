"""Configured steps run once each; groups keep their rows whatever their key or size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from sparkfit.operators import joins
from sparkfit.operators.sampling import sample_exact
from sparkfit.operators.versions import latest_versions
from sparkfit.plans.steps import run_plan

PLAN = "config_id long, step_name string, run_order int, input_dir string, output_dir string"


def test_each_step_runs_once_with_and_without_an_output_folder(spark, tmp_path):
    given, saved = str(tmp_path / "given"), str(tmp_path / "saved")
    spark.range(3).coalesce(1).write.parquet(given)
    seen = {name: spark.sparkContext.accumulator(0) for name in ("load", "fit", "report")}

    def counting(rows_seen, df):
        def count(batches):
            for batch in batches:
                rows_seen.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count, df.schema)

    plan = spark.createDataFrame(
        [(1, "load", 1, given, saved), (1, "fit", 2, given, None), (1, "report", 3, given, None)], PLAN
    )
    steps = {name: partial(counting, rows_seen) for name, rows_seen in seen.items()}
    done = run_plan(plan, steps, spark.read.parquet, lambda df, folder: df.write.parquet(folder))
    assert done == [(1, "load"), (1, "fit"), (1, "report")]
    assert {name: rows_seen.value for name, rows_seen in seen.items()} == {"load": 3, "fit": 3, "report": 3}
    assert spark.read.parquet(saved).count() == 3


def test_pooled_draw_keeps_the_null_group(spark):
    group = F.when(F.col("id") % 3 > 0, F.col("id") % 3)
    rows = spark.range(600).select("id", group.alias("g"))

    def drawn(**how):
        return {tuple(r) for r in sample_exact(rows, ["g"], "id", 5, 7, "draw", **how).select("g", "id", "draw_rank").collect()}

    whole = drawn()
    assert len(whole) == 15
    assert drawn(direct_rank_rows=10) == whole
    assert drawn(direct_rank_rows=10, broadcast_rows=0) == whole


def test_more_hot_keys_than_the_list_holds_still_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    big = spark.range(90).select("id", (F.col("id") % 3).alias("k"))
    small = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k long, name string")
    hot = joins.HotKeys(spark.createDataFrame([(0, 4), (1, 2)], "k long, _salts int"), 2)
    joined = joins.join_per_key(big, small, ["k"], 3, hot=hot, salt_by=F.col("id"), broadcast_rows=0)
    assert {(r["id"], r["name"]) for r in joined.collect()} == {(i, "abc"[i % 3]) for i in range(90)}


def test_latest_versions_of_narrow_and_of_whole_rows(spark):
    rows = spark.createDataFrame(
        [(1, 1, 1.0, "old"), (1, 2, None, "new"), (1, 2, None, "new"), (2, 5, 3.0, None)], "k long, at long, x double, note string"
    )
    whole = latest_versions(rows, "k", "at", count_versions="n")
    narrow = latest_versions(rows.drop("note"), "k", "at")
    assert {tuple(r) for r in whole.collect()} == {(1, 2, None, "new", 2), (2, 5, 3.0, None, 1)}
    assert {tuple(r) for r in narrow.collect()} == {(1, 2, None), (2, 5, 3.0)}
    assert "SortAggregate" not in narrow._jdf.queryExecution().executedPlan().toString()
