"""Row operators, aggregates and configured step runs on small tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfit.operators.rows import GroupFailure, double_rows, grouped_map, preview, replicate_with_tag
from sparkfit.plans.keys import expand_keys
from sparkfit.plans.people import people_age_cast_check_of, people_double_by_age_of
from sparkfit.operators.aggregates import count_rows, hit_ratio, set_union_agg
from sparkfit.plans.steps import config_verdicts, run_plan, step_plan
from sparkfit.sources.tables import table_from_rows


def test_positional_schema_from_tuples(spark):
    df = table_from_rows(spark, [("Ana", 25), ("Bo", 22)])
    assert df.dtypes == [("_1", "string"), ("_2", "bigint")]


def test_doubling_keeps_every_group_and_null_keys(spark):
    people = spark.createDataFrame(
        [("Ana", 25), ("Ana", 25), ("Bo", None), (" Cy ", 3_000_000_000), ("Di", -1)], "name string, age long"
    )
    doubled = people_double_by_age_of(people, partitions=3)
    assert doubled.dtypes == [("name", "string"), ("age", "int")]
    assert sorted(doubled.collect(), key=str) == sorted(
        [("Ana", 25)] * 4 + [("Bo", None)] * 2 + [("Di", -1)] * 2, key=str
    )
    assert [tuple(r) for r in people_age_cast_check_of(people).collect()] == [(" Cy ", 3_000_000_000, 1)]


def test_double_rows_is_union_all_with_itself(spark):
    df = spark.range(5)
    assert sorted(r["id"] for r in double_rows(df).collect()) == sorted(list(range(5)) * 2)


def test_preview_keeps_long_cells_whole(spark):
    long_text = "x" * 50
    head = preview(spark.createDataFrame([(long_text,)] * 30, "s string"), 20, show=False).collect()
    assert len(head) == 20 and all(r["s"] == long_text for r in head)


def test_replication_makes_exact_copies_with_tags_in_range(spark):
    keys = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    rows = replicate_with_tag(keys, ["v"], copies=50, tag_high=10, seed=3)
    assert rows.count() == 150
    assert rows.where((F.col("v1") < 0) | (F.col("v1") >= 10)).count() == 0
    sliced = replicate_with_tag(keys, ["v"], copies=50, tag_high=10, seed=3, slices=7)
    assert sorted(rows.collect(), key=str) == sorted(sliced.collect(), key=str)
    assert replicate_with_tag(keys, ["v"], copies=0).count() == 0


def test_key_expansion_counts_null_as_a_key(spark):
    keys = spark.createDataFrame([(1,), (1,), (None,), (None,), (7,)], "v int")
    out = expand_keys(keys, copies=20, files=4)
    per_key = {r["v"]: r["n"] for r in out.groupBy("v").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_key == {1: 20, None: 20, 7: 20}
    assert out.rdd.getNumPartitions() == 4


def test_set_union_of_nothing_is_empty(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5), (2, 3), (2, 5)], "g int, v long")
    sets = {r["g"]: r["s"] for r in df.groupBy("g").agg(set_union_agg(F.col("v")).alias("s")).collect()}
    assert sets == {1: [], 2: [3, 5]}


def test_counts_and_ratios_of_empty_input(spark):
    empty = spark.createDataFrame([], "g int, x double")
    assert count_rows(empty).collect()[0]["n"] == 0
    assert hit_ratio(empty, F.col("x") < 1, ["g"]).count() == 0
    df = spark.createDataFrame([(1, 0.5), (1, 2.0), (1, 1.0)], "g int, x double")
    (row,) = hit_ratio(df, F.col("x") < 1, ["g"], scale=4.0).collect()
    assert (row["hits"], row["total"]) == (1, 3) and row["ratio"] == pytest.approx(4.0 / 3.0)


def test_grouped_map_names_the_failing_group(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 3.0)], "k int, v double")

    def fail_on_two(pdf):
        if len(pdf) == 2:
            raise ValueError("bad group")
        return pdf

    with pytest.raises(Exception, match=r"group \{'k': 1\} with 2 rows failed"):
        grouped_map(df, ["k"], fail_on_two, "k int, v double").collect()
    assert issubclass(GroupFailure, ValueError)


def registry(spark):
    return spark.createDataFrame([("fit", 1, True), ("align", 2, False), ("export", 3, True)],
                                 "step_name string, position int, writes_output boolean")


def configs(spark):
    # Made-up configs: valid, unknown step, misspelt step, truncated text, no steps, missing text.
    docs = [
        (1, '{"default_input_dir": "in1", "step_output_dir": {"export": "out1"}, "steps_to_run": ["export", "fit", "fit"]}'),
        (2, '{"default_input_dir": "in2", "steps_to_run": ["fit", "warp"]}'),
        (3, '{"default_input_dir": "in3", "steps_to_run": [" Fit"]}'),
        (4, '{"default_input_dir": "in4", "steps_to_run": ["fi'),
        (5, '{"default_input_dir": "in5"}'),
        (6, None),
        (7, '{"steps_to_run": [1, "fit"]}'),
    ]
    return spark.createDataFrame([(c, None, d) for c, d in docs], "config_id long, submitted_ts timestamp, config_json string")


def test_config_verdicts(spark):
    verdicts = {r["config_id"]: (r["valid"], r["reason"], r["n_steps"])
                for r in config_verdicts(configs(spark), registry(spark)).collect()}
    assert verdicts == {
        1: (True, None, 2), 2: (False, "unknown_step", 2), 3: (False, "unknown_step", 1),
        4: (False, "bad_json", None), 5: (False, "no_steps", None), 6: (False, "missing", None),
        7: (False, "no_steps", 2),
    }


def test_steps_run_once_in_registry_order(spark, tmp_path):
    plan = step_plan(configs(spark), registry(spark))
    rows = [(r["step_name"], r["run_order"], r["output_dir"]) for r in plan.orderBy("run_order").collect()]
    assert rows == [("fit", 1, None), ("export", 2, "out1")]
    source = spark.range(3)
    written = {}

    def write(df, folder):
        path = str(tmp_path / folder)
        df.write.mode("overwrite").parquet(path)
        written[folder] = spark.read.parquet(path).count()

    steps = {"fit": lambda df: df.withColumn("fitted", F.lit(1)), "export": lambda df: df.where(F.col("id") > 0)}
    done = run_plan(plan, steps, lambda _folder: source, write)
    assert done == [(1, "fit"), (1, "export")]
    assert written == {"out1": 2}


def test_generators_are_repeatable_and_in_range(spark):
    from sparkfit.operators.generate import random_int_table, uniform_points
    from sparkfit.sources.tables import range_table

    keys = random_int_table(spark, 5000, 10_000_000, seed=4)
    assert keys.where((F.col("v") < 0) | (F.col("v") >= 10_000_000)).count() == 0
    assert sorted(keys.collect()) == sorted(random_int_table(spark, 5000, 10_000_000, seed=4).collect())
    points = uniform_points(range_table(spark, 20_000, 3))
    inside = points.where(F.col("x") * F.col("x") + F.col("y") * F.col("y") < 1).count()
    assert abs(4.0 * inside / 20_000 - 3.14159) < 0.05
    assert points.where((F.col("x") <= 0) | (F.col("x") >= 1)).count() == 0


def test_a_step_without_implementation_is_an_error(spark):
    plan = step_plan(configs(spark), registry(spark))
    with pytest.raises(KeyError, match="export"):
        run_plan(plan, {"fit": lambda df: df}, lambda _folder: spark.range(1), lambda df, folder: None)


def test_expansion_written_twice_leaves_one_copy(spark, data_root, tmp_path):
    from sparkfit.plans.keys import expand_keys_job

    out = str(tmp_path / "expanded")
    first = expand_keys_job(spark, f"{data_root}/sf0.001", out, copies=10, files=4).count()
    second = expand_keys_job(spark, f"{data_root}/sf0.001", out, copies=10, files=4).count()
    assert first == second == 10 * spark.read.parquet(f"{data_root}/sf0.001/random_keys.parquet").distinct().count()


def test_expansion_is_written_as_one_hundred_files(spark, data_root, tmp_path):
    import glob

    from sparkfit.plans.keys import expand_keys_job

    out = str(tmp_path / "expanded")
    rows = expand_keys_job(spark, f"{data_root}/sf0.001", out).count()
    files = glob.glob(f"{out}/part-*.parquet")
    assert len(files) == 100
    assert rows == 1000 * spark.read.parquet(f"{data_root}/sf0.001/random_keys.parquet").distinct().count()
