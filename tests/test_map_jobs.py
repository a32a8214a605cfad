"""Map jobs go on where they stopped; functions get whole run logs. All configs and runs are made up."""

from __future__ import annotations

import json
from datetime import datetime
from functools import reduce

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.plans.map_jobs import finish_jobs, run_log_per_config_of
from sparkfit.sources.parts import few_listing_tasks, read_if_there
from sparkfit.sources.tables import write_parquet

STEPS = ["load", "fit", "join", "export"]
RUNS = (
    "run_id long, config_id long, step_name string, attempt int, started_ts timestamp, ended_ts timestamp, "
    "status string, rows_out long, message string"
)


def test_a_stopped_job_goes_on_after_its_last_finished_step(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.createDataFrame([("given",)], "path string").write.parquet(given)
    config = {
        "default_input_dir": given,
        "default_output_dir": None,
        "step_output_dir": {"load": str(tmp_path / "loaded"), "join": str(tmp_path / "joined")},
        "steps_to_run": ["export", "join", "fit", "load", "fit"],
    }
    configs = spark.createDataFrame(
        [(1, datetime(2026, 3, 2), json.dumps(config))], "config_id long, submitted_ts timestamp, config_json string"
    )
    registry = spark.createDataFrame([(s, i, True) for i, s in enumerate(STEPS)], "step_name string, position int, writes_output boolean")
    runs = spark.createDataFrame([], RUNS)
    started, broken = [], ["join"]

    def step(name):
        def run(df):
            started.append(name)
            if name in broken:
                raise OSError("disk lost")
            return df.select(F.concat_ws(">", "path", F.lit(name)).alias("path"))

        return run

    def finish():
        functions = {name: step(name) for name in STEPS}
        return finish_jobs(configs, registry, runs, functions, spark.read.parquet, write_parquet, str(tmp_path / "work"))

    with pytest.raises(RuntimeError, match="config 1, step 'join': disk lost"):
        finish()
    assert started == ["load", "fit", "join"]
    broken.clear()
    done = finish().orderBy("input_step").collect()
    assert started == ["load", "fit", "join", "join", "export"]
    assert {(r.step_name, r.attempt, r.input_step) for r in done} == {("join", 1, "fit"), ("export", 1, "join")}
    assert spark.read.parquet(str(tmp_path / "joined")).first().path == "given>load>fit>join"
    assert spark.read.parquet(str(tmp_path / "work" / "1" / "export")).first().path == "given>load>fit>join>export"
    assert finish().count() == 0 and len(started) == 5


def test_many_configs_run_each_step_together_and_go_on_after_a_stop(spark, tmp_path):
    def config(i, steps):
        given = str(tmp_path / f"given-{i}")
        spark.createDataFrame([(f"given {i}",)], "path string").write.parquet(given)
        text = json.dumps({"default_input_dir": given, "step_output_dir": {"fit": str(tmp_path / f"fit-{i}")}, "steps_to_run": steps})
        return i, datetime(2026, 3, 2), text

    configs = spark.createDataFrame(
        [config(1, ["load", "fit", "export"]), config(2, ["fit", "join"]), config(3, ["load", "export"])],
        "config_id long, submitted_ts timestamp, config_json string",
    )
    registry = spark.createDataFrame([(s, i, True) for i, s in enumerate(STEPS)], "step_name string, position int, writes_output boolean")
    started, broken = [], ["fit"]

    def step(name):
        def run(df):
            started.append(name)
            if name in broken:
                raise OSError("disk lost")
            return df.withColumn("path", F.concat_ws(">", "path", F.lit(name)))

        return run

    def read(folders):
        tables = [spark.read.parquet(f.folder).withColumn("config_id", F.lit(f.config_id)) for f in folders.collect()]
        return reduce(DataFrame.unionByName, tables)

    def write(df, folders):
        for f in folders.collect():
            write_parquet(df.where(F.col("config_id") == f.config_id).select("path"), f.folder)

    def finish():
        functions = {name: step(name) for name in STEPS}
        work_dir = str(tmp_path / "work")
        return finish_jobs(configs, registry, spark.createDataFrame([], RUNS), functions, read, write, work_dir, together=True)

    with pytest.raises(RuntimeError, match="step 'fit': disk lost"):
        finish()
    # Config 3 runs to its end; the others wait at the broken step.
    assert started == ["load", "fit", "export"]
    broken.clear()
    done = {(r.config_id, r.step_name): (r.input_step, spark.read.parquet(r.output_dir).first().path) for r in finish().collect()}
    assert started[3:] == ["fit", "join", "export"]
    assert done == {
        (1, "fit"): ("load", "given 1>load>fit"),
        (1, "export"): ("fit", "given 1>load>fit>export"),
        (2, "fit"): (None, "given 2>fit"),
        (2, "join"): ("fit", "given 2>fit>join"),
    }
    assert spark.read.parquet(str(tmp_path / "fit-2")).first().path == "given 2>fit"
    assert finish().count() == 0 and len(started) == 6


def test_very_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    for part in range(200):
        (tmp_path / f"part={part}").mkdir()
    spark.sparkContext.setJobGroup("listing", "listing")
    with few_listing_tasks(spark):
        read_if_there(spark, str(tmp_path), "rows long, part int")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and all(tracker.getStageInfo(s).numTasks <= 4 * spark.sparkContext.defaultParallelism for s in stages)


def run_rows(*rows):
    return [(i, c, s, a, datetime(2026, 3, 2, i), None, status, None, None) for i, c, s, a, status in rows]


def test_attempts_say_where_they_began_and_ended(spark):
    rows = run_rows(
        (1, 7, "Load ", 1, "succeeded"), (2, 7, "fit", 1, "failed"), (3, 7, " FIT", 3, "succeeded"), (4, 7, "join", 3, "stopped"),
        (5, 7, "load", 4, "succeeded"), (6, 8, "fit", 2, "succeeded"),
    )
    got = run_log_per_config_of(spark.createDataFrame([*rows, rows[0]], RUNS)).collect()
    assert sorted((r.config_id, r.attempt, r.runs, r.first_step, r.last_step, r.outcome, r.resumed) for r in got) == [
        (7, 1, 2, "load", "fit", "failed", None),
        (7, 3, 2, "fit", "join", "stopped", True),
        (7, 4, 1, "load", "load", "succeeded", False),
        (8, 2, 1, "fit", "fit", "succeeded", None),
    ]


def test_a_callers_function_has_its_own_columns_and_errors_name_the_config(spark):
    runs = spark.createDataFrame(run_rows((1, 7, "a", 1, "failed"), (2, 7, "b", 2, "failed"), (3, 8, "c", 1, "failed")), RUNS)
    lengths = run_log_per_config_of(runs, lambda log: pd.DataFrame({"rows": [len(log)] * len(log)}), "rows long")
    assert sorted(r["rows"] for r in lengths.collect()) == [1, 2, 2]
    with pytest.raises(Exception, match=r"group \{'config_id': 7\} with 2 rows failed: too many"):
        run_log_per_config_of(runs, fail_on_two, "rows long").collect()


def fail_on_two(log):
    if len(log) == 2:
        raise ValueError("too many")
    return pd.DataFrame({"rows": [1]})
