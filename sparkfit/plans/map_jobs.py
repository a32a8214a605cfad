"""Finish map jobs that stopped midway: run what each config still lacks, on what it already has.

A config's planned steps form a chain: the first reads the config's input, every
other the output of the step before it. ``unfinished_steps`` tells for each step
that has not succeeded where its input lies, and ``finish_jobs`` runs those
steps. A finished step is entered in a log beside the outputs, so a run that was
stopped goes on after the last finished step when it is started again.
For very many configs it can run each step for all of them at once, so that the
number of Spark jobs grows with the registry only.

``run_log_per_config`` hands each config's whole run log to a function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.operators.rows import grouped_map
from sparkfit.plans.steps import distinct_runs, resume_steps_of, step_plan
from sparkfit.session import checkpointed
from sparkfit.sources.parts import read_if_there
from sparkfit.sources.tables import read_table

Step = Callable[[DataFrame], DataFrame]
LOG = "attempt int, config_id long, step_name string"
STEPS_RUN = "config_id long, step_name string, attempt int, input_step string, output_dir string"


def unfinished_steps(
    job_configs: DataFrame, step_registry: DataFrame, step_runs: DataFrame, finished: DataFrame, work_dir: str
) -> DataFrame:
    """The steps still to run, each with its ``attempt``, ``input_step`` (NULL for the config's own input), and the
    folders it reads (``input_dir``) and writes (``output_dir``).

    ``finished`` names steps done since ``step_runs`` was recorded. A step without a folder in its config keeps its
    output in ``work_dir``.
    """
    own_folder = F.concat_ws("/", F.lit(work_dir), "config_id", "step_name")
    earlier = Window.partitionBy("config_id").orderBy("run_order")
    chain = (
        step_plan(job_configs, step_registry)
        .withColumn("output_dir", F.coalesce("output_dir", own_folder))
        .withColumns({"input_step": F.lag("step_name").over(earlier), "_before": F.lag("output_dir").over(earlier)})
        .withColumn("input_dir", F.coalesce("_before", "input_dir"))
    )
    remaining = resume_steps_of(job_configs, step_registry, step_runs)
    return (
        chain.join(remaining.select("config_id", "step_name", F.col("next_attempt").alias("attempt")), ["config_id", "step_name"])
        .join(finished, ["config_id", "step_name"], "left_anti")
        .select("config_id", "step_name", "run_order", "attempt", "input_step", "input_dir", "output_dir")
    )


def finish_jobs(
    job_configs: DataFrame,
    step_registry: DataFrame,
    step_runs: DataFrame,
    steps: dict[str, Step],
    read: Callable[[str], DataFrame] | Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, str], None] | Callable[[DataFrame, DataFrame], None],
    work_dir: str,
    jobs_at_once: int = 8,
    together: bool = False,
) -> DataFrame:
    """Run every config's unfinished steps in order, several configs at a time; returns the steps run now.

    ``steps`` has a function from table to table for each step. ``read`` and
    ``write`` get the folders named in the configs; ``write`` must replace what a
    stopped attempt left there. The plan is control data, a few rows per config,
    and is walked on the driver; every step itself is a Spark job. If a step
    fails, the other configs still run to their end, then the error names the
    config and step. ``work_dir`` must be the same folder at a restart.

    With ``together``, each step runs once for all configs that lack it, so very
    many configs take few Spark jobs. The functions then work on tables that hold
    the rows of many configs, told apart by ``config_id``: see ``finish_together``.
    """
    spark = job_configs.sparkSession
    log_dir, shared_log = f"{work_dir}/finished", f"{work_dir}/finished-together"
    finished = read_if_there(spark, log_dir, LOG).unionByName(read_if_there(spark, shared_log, LOG))
    todo = unfinished_steps(job_configs, step_registry, step_runs, finished, work_dir)
    if together:
        return finish_together(checkpointed(todo), step_registry, steps, read, write, shared_log)
    rows = todo.orderBy("config_id", "run_order").collect()
    if unknown := {row.step_name for row in rows} - steps.keys():
        raise KeyError(f"no function for the steps {sorted(unknown)}")

    def run_config(chain: Iterable[Row]) -> list[tuple]:
        done = []
        for row in chain:
            try:
                write(steps[row.step_name](read(row.input_dir)), row.output_dir)
            except Exception as err:
                raise RuntimeError(f"config {row.config_id}, step {row.step_name!r}: {err}") from err
            # A folder per entry: configs write to the log at the same time.
            entry = f"{log_dir}/config_id={row.config_id}/step_name={row.step_name}"
            spark.range(1).select(F.lit(row.attempt).alias("attempt")).write.mode("overwrite").parquet(entry)
            done.append((row.config_id, row.step_name, row.attempt, row.input_step, row.output_dir))
        return done

    with ThreadPoolExecutor(jobs_at_once) as pool:
        running = [pool.submit(run_config, list(chain)) for _, chain in groupby(rows, lambda row: row.config_id)]
    return spark.createDataFrame([step for config in running for step in config.result()], STEPS_RUN)


def finish_together(
    todo: DataFrame,
    step_registry: DataFrame,
    steps: dict[str, Step],
    read: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, DataFrame], None],
    log_dir: str,
) -> DataFrame:
    """Run the steps in ``todo`` (``unfinished_steps``, saved) in registry order, each for all its configs at once.

    ``read`` gets a table of ``config_id, folder`` and returns the rows of these
    folders with their ``config_id``. A step's function gets those rows and must
    keep ``config_id`` and treat each config's rows apart. ``write`` gets the
    result and the ``config_id, folder`` to write to; it must replace what a
    stopped attempt left there, also for a config without rows. If a step fails,
    its configs stop there and the others run to their end, then the error names
    the step.
    """
    waiting = todo.select("step_name").distinct().join(step_registry, "step_name").orderBy("position")
    names = [row.step_name for row in waiting.collect()]
    if unknown := set(names) - steps.keys():
        raise KeyError(f"no function for the steps {sorted(unknown)}")
    failed: dict[str, Exception] = {}
    for name in names:
        turn = todo.where(F.col("step_name") == name)
        if failed:
            turn = turn.join(todo.where(F.col("step_name").isin(*failed)), "config_id", "left_anti")
        try:
            result = steps[name](read(turn.select("config_id", F.col("input_dir").alias("folder"))))
            write(result, turn.select("config_id", F.col("output_dir").alias("folder")))
        except Exception as err:
            failed[name] = err
            continue
        turn.select("attempt", "config_id", "step_name").write.mode("append").parquet(log_dir)
    if failed:
        name, err = next(iter(failed.items()))
        raise RuntimeError(f"step {name!r}: {err}") from err
    return todo.select("config_id", "step_name", "attempt", "input_step", "output_dir")


# ---------------------------------------------------------------- run logs

ATTEMPTS = (
    "config_id long, attempt int, runs long, first_step string, last_step string, started_ts timestamp, "
    "outcome string, resumed boolean"
)


def condense_runs(log: pd.DataFrame) -> pd.DataFrame:
    """One config's runs as one row per attempt: where it began and ended, and whether it took up the step at which
    the attempt before it ended."""
    ordered = log.sort_values(["attempt", "started_ts", "run_id"])
    by_attempt = ordered.groupby("attempt", as_index=False)
    attempts = by_attempt.agg(
        config_id=("config_id", "first"),
        runs=("run_id", "size"),
        first_step=("step", lambda steps: steps.iloc[0]),
        last_step=("step", lambda steps: steps.iloc[-1]),
        started_ts=("started_ts", "first"),
        outcome=("status", lambda statuses: statuses.iloc[-1]),
    )
    resumed = (attempts["first_step"] == attempts["last_step"].shift()).astype(object)
    resumed.iloc[0] = None
    return attempts.assign(resumed=resumed)


def run_log_per_config_of(
    step_runs: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame] = condense_runs, schema: str = ATTEMPTS
) -> DataFrame:
    """``fn`` applied to each config's whole run log; it may return any rows of the columns in ``schema``.

    The log has the columns of ``step_runs``, each run once, and ``step``, the
    step's name in normal form. A config is run a few dozen times at most, so its
    log fits in a task. An error names the config and how many rows it has.
    """
    return grouped_map(distinct_runs(step_runs), ["config_id"], fn, schema)


def run_log_per_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_log_per_config_of(read_table(spark, tables_dir, "step_runs"))


RUN_LOG_PER_CONFIG_SQL = """
WITH runs AS (
  SELECT DISTINCT ON (run_id) *, lower(regexp_replace(step_name, '^\\s+|\\s+$', '', 'g')) AS step
  FROM step_runs ORDER BY run_id
),
attempts AS (
  SELECT config_id, attempt, count(*) AS runs, arg_min(step, (started_ts, run_id)) AS first_step,
    arg_max(step, (started_ts, run_id)) AS last_step, min(started_ts) AS started_ts,
    arg_max(status, (started_ts, run_id)) AS outcome
  FROM runs GROUP BY config_id, attempt
)
SELECT *, first_step = lag(last_step) OVER (PARTITION BY config_id ORDER BY attempt) AS resumed FROM attempts
"""
