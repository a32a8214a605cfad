"""Configured processing steps: config validation, step plans, resumption and run reports.

A job config is a JSON document naming the steps to run
(``steps_to_run``), an input folder, an output folder and a folder per step.
Steps always run once each, in the order of the step registry, whatever order
or repeats the config lists. A config is valid only when it parses as a JSON
object, ``steps_to_run`` is an array of strings, and every listed name is
exactly a registry step name (case and spaces matter).

Step runs are recorded in ``step_runs``; their step names are compared after
trimming and lower-casing. Runs are distinct by ``run_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.functions.text import first_line, normal_form, seconds_between
from sparkfit.session import checkpointed, new_run_dir
from sparkfit.sources.schemas import JOB_CONFIG_DOCUMENT
from sparkfit.sources.tables import read_table

#: ``schema_of_variant`` of an array whose elements are all strings (or which is empty).
STRING_ARRAY_TYPES = ("ARRAY<STRING>", "ARRAY<VOID>")


def _steps_type(config_json: Column) -> Column:
    whole = F.expr("schema_of_variant(variant_get(try_parse_json(config_json), '$.steps_to_run'))")
    alone = F.expr("schema_of_variant(try_parse_json(get_json_object(config_json, '$.steps_to_run')))")
    return F.coalesce(whole, alone)


def _values(config_json: Column) -> Column:
    """The JSON values in a text, by strict rules: read as an array, text after a value or single quotes fail."""
    return F.from_json(F.concat(F.lit("["), config_json, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})


def parse_configs(job_configs: DataFrame) -> DataFrame:
    """One row per config: the parsed document and its schema checks.

    Columns: ``config_id, doc`` (parsed by the declared document schema),
    ``is_object``, ``steps_ok`` (``steps_to_run`` is an array of strings),
    ``steps`` (distinct listed names when ``steps_to_run`` is an array).
    """
    configs = job_configs.dropDuplicates(["config_id"])
    text = F.col("config_json")
    doc = F.from_json(text, JOB_CONFIG_DOCUMENT)
    steps_type = _steps_type(text)
    return configs.select(
        "config_id",
        text.isNull().alias("is_missing"),
        (
            F.expr("json_object_keys(config_json)").isNotNull() & F.coalesce(F.size(_values(text)) == 1, F.lit(False))
        ).alias("is_object"),
        doc.alias("doc"),
        (steps_type.isin(*STRING_ARRAY_TYPES) & ~F.coalesce(F.exists(doc["steps_to_run"], F.isnull), F.lit(False))).alias("steps_ok"),
        F.when(steps_type.startswith("ARRAY"), F.array_distinct(doc["steps_to_run"])).alias("steps"),
    )


def config_verdicts(job_configs: DataFrame, step_registry: DataFrame) -> DataFrame:
    """Per config: ``reason`` (the first failed check, NULL when valid), ``valid``, ``n_steps`` and the document."""
    parsed = parse_configs(job_configs)
    listed = parsed.select("config_id", F.explode("steps").alias("step_name"))
    names = step_registry.select("step_name", F.lit(True).alias("_known"))
    unknown = (
        listed.join(F.broadcast(names), "step_name", "left")
        .groupBy("config_id")
        .agg(F.count_if(F.col("_known").isNull()).alias("_unknown"))
    )
    reason = (
        F.when(F.col("is_missing"), F.lit("missing"))
        .when(~F.col("is_object"), F.lit("bad_json"))
        .when(~F.coalesce(F.col("steps_ok"), F.lit(False)), F.lit("no_steps"))
        .when(F.coalesce(F.col("_unknown"), F.lit(0)) > 0, F.lit("unknown_step"))
    )
    return parsed.join(unknown, "config_id", "left").select(
        "config_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(F.col("steps").isNotNull(), F.size("steps")).cast("int").alias("n_steps"),
        "doc",
        "steps",
    )


def config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per distinct config, with the reason a rejected config failed."""
    verdicts = config_verdicts(read_table(spark, tables_dir, "job_configs"), read_table(spark, tables_dir, "step_registry"))
    return verdicts.select("config_id", "valid", "reason", "n_steps")


def step_plan(job_configs: DataFrame, step_registry: DataFrame) -> DataFrame:
    """One row per valid config and distinct listed step, ordered by registry position."""
    verdicts = config_verdicts(job_configs, step_registry).where(F.col("valid"))
    registry = step_registry.select("step_name", "position")
    planned = verdicts.select("config_id", "doc", F.explode("steps").alias("step_name")).join(
        F.broadcast(registry), "step_name"
    )
    order = Window.partitionBy("config_id").orderBy("position")
    return planned.select(
        "config_id",
        "step_name",
        "position",
        F.row_number().over(order).cast("int").alias("run_order"),
        F.col("doc.default_input_dir").alias("input_dir"),
        F.col("doc.step_output_dir")[F.col("step_name")].alias("output_dir"),
    )


def configured_steps_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """The step plan of every valid config: which steps run, in which order, reading and writing where.

    Rejected configs are written with their reason to ``<out_dir>/quarantine``
    (a new folder under the shared folder when not given). With ``run``, the
    plan is handed to it first: ``run_plan`` with the caller's steps bound, as
    in ``partial(run_plan, steps=..., read_input=..., write_output=...)``.
    """
    job_configs = read_table(spark, tables_dir, "job_configs")
    step_registry = read_table(spark, tables_dir, "step_registry")
    out_dir = out_dir or new_run_dir(spark, "configured-steps")
    verdicts = config_verdicts(job_configs, step_registry)
    verdicts.where(~F.col("valid")).select("config_id", "reason", "n_steps").write.mode("overwrite").parquet(
        out_dir + "/quarantine"
    )
    plan = step_plan(job_configs, step_registry)
    if run:
        run(plan)
    return plan


def run_plan(
    plan: DataFrame,
    steps: dict[str, Callable[[DataFrame], DataFrame]],
    read_input: Callable[[str], DataFrame],
    write_output: Callable[[DataFrame, str], None],
) -> list[tuple[int, str]]:
    """Run planned steps: each config's steps once, in ``run_order``, each on the previous one's result.

    ``steps`` maps a step name to a table transform. The config's input folder
    is read with ``read_input``; a step with an output folder has its result
    written there with ``write_output`` and read back for the next step. A step
    without one is saved to the shared folder, so it runs now, and only once.
    The plan is control data (a few rows per config), so it is iterated on the
    driver; every step itself runs on Spark. Returns the ``(config_id,
    step_name)`` pairs run, in order.
    """
    done = []
    current_config, current = None, None
    for row in plan.orderBy("config_id", "run_order").toLocalIterator():
        if row["step_name"] not in steps:
            raise KeyError(f"no implementation for step {row['step_name']!r}")
        if row["config_id"] != current_config:
            current_config, current = row["config_id"], read_input(row["input_dir"])
        current = steps[row["step_name"]](current)
        if row["output_dir"] is not None:
            write_output(current, row["output_dir"])
            current = read_input(row["output_dir"])
        else:
            current = checkpointed(current)
        done.append((row["config_id"], row["step_name"]))
    return done


# ---------------------------------------------------------------- runs


def distinct_runs(step_runs: DataFrame) -> DataFrame:
    """Runs distinct by ``run_id``, with ``step`` the normalised step name."""
    return step_runs.dropDuplicates(["run_id"]).withColumn("step", normal_form(F.col("step_name")))


def succeeded_steps(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "succeeded").select("config_id", F.col("step").alias("step_name")).distinct()


def resume_steps_of(job_configs: DataFrame, step_registry: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Planned steps without a succeeded run, renumbered per config, with the next attempt number."""
    runs = distinct_runs(step_runs)
    plan = step_plan(job_configs, step_registry)
    remaining = plan.join(succeeded_steps(runs), ["config_id", "step_name"], "left_anti")
    attempts = runs.groupBy("config_id").agg(F.max("attempt").alias("_last"))
    order = Window.partitionBy("config_id").orderBy("position")
    return remaining.join(attempts, "config_id", "left").select(
        "config_id",
        "step_name",
        "position",
        F.row_number().over(order).cast("int").alias("run_order"),
        (F.coalesce(F.col("_last"), F.lit(0)) + F.lit(1)).cast("int").alias("next_attempt"),
    )


def resume_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_steps_of(*(read_table(spark, tables_dir, t) for t in ("job_configs", "step_registry", "step_runs")))


def config_completion_of(job_configs: DataFrame, step_registry: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Per config with runs: planned and succeeded steps, completeness, attempts and time span."""
    runs = distinct_runs(step_runs)
    plan = step_plan(job_configs, step_registry).select("config_id", "step_name")
    done = plan.join(succeeded_steps(runs), ["config_id", "step_name"], "left_semi")
    planned = plan.groupBy("config_id").agg(F.count(F.lit(1)).alias("planned"))
    finished = done.groupBy("config_id").agg(F.count(F.lit(1)).alias("done"))
    spans = runs.groupBy("config_id").agg(
        F.max("attempt").alias("attempts"),
        F.min("started_ts").alias("first_start"),
        F.max("ended_ts").alias("last_end"),
    )
    planned_n = F.coalesce(F.col("planned"), F.lit(0)).cast("int")
    done_n = F.coalesce(F.col("done"), F.lit(0)).cast("int")
    return (
        spans.join(planned, "config_id", "left")
        .join(finished, "config_id", "left")
        .select(
            "config_id",
            planned_n.alias("planned"),
            done_n.alias("done"),
            ((planned_n > 0) & (done_n == planned_n)).alias("complete"),
            F.col("attempts").cast("int").alias("attempts"),
            "first_start",
            "last_end",
        )
    )


def config_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config_completion_of(*(read_table(spark, tables_dir, t) for t in ("job_configs", "step_registry", "step_runs")))


def step_outcome_summary_of(step_runs: DataFrame, step_registry: DataFrame) -> DataFrame:
    """Per registry step: runs by outcome, configs touched and rows written by succeeded runs."""
    runs = distinct_runs(step_runs)
    status = F.col("status")
    counts = runs.groupBy(F.col("step").alias("step_name")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "succeeded").alias("succeeded"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "stopped").alias("stopped"),
        F.count_distinct("config_id").alias("configs"),
        F.sum(F.when(status == "succeeded", F.col("rows_out"))).alias("rows_out"),
    )
    zero = F.lit(0).cast("long")
    return step_registry.select("step_name", "position").join(counts, "step_name", "left").select(
        "step_name",
        "position",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("runs", "succeeded", "failed", "stopped", "configs", "rows_out")],
    )


def step_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return step_outcome_summary_of(read_table(spark, tables_dir, "step_runs"), read_table(spark, tables_dir, "step_registry"))


def failure_reasons_of(step_runs: DataFrame) -> DataFrame:
    """Failed and stopped runs grouped by the first line of their message."""
    runs = distinct_runs(step_runs).where(F.col("status").isin("failed", "stopped"))
    return runs.groupBy("status", first_line(F.col("message")).alias("reason")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("config_id").alias("configs"),
        F.max("started_ts").alias("last_seen"),
    )


def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_reasons_of(read_table(spark, tables_dir, "step_runs"))


def step_duration_quantiles_of(step_runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 run time of each step's succeeded runs."""
    runs = distinct_runs(step_runs).where((F.col("status") == "succeeded") & F.col("ended_ts").isNotNull())
    q = F.percentile_approx(seconds_between(F.col("ended_ts"), F.col("started_ts")), [0.5, 0.9, 0.99], accuracy)
    return runs.groupBy("step").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        "step", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def step_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return step_duration_quantiles_of(read_table(spark, tables_dir, "step_runs"))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of what the jobs above return, over the tables registered
# as views under their own names.

_VERDICTS = """
configs AS (SELECT DISTINCT ON (config_id) config_id, config_json FROM job_configs ORDER BY config_id),
checked AS (
  SELECT config_id, config_json,
    config_json IS NULL AS is_missing,
    coalesce(json_valid(config_json) AND try(json_type(config_json)) = 'OBJECT', false) AS is_object
  FROM configs
),
typed AS (
  SELECT *, CASE WHEN is_object THEN try(json_type(config_json, '$.steps_to_run')) END AS steps_type FROM checked
),
listed AS (
  SELECT config_id, is_missing, is_object, steps_type, config_json,
    CASE WHEN steps_type = 'ARRAY'
         THEN list_distinct(try(json_extract_string(config_json, '$.steps_to_run[*]'))) END AS steps,
    CASE WHEN steps_type = 'ARRAY'
         THEN coalesce(list_bool_and(list_transform(try(json_extract(config_json, '$.steps_to_run[*]')),
                                                    lambda e: json_type(e) = 'VARCHAR')), true) END AS all_strings
  FROM typed
),
verdicts AS (
  SELECT config_id, config_json, steps,
    CASE WHEN is_missing THEN 'missing'
         WHEN NOT is_object THEN 'bad_json'
         WHEN steps_type IS DISTINCT FROM 'ARRAY' OR NOT all_strings THEN 'no_steps'
         WHEN EXISTS (SELECT 1 FROM unnest(steps) AS s(name)
                      WHERE name NOT IN (SELECT step_name FROM step_registry)) THEN 'unknown_step'
    END AS reason
  FROM listed
),
plan AS (
  SELECT v.config_id, s.name AS step_name, r.position,
    CAST(row_number() OVER (PARTITION BY v.config_id ORDER BY r.position) AS INTEGER) AS run_order,
    try(json_extract_string(v.config_json, '$.default_input_dir')) AS input_dir,
    try(json_extract(v.config_json, '$.step_output_dir')) AS output_dirs
  FROM verdicts v, unnest(v.steps) AS s(name) JOIN step_registry r ON r.step_name = s.name
  WHERE v.reason IS NULL
)"""

_RUNS = """
runs AS (
  SELECT DISTINCT ON (run_id) *, lower(regexp_replace(step_name, '^\\s+|\\s+$', '', 'g')) AS step
  FROM step_runs ORDER BY run_id
),
succeeded AS (SELECT DISTINCT config_id, step AS step_name FROM runs WHERE status = 'succeeded')"""

CONFIG_VALIDATION_SQL = f"""
WITH {_VERDICTS}
SELECT config_id, reason IS NULL AS valid, reason, CAST(len(steps) AS INTEGER) AS n_steps FROM verdicts
"""

CONFIGURED_STEPS_SQL = f"""
WITH {_VERDICTS}
SELECT config_id, step_name, position, run_order, input_dir,
       json_extract_string(output_dirs, '$."' || step_name || '"') AS output_dir
FROM plan
"""

RESUME_STEPS_SQL = f"""
WITH {_VERDICTS}, {_RUNS},
remaining AS (SELECT p.* FROM plan p ANTI JOIN succeeded s USING (config_id, step_name)),
last_attempt AS (SELECT config_id, max(attempt) AS last FROM runs GROUP BY config_id)
SELECT r.config_id, r.step_name, r.position,
  CAST(row_number() OVER (PARTITION BY r.config_id ORDER BY r.position) AS INTEGER) AS run_order,
  CAST(coalesce(a.last, 0) + 1 AS INTEGER) AS next_attempt
FROM remaining r LEFT JOIN last_attempt a USING (config_id)
"""

CONFIG_COMPLETION_SQL = f"""
WITH {_VERDICTS}, {_RUNS},
planned AS (SELECT config_id, count(*) AS planned FROM plan GROUP BY config_id),
done AS (SELECT config_id, count(*) AS done FROM plan SEMI JOIN succeeded USING (config_id, step_name)
         GROUP BY config_id),
spans AS (SELECT config_id, max(attempt) AS attempts, min(started_ts) AS first_start, max(ended_ts) AS last_end
          FROM runs GROUP BY config_id)
SELECT s.config_id, CAST(coalesce(p.planned, 0) AS INTEGER) AS planned, CAST(coalesce(d.done, 0) AS INTEGER) AS done,
  coalesce(p.planned, 0) > 0 AND coalesce(d.done, 0) = coalesce(p.planned, 0) AS complete,
  CAST(s.attempts AS INTEGER) AS attempts, s.first_start, s.last_end
FROM spans s LEFT JOIN planned p USING (config_id) LEFT JOIN done d USING (config_id)
"""

STEP_OUTCOME_SUMMARY_SQL = f"""
WITH {_RUNS}
SELECT g.step_name, g.position, count(r.run_id) AS runs,
  count(*) FILTER (WHERE r.status = 'succeeded') AS succeeded,
  count(*) FILTER (WHERE r.status = 'failed') AS failed,
  count(*) FILTER (WHERE r.status = 'stopped') AS stopped,
  count(DISTINCT r.config_id) AS configs,
  CAST(coalesce(sum(r.rows_out) FILTER (WHERE r.status = 'succeeded'), 0) AS BIGINT) AS rows_out
FROM step_registry g LEFT JOIN runs r ON r.step = g.step_name
GROUP BY g.step_name, g.position
"""

FAILURE_REASONS_SQL = f"""
WITH {_RUNS}
SELECT status, regexp_replace(regexp_extract(message, '^([^\\r\\n]*)', 1), '^\\s+|\\s+$', '', 'g') AS reason,
  count(*) AS runs, count(DISTINCT config_id) AS configs, max(started_ts) AS last_seen
FROM runs WHERE status IN ('failed', 'stopped') GROUP BY ALL
"""

STEP_STATUS_SQL = """
WITH runs AS (
  SELECT DISTINCT ON (run_id) *, lower(regexp_replace(step_name, '^\\s+|\\s+$', '', 'g')) AS step
  FROM step_runs ORDER BY run_id
)
SELECT config_id, step, arg_max(run_id, (started_ts, run_id)) AS run_id,
  arg_max(attempt, (started_ts, run_id)) AS attempt, arg_max(status, (started_ts, run_id)) AS status,
  max(started_ts) AS started_ts, arg_max(ended_ts, (started_ts, run_id)) AS ended_ts, count(*) AS attempts
FROM runs GROUP BY config_id, step
"""
