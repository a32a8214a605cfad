"""Streaming jobs over job configs and step runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.text import normal_form
from sparkfit.plans.steps import config_verdicts, step_plan
from sparkfit.session import new_run_dir
from sparkfit.sources.parts import PartedTable
from sparkfit.sources.tables import read_table
from sparkfit.streaming.sources import landed_files, run_until_caught_up

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("step", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_ts", T.TimestampType()),
        T.StructField("ended_ts", T.TimestampType()),
        T.StructField("attempts", T.LongType()),
    ]
)


def plan_config_stream(configs: DataFrame, step_registry: DataFrame, root: str) -> None:
    """Validate and plan each newly submitted config; resubmissions of a seen config are dropped.

    ``dropDuplicates`` remembers every config id across batches and restarts.
    Each micro-batch writes its plan rows to ``<root>/plans/batch=<id>`` and its
    rejected configs, with the reason, to ``<root>/quarantine/batch=<id>``;
    a replayed batch overwrites its own folders, so it is written once.
    """
    fresh = configs.dropDuplicates(["config_id"])

    fresh_configs = PartedTable(configs.sparkSession, root + "/configs", configs.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = fresh_configs.write(batch, batch_id)
        verdicts = config_verdicts(batch, step_registry)
        verdicts.where(~F.col("valid")).select("config_id", "reason", "n_steps").write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id}"
        )
        step_plan(batch, step_registry).write.mode("overwrite").parquet(f"{root}/plans/batch={batch_id}")

    run_until_caught_up(fresh.writeStream.foreachBatch(handle), root + "/checkpoint")


def stream_configured_steps(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Step plans of streamed configs; returns the plan table once caught up."""
    root = root or new_run_dir(spark, "stream-configs")
    configs = landed_files(spark, tables_dir, "job_configs", max_files_per_trigger=max_files_per_trigger)
    plan_config_stream(configs, read_table(spark, tables_dir, "step_registry"), root)
    return spark.read.parquet(root + "/plans").drop("batch")


def step_status_stream(runs: DataFrame, root: str) -> DataFrame:
    """Per config and normalised step, its latest run and its number of runs, kept under ``<root>/status``.

    A streaming aggregation holds, per ``(config_id, step)``, the latest run
    (greatest ``started_ts``, then ``run_id``) and the set of its run ids. Each
    micro-batch writes the steps it updated; the newest row of a step counts.
    """
    table = PartedTable(runs.sparkSession, root + "/status", STATUS_SCHEMA)
    latest = F.max_by(
        F.struct("run_id", "attempt", "status", "started_ts", "ended_ts"), F.struct("started_ts", "run_id")
    )
    status = (
        runs.withColumn("step", normal_form(F.col("step_name")))
        .groupBy("config_id", "step")
        .agg(latest.alias("_last"), F.size(F.collect_set("run_id")).cast("long").alias("attempts"))
        .select("config_id", "step", "_last.*", "attempts")
    )
    run_until_caught_up(status.writeStream.outputMode("update").foreachBatch(table.write), root + "/checkpoint")
    return table.newest("config_id", "step")


def stream_step_status(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current status of every step of every config as runs stream in; returns the table once caught up."""
    root = root or new_run_dir(spark, "stream-status")
    runs = landed_files(spark, tables_dir, "step_runs", max_files_per_trigger=max_files_per_trigger)
    return step_status_stream(runs, root)
