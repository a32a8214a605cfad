"""Declared schemas of the workload's tables.

Tables are always read with these schemas, never with an inferred one, so a
file written with a drifted schema fails loudly instead of silently changing a
column's type. Times are UTC instants (``TIMESTAMP``); ``events.ts`` is a
local timestamp without zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

ROAD_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("patch_id", T.LongType()),
        T.StructField("drive_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("capture_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("quality", T.FloatType()),
        T.StructField("meta", T.StringType()),
    ]
)

PATCHES = T.StructType(
    [
        T.StructField("patch_id", T.LongType()),
        T.StructField("tile", T.StringType()),
        T.StructField("center_lat", T.DoubleType()),
        T.StructField("center_lon", T.DoubleType()),
        T.StructField("radius_m", T.DoubleType()),
        T.StructField("link_key", T.ArrayType(T.LongType())),
        T.StructField("created_ts", T.TimestampType()),
    ]
)

RANDOM_KEYS = T.StructType([T.StructField("v", T.IntegerType())])

PEOPLE = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.LongType())])

STEP_REGISTRY = T.StructType(
    [
        T.StructField("step_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("writes_output", T.BooleanType()),
    ]
)

JOB_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("submitted_ts", T.TimestampType()),
        T.StructField("config_json", T.StringType()),
    ]
)

STEP_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("config_id", T.LongType()),
        T.StructField("step_name", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_ts", T.TimestampType()),
        T.StructField("ended_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

#: The JSON document of a job config.
JOB_CONFIG_DOCUMENT = T.StructType(
    [
        T.StructField("default_input_dir", T.StringType()),
        T.StructField("default_output_dir", T.StringType()),
        T.StructField("step_output_dir", T.MapType(T.StringType(), T.StringType())),
        T.StructField("steps_to_run", T.ArrayType(T.StringType())),
    ]
)

TABLES = {
    "road_samples": ROAD_SAMPLES,
    "patches": PATCHES,
    "random_keys": RANDOM_KEYS,
    "people": PEOPLE,
    "step_registry": STEP_REGISTRY,
    "job_configs": JOB_CONFIGS,
    "step_runs": STEP_RUNS,
    "events": EVENTS,
}
