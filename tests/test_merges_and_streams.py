"""Versioned tables, batch merges and streaming jobs: order, reruns, stops and restarts."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.plans import ingest, refits, samples, steps
from sparkfit.plans.fits import ransac_fit_per_patch_of
from sparkfit.sources.tables import read_table
from sparkfit.sources.versioned import VersionedTable
from sparkfit.streaming import keys as stream_keys
from sparkfit.streaming import samples as stream_samples
from sparkfit.streaming import steps as stream_steps
from tests.compare import assert_same_rows


def land(source_dir, landing, table, parts, which):
    """Write chosen slices of a table as separate files, as if they had arrived one by one."""
    data = pq.read_table(f"{source_dir}/{table}.parquet")
    size = -(-data.num_rows // parts)
    for i in which:
        (landing / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(data.slice(i * size, size), landing / f"{table}.parquet" / f"{i}.parquet")


def test_versioned_table_resumes_from_its_log(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None and table.batches() == set()
    table.commit(spark.range(3), "a", note="1")
    table.commit(spark.range(5), "b", note="2")
    again = VersionedTable(spark, str(tmp_path / "t"))
    assert again.current_version() == 2 and again.batches() == {"a", "b"} and again.last_note() == "2"
    assert again.read().count() == 5


def test_daily_batches_may_come_in_any_order_and_again(spark, data_root, tmp_path):
    road_samples = read_table(spark, f"{data_root}/odd", "road_samples")
    patches = read_table(spark, f"{data_root}/odd", "patches")
    days = [day for day, _ in ingest.daily_batches(road_samples)[:6]]
    root = str(tmp_path / "clean")
    for chosen in (days[3:5], days[4:], days[:3], days[:1]):
        clean = ingest.merge_daily(spark, road_samples.where(ingest.utc_day("ingest_ts").isin(chosen)), patches, root)
    expected = samples.clean_samples_of(road_samples.where(ingest.utc_day("ingest_ts") <= F.lit(days[-1])), patches)
    assert same_rows(clean, expected)
    stored = ingest.sample_table(spark, root, T.StringType()).read()
    assert stored.select("part").distinct().count() == 6
    assert stored.count() == road_samples.where(ingest.utc_day("ingest_ts") <= F.lit(days[-1])).count()


def test_refits_end_equal_to_a_fit_of_everything(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    models = refits.incremental_patch_refit(spark, tables_dir, str(tmp_path / "models"), runs=3)
    full = ransac_fit_per_patch_of(read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"))
    cols = ["patch_id", "model_id", "left_id", "right_id", "a", "b", "score", "n_rows"]
    assert sorted(models.select(*cols).collect()) == sorted(full.select(*cols).collect())
    again = refits.incremental_patch_refit(spark, tables_dir, str(tmp_path / "models"), runs=3)
    assert sorted(again.select(*cols).collect()) == sorted(full.select(*cols).collect())


@pytest.mark.parametrize("module, job", [(refits, refits.patch_model_upsert), (stream_samples, stream_samples.stream_patch_fit)])
def test_changed_patches_are_found_once_for_the_fit_and_the_merge(spark, small_tables, monkeypatch, module, job):
    read_again, merge = [], refits.upsert_models

    def watched(*args, replaced, **options):
        read_again.extend(replaced.inputFiles())
        return merge(*args, replaced=replaced, **options)

    monkeypatch.setattr(module, "upsert_models", watched)
    assert job(spark, small_tables).count() == 2 and read_again == []


@pytest.fixture()
def landing(data_root, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for table in ("patches", "step_registry"):
        shutil.copy(f"{data_root}/odd/{table}.parquet", folder / f"{table}.parquet")
    return folder


def test_stream_ingest_survives_a_stop(spark, data_root, landing, tmp_path):
    root = str(tmp_path / "stream")
    land(f"{data_root}/odd", landing, "road_samples", 4, [0, 1])
    stream_samples.stream_ingest_road_samples(spark, str(landing), root, max_files_per_trigger=1)
    land(f"{data_root}/odd", landing, "road_samples", 4, [2, 3])
    clean = stream_samples.stream_ingest_road_samples(spark, str(landing), root, max_files_per_trigger=1)
    assert_same_rows(clean, str(landing), samples.CLEAN_SAMPLES_SQL)
    parts = ingest.sample_table(spark, root).read().groupBy("part").count().collect()
    assert {row.part for row in parts} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (stream_samples.stream_late_samples, "road_samples", samples.LATE_SAMPLES_SQL),
        (stream_samples.stream_patch_hourly_counts, "road_samples", stream_samples.HOURLY_COUNTS_SQL),
        (stream_samples.stream_drive_trips, "road_samples", stream_samples.DRIVE_TRIPS_SQL),
        (stream_keys.stream_expand_keys, "random_keys", None),
        (stream_steps.stream_configured_steps, "job_configs", None),
        (stream_steps.stream_step_status, "step_runs", None),
    ],
)
def test_streams_do_not_depend_on_batch_boundaries(spark, data_root, landing, tmp_path, job, table, sql):
    from sparkfit.plans import keys, steps

    sql = sql or {
        "random_keys": keys.EXPANDED_KEYS_SQL, "job_configs": steps.CONFIGURED_STEPS_SQL,
        "step_runs": steps.STEP_STATUS_SQL,
    }[table]
    land(f"{data_root}/odd", landing, table, 3, [0, 1, 2])
    result = job(spark, str(landing), str(tmp_path / "run"), max_files_per_trigger=1)
    assert_same_rows(result, str(landing), sql)


def test_hourly_counts_use_utc_hours_in_any_session_zone(spark, data_root, landing, tmp_path):
    land(f"{data_root}/odd", landing, "road_samples", 2, [0, 1])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        counts = stream_samples.stream_patch_hourly_counts(spark, str(landing), str(tmp_path / "run"))
        assert_same_rows(counts, str(landing), stream_samples.HOURLY_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def same_rows(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_a_day_that_grows_after_its_merge_is_merged_again(spark, data_root, tmp_path):
    road_samples = read_table(spark, f"{data_root}/odd", "road_samples")
    patches = read_table(spark, f"{data_root}/odd", "patches")
    day = ingest.daily_batches(road_samples)[3][0]
    whole = road_samples.where(ingest.utc_day("ingest_ts") == F.lit(day))
    half = whole.where(F.col("sample_id") % 2 == 0)
    ingest.merge_daily(spark, half, patches, str(tmp_path / "clean"))
    merged = ingest.merge_daily(spark, whole, patches, str(tmp_path / "clean"))
    assert same_rows(merged, samples.clean_samples_of(whole, patches))
    stored = ingest.sample_table(spark, str(tmp_path / "clean"), T.StringType())
    rows = stored.read().count()
    ingest.merge_daily(spark, whole, patches, str(tmp_path / "clean"))
    assert stored.read().count() == rows


def test_refits_follow_moved_samples_and_drop_emptied_patches(spark, data_root, tmp_path):
    road_samples = read_table(spark, f"{data_root}/sf0.001", "road_samples")
    patches = read_table(spark, f"{data_root}/sf0.001", "patches")
    first, second = [r.patch_id for r in patches.select("patch_id").orderBy("patch_id").limit(2).collect()]
    few = road_samples.where(F.col("patch_id").isin(first, second))
    later = F.lit("2026-08-01 00:00:00").cast("timestamp")
    moved = few.where(F.col("patch_id") == first).withColumns({"patch_id": F.lit(second), "ingest_ts": later})
    every = few.unionByName(moved)
    models = refits.refit_on_schedule(spark, every, patches, str(tmp_path / "models"), runs=2)
    columns = ["patch_id", "a", "b", "score", "n_rows"]
    assert same_rows(models.select(columns), ransac_fit_per_patch_of(every, patches).select(columns))
    assert [r.patch_id for r in models.collect()] == [second]


def test_streams_read_their_own_table_only(spark, data_root, landing, tmp_path):
    shutil.copy(f"{data_root}/odd/step_runs.parquet", landing / "step_runs.parquet")
    shutil.copy(f"{data_root}/sf0.001/step_runs.parquet", landing / "step_runs_old.parquet")
    status = stream_steps.stream_step_status(spark, str(landing), str(tmp_path / "run"))
    assert_same_rows(status, f"{data_root}/odd", steps.STEP_STATUS_SQL)
    with pytest.raises(Exception, match="random_keys"):
        stream_keys.stream_expand_keys(spark, str(landing), str(tmp_path / "keys"))
