"""Approximate and open-ended jobs checked against exact values and their stated laws."""

from __future__ import annotations

import bisect

import pytest

from sparkfit.plans import fits, keys, samples, steps
from sparkfit.plans.fits import ransac_fit_per_patch_of
from sparkfit.sources.tables import read_table
from sparkfit.streaming import samples as stream_samples
from tests.compare import duckdb_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_key_estimate_is_within_five_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    (row,) = keys.approx_distinct_keys(spark, tables_dir).collect()
    _, [(rows, exact)] = duckdb_rows(tables_dir, "SELECT count(*), count(DISTINCT v) FROM random_keys")
    assert row["rows"] == rows
    assert abs(row["distinct_estimate"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_drive_estimates_per_patch(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {r["patch_id"]: (r["rows"], r["drives_estimate"]) for r in
           samples.approx_drives_per_patch(spark, tables_dir).collect()}
    _, exact = duckdb_rows(tables_dir, "SELECT patch_id, count(*), count(DISTINCT drive_id) FROM road_samples GROUP BY 1")
    assert len(got) == len(exact)
    for patch_id, rows, drives in exact:
        assert got[patch_id][0] == rows
        allowed = 5 if drives < 100 else 0.05 * drives
        assert abs(got[patch_id][1] - drives) <= allowed


def assert_rank_close(values, sorted_all, q, slack):
    """``values`` is an actual element whose rank is within ``slack`` of the exact q-quantile's rank."""
    n = len(sorted_all)
    exact_rank = max(1, int(-(-q * n // 1)))
    lo = bisect.bisect_left(sorted_all, values) + 1
    hi = bisect.bisect_right(sorted_all, values)
    assert values in set(sorted_all)
    assert lo - slack <= exact_rank <= hi + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_delay_quantiles_are_actual_delays_of_close_rank(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {r["sensor"]: r for r in samples.ingest_delay_quantiles(spark, tables_dir).collect()}
    _, delays = duckdb_rows(tables_dir, """
        SELECT lower(regexp_replace(sensor, '^\\s+|\\s+$', '', 'g')) AS s,
               (epoch_us(ingest_ts) - epoch_us(capture_ts)) / 1e6 AS d
        FROM road_samples QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingest_ts DESC) = 1""")
    by_sensor = {}
    for s, d in delays:
        by_sensor.setdefault(s, []).append(d)
    assert set(got) == set(by_sensor)
    for sensor, values in by_sensor.items():
        values.sort()
        row = got[sensor]
        assert row["samples"] == len(values)
        assert row["p50"] <= row["p95"] <= row["p99"]
        slack = max(1, int(0.01 * len(values)))
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert_rank_close(row[name], values, q, slack)


@pytest.mark.parametrize("folder", FOLDERS)
def test_step_duration_quantiles(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {r["step"]: r for r in steps.step_duration_quantiles(spark, tables_dir).collect()}
    _, durations = duckdb_rows(tables_dir, """
        SELECT lower(regexp_replace(step_name, '^\\s+|\\s+$', '', 'g')), (epoch_us(ended_ts) - epoch_us(started_ts)) / 1e6
        FROM (SELECT DISTINCT ON (run_id) * FROM step_runs ORDER BY run_id)
        WHERE status = 'succeeded' AND ended_ts IS NOT NULL""")
    by_step = {}
    for s, d in durations:
        by_step.setdefault(s, []).append(d)
    assert set(got) == set(by_step)
    for step, values in by_step.items():
        values.sort()
        slack = max(1, int(0.01 * len(values)))
        assert got[step]["runs"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_rank_close(got[step][name], values, q, slack)


def test_streamed_patch_fits_end_equal_to_a_fit_of_everything(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    models = stream_samples.stream_patch_fit(spark, tables_dir, str(tmp_path / "fit"))
    full = ransac_fit_per_patch_of(read_table(spark, tables_dir, "road_samples"), read_table(spark, tables_dir, "patches"))
    cols = ["patch_id", "model_id", "left_id", "right_id", "a", "b", "score", "n_rows"]
    assert sorted(models.select(*cols).collect()) == sorted(full.select(*cols).collect())


def test_custom_model_and_people_preview_laws(spark, data_root):
    from sparkfit.plans import people

    tables_dir = f"{data_root}/odd"
    (centre,) = fits.ransac_custom_model(spark, tables_dir).collect()
    assert centre["score"] <= 20.0 * centre["n_rows"]
    shown = people.people_show(spark, tables_dir).collect()
    _, everyone = duckdb_rows(tables_dir, "SELECT name, age FROM people")
    assert len(shown) == min(20, len(everyone))
    remaining = list(everyone)
    for row in shown:
        remaining.remove(tuple(row))


def test_line_drift_is_zero_when_both_fits_see_everything(spark, data_root):
    from pyspark.sql import functions as F

    from sparkfit.plans.refits import line_drift_of, schedule

    tables_dir = f"{data_root}/sf0.001"
    road_samples = read_table(spark, tables_dir, "road_samples")
    last = schedule(road_samples, 1)[-1]
    drift = line_drift_of(road_samples, read_table(spark, tables_dir, "patches"), last)
    rows = drift.collect()
    assert rows and all(r["heading_change_deg"] == 0.0 and r["offset_change"] == 0.0 for r in rows)
    assert drift.where(F.col("n_before") != F.col("n_after")).count() == 0
