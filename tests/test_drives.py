"""Offsets of drives, against a plain search and on given tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sparkfit.plans import drives
from sparkfit.plans.drives import align_drives, aligned_drives_of, best_offsets
from sparkfit.session import checkpointed


def loss(residuals: np.ndarray, cutoff: float = 20.0) -> float:
    return np.minimum(np.abs(residuals), cutoff).sum()


def test_offsets_equal_a_plain_search(spark):
    draw = random.Random(5)
    rows = [(d, round(draw.gauss(d, 3) if draw.random() < 0.8 else draw.uniform(-90, 90), 2)) for d in range(6) for _ in range(80)]
    rows += [(7, 55.5), (8, -1e300), (9, 4.0), (9, -3.0), (None, 1.0)]
    found = {r.drive_id: r.offset for r in best_offsets(spark.createDataFrame(rows, "drive_id long, residual double")).collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5, 7, 8, 9}
    assert (found[7], found[8], found[9]) == (55.5, -1e5, -3.0)
    for drive in range(6):
        values = np.array([r for d, r in rows if d == drive])
        assert loss(values - found[drive]) == pytest.approx(min(loss(values - v) for v in values))


def test_shifted_drives_are_moved_back(spark):
    # Made-up drives over three straight roads, each off to one side.
    draw = random.Random(2)
    shift = {1: 2.0, 2: -3.0, 3: 0.5, 4: 0.5}
    rows, lines = [], {10: (0.5, 3.0), 11: (-1.0, 0.0), 12: (0.0, -7.0)}
    for i in range(1200):
        patch, drive, x = 10 + i % 3, 1 + i // 3 % 4, draw.uniform(-50, 50)
        y = lines[patch][0] * x + lines[patch][1] + shift[drive] + draw.gauss(0, 0.02)
        rows.append((i, patch, drive, x, y))
    samples = spark.createDataFrame(rows, "sample_id long, patch_id long, drive_id long, x double, y double")
    samples = samples.selectExpr("*", "timestamp'2026-03-02' ingest_ts")
    patches = spark.createDataFrame([(p,) for p in lines], "patch_id long")
    found = aligned_drives_of(samples.union(samples), patches).toPandas()
    assert len(found) == len(rows)
    offsets = found.groupby("drive_id").offset.agg(["min", "max"])
    assert (offsets["min"] == offsets["max"]).all()
    assert offsets["min"].to_dict() == pytest.approx(shift, abs=0.1)


def test_whole_samples_are_saved_once(spark, small_tables, monkeypatch):
    saved = []
    monkeypatch.setattr(drives, "checkpointed", lambda df: saved.append(df.columns) or checkpointed(df))
    align_drives(spark, small_tables)
    assert len([columns for columns in saved if "sample_id" in columns]) == 1


def test_no_other_offset_or_line_is_much_better(spark, data_root):
    found = align_drives(spark, f"{data_root}/sf0.001")
    xs = spark.read.parquet(f"{data_root}/sf0.001/road_samples.parquet").select("sample_id", "x").distinct()
    rows = found.join(xs, "sample_id").toPandas()
    assert rows.sample_id.is_unique and found.count() == len(rows)
    assert abs(rows.dropna(subset="drive_id").groupby("drive_id").offset.first().mean()) <= 0.01
    assert (rows[rows.drive_id.isna()].offset == 0).all()
    rows["off_line"] = rows.y_aligned - (rows.a * rows.x + rows.b)
    for _, drive in rows.dropna(subset="drive_id").groupby("drive_id"):
        own = loss(drive.off_line.values)
        others = min(loss(drive.off_line.values - v) for v in drive.off_line.values)
        assert own - others <= 0.001 * own + 0.001
    draw = np.random.default_rng(1)
    for _, patch in rows.groupby("patch_id"):
        if len(patch) < 256:
            continue
        x, y, own = patch.x.values, patch.y_aligned.values, loss(patch.off_line.values)
        left, right = draw.integers(len(x), size=(2, 1000))
        left, right = left[x[left] != x[right]], right[x[left] != x[right]]
        a = (y[right] - y[left]) / (x[right] - x[left])
        b = y[left] - a * x[left]
        scores = np.minimum(np.abs(y - (a[:, None] * x + b[:, None])), 20).sum(axis=1)
        assert (scores < own).mean() < 0.05
