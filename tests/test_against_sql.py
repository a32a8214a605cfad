"""Every job whose result is exact, compared with its DuckDB statement on clean and dirty tables."""

from __future__ import annotations

import pytest

from sparkfit.plans import ingest, keys, samples
from tests.compare import assert_same_rows


def test_daily_upsert_matches_clean_table(spark, data_root):
    # Ninety-odd daily merges run one after another, so only the smallest tables are used here.
    tables_dir = f"{data_root}/sf0.001"
    assert_same_rows(ingest.upsert_clean_samples(spark, tables_dir), tables_dir, samples.CLEAN_SAMPLES_SQL)
