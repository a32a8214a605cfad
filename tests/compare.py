"""Comparing a Spark result with a DuckDB statement over the same table folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "road_samples", "patches", "random_keys", "people", "step_registry", "job_configs", "step_runs", "events",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = f"{tables_dir}/{name}.parquet"
        if not os.path.exists(path):
            continue
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        return (2, repr(v))

    return tuple(key(v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """The Spark result and the statement hold the same rows (as multisets), columns by name."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns], (spark_df.columns, columns)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the statement"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_), f"Spark row {g} differs from {w}"
    return len(got)
