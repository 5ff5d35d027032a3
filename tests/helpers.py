"""Comparison helpers: Spark results against DuckDB statements or expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SOURCE_TABLES = ("students", "schools", "subjects", "benchmark_windows", "assessment_results",
                 "enrollment_changes")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    """Rows in an order that the last bits of floating-point values hardly touch: these compare last, and rounded."""
    def key(row):
        exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
        return exact, tuple(round(x, 3) for x in row if isinstance(x, float))
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=key)


def _alike(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, float):
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(map(_alike, a, e))
    return a == e


def assert_same_rows(actual, expected, label=""):
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs expected {len(e)}"
    apart = [(x, y) for x, y in zip(a, e) if not _alike(x, y)]
    assert not apart, f"{label}: {len(apart)} of {len(a)} rows differ, as (actual, expected): {apart[:3]}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()
