"""Comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

RAW_TABLES = ("workbooks", "summary_rows", "run_rows", "assy_rows", "labor_pages",
              "station_runs", "machine_states")


def duckdb_result(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def spark_result(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row: tuple):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(got: list[dict], want: list[dict], columns: list[str], tol: float = 1e-9) -> str | None:
    """None when both hold the same multiset of rows (floats within tol),
    else a short description of the first difference."""
    g = sorted((tuple(_norm(r[c]) for c in columns) for r in got), key=_key)
    w = sorted((tuple(_norm(r[c]) for c in columns) for r in want), key=_key)
    if len(g) != len(w):
        return f"row count {len(g)} != {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        if not _close(a, b, tol):
            return f"row {i}: {a} != {b}"
    return None
