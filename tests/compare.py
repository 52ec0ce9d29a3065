"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "candy_counts",
    "bike_trips",
    "fire_calls",
    "device_readings",
    "flight_delays",
    "flight_arrivals",
    "employees",
    "salaries",
    "titles",
    "weather_lines",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def reference_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, folder: str, sql: str, ordered: bool = False, columns: bool = True) -> None:
    """``df`` equals the SQL result: same column names, same rows as a multiset (or in order)."""
    ref_names, ref = reference_rows(folder, sql)
    got_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    ref = [tuple(_norm(v) for v in r) for r in ref]
    if columns:
        assert df.columns == ref_names, f"columns {df.columns} != {ref_names}"
    assert len(got_rows) == len(ref), f"{len(got_rows)} rows != {len(ref)} reference rows"
    if not ordered:
        got_rows = sorted(got_rows, key=_sort_key)
        ref = sorted(ref, key=_sort_key)
    for i, (g, r) in enumerate(zip(got_rows, ref)):
        assert len(g) == len(r) and all(_close(a, b) for a, b in zip(g, r)), f"row {i}: {g} != {r}"
