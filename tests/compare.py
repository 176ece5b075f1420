"""Comparison of a Spark result with a DuckDB result, ignoring row order.

Rows are compared as Python values, so NaN and null stay distinct; floats
agree within a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = (
    "nc_variables",
    "nc_axes",
    "grid_cells",
    "grid_tiles",
    "zone_files",
    "run_requests",
    "ramp_stops",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _sort_key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.9g}")
        return (1, str(v))

    return tuple(one(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    num = (int, float)
    if isinstance(a, num) and isinstance(b, num) and not isinstance(a, bool) and not isinstance(b, bool):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    return a == b


def compare_rows(spark_df, folder: str, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and a reference statement."""
    cols = spark_df.columns
    names, ref = duckdb_rows(folder, sql)
    missing = [c for c in cols if c not in names]
    if missing:
        return [f"columns missing from reference: {missing}"]
    pos = [names.index(c) for c in cols]
    b = [tuple(_norm(r[i]) for i in pos) for r in ref]
    a = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} reference {len(b)}")
    a.sort(key=_sort_key)
    b.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"row {i}: spark {x} reference {y}")
            if len(problems) > 5:
                break
    return problems
