"""Comparing a Spark result with the same result stated in SQL and run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "departments", "employees", "salaries", "users", "transactions", "membership_purchases",
    "user_activity", "mdr_data", "sheet_headers", "sheet_rows",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_canon(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is not None, str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def diff_rows(got: list[tuple], expected: list[tuple]) -> str | None:
    """None when equal as multisets (floats within 1e-6), else a short description."""
    g, e = canonical(got), canonical(expected)
    if len(g) != len(e):
        return f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first difference: {a} != {b}"
    return None
