"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("securities", "price_feed", "dividend_feed", "fundamentals", "vendor_payloads", "fetch_failures")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), "" if v is None else str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if a == b:
            return True
        scale = max(abs(a), abs(b), 1.0)
        return abs(a - b) <= rel * scale
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Assert the DataFrame and the SQL give the same columns and the same rows.

    Doubles agree within ``rel`` (relative to the larger magnitude, at least
    1) to absorb summation order; a value rounded at a different side of a
    midpoint shows up as a mismatch.  Returns the number of rows compared.
    """
    names, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        ok = all(_close(a, b, rel) for a, b in zip(g, w))
        assert ok, f"\nspark:  {g}\nduckdb: {w}"
    return len(got)
