"""Comparison helpers: Spark results against DuckDB SQL or plain Python."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "slidewise", "plans")
TABLES = ("readings", "messages", "reading_lines", "series")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def plan_sql(name: str) -> str:
    with open(os.path.join(PLANS_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (2, "") if isinstance(v, float) else (1, str(v)) for v in row)


def assert_same_rows(got_cols, got_rows, want_cols, want_rows, rel=1e-9):
    assert list(got_cols) == list(want_cols)
    assert len(got_rows) == len(want_rows)
    a = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def assert_matches_sql(df, data_dir: str, name: str):
    cols, rows = duck_rows(data_dir, plan_sql(name))
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows)
