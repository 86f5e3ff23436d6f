"""Compare a Spark result with DuckDB oracle SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = (
    "raw_commits", "raw_pull_requests", "raw_issues", "commit_pages", "pull_request_pages", "issue_pages",
)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"create view {t} as select * from read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, json_cols_idx, i):
    if v is None:
        return None
    if i in json_cols_idx:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, json_cols=()):
    cols_idx = set(json_cols)
    out = [tuple(_norm(v, cols_idx, i) for i, v in enumerate(r)) for r in rows]
    return sorted(out, key=_key)


def assert_same(df, folder: str, sql: str, json_cols: tuple[str, ...] = ()):
    """Spark DataFrame and DuckDB SQL give the same multiset of rows."""
    cols, expected = duck(folder, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    idx = [cols.index(c) for c in json_cols]
    got = normalize([tuple(r) for r in df.collect()], idx)
    want = normalize(expected, idx)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, f"\nspark : {a}\nduckdb: {b}"
