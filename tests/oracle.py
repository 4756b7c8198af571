"""Compare a Spark result with DuckDB running reference SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from starloom.tables import INPUT_TABLES, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def normalized(rows, drop=()):
    out = []
    for r in rows:
        vals = [(_norm(v)) for i, v in enumerate(r) if i not in drop]
        out.append(tuple(vals))
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(root: str, sql: str):
    con = duck(root)
    try:
        res = con.execute(sql)
        cols = [d[0] for d in res.description]
        return cols, [tuple(r) for r in res.fetchall()]
    finally:
        con.close()


def assert_same(df, root: str, sql: str, ignore=()):
    """Rows of ``df`` equal the rows of ``sql`` (as multisets), columns by position."""
    cols, expected = duck_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    drop = {i for i, c in enumerate(cols) if c in ignore}
    got = normalized(spark_rows(df), drop)
    want = normalized(expected, drop)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff_a = [r for r in got if r not in set(want)][:5]
        diff_b = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"rows differ\nspark only: {diff_a}\nsql only: {diff_b}")
