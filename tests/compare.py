"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    def one(x):
        if x is None:
            return ("~",)
        if isinstance(x, tuple) and len(x) == 2 and x[0] == "f":
            return ("f", f"{x[1]:.9e}")
        return (type(x).__name__, str(x))

    return tuple(one(x) for x in row)


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) == 2 and a[0] == b[0] == "f":
        x, y = a[1], b[1]
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str, rel: float = 1e-9, key: list[str] | None = None) -> None:
    """The Spark rows equal the DuckDB rows as multisets (floats within ``rel``), with the same
    column names. With ``key`` the rows are matched on those columns first."""
    spark_cols = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want_raw = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    want = [tuple(_norm(v) for v in r) for r in want_raw]
    assert len(got) == len(want), (len(got), len(want))
    if key:
        idx = [spark_cols.index(k) for k in key]
        got.sort(key=lambda r: _key([r[i] for i in idx]))
        want.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for i, (a, b) in enumerate(zip(g, w)):
            assert _close(a, b, rel), (spark_cols[i], g, w)
