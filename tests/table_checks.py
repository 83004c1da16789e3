"""Comparisons of query results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from patronlake.sources.raw import RAW_TABLES

SHARED_TABLES = ("lineitem", "supplier", "customer", "orders", "part")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*RAW_TABLES, *SHARED_TABLES):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    """The DataFrame and the DuckDB statement return the same rows (and the same
    column names); with ``ordered`` the row order must match too."""
    got = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert names == spark_df.columns
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalized_rows(got), normalized_rows(want)
        assert len(g) == len(w)
        assert g == w
