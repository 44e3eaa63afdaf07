"""Comparison of Spark results with SQL evaluated by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("web_sessions", "session_exports", "propensity_weights")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, tol):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, tol)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, tol) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v, tol)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, tol) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if not isinstance(v, tuple) else (False, "t", str(v)) for v in row)


def rows_of_spark(df, tol=9):
    return sorted((tuple(_norm(v, tol) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(data_dir, sql, tol=9):
    con = duck(data_dir)
    return sorted((tuple(_norm(v, tol) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, data_dir, sql, tol=9):
    """Order-insensitive equality of rows and equality of column names."""
    con = duck(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert names == df.columns, (names, df.columns)
    expected = sorted((tuple(_norm(v, tol) for v in r) for r in rel.fetchall()), key=_key)
    got = rows_of_spark(df, tol)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
