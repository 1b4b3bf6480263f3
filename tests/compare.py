"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

PROJECT_TABLES = ("interactions", "experiments", "metrics", "run_events", "run_summaries",
                  "run_histories", "client_replies", "parameters")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sortable(x):
    if isinstance(x, float):
        return f"{x:.5e}"
    if isinstance(x, tuple):
        return "(" + ",".join(_sortable(y) for y in x) + ")"
    return str(x)


def _key(row):
    return tuple((x is None, _sortable(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def diff(spark_df, con, sql, tol=1e-6):
    """Return None when equal, else a short description of the first difference."""
    left = sorted(rows_of_spark(spark_df), key=_key)
    right = sorted(rows_of_duck(con, sql), key=_key)
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(close(x, y, tol) for x, y in zip(a, b)):
            return f"row {i} differs:\n spark  {a}\n duckdb {b}"
    return None


def assert_same_rows(left_df, right_df, tol=1e-9):
    """Two Spark frames hold the same multiset of rows."""
    left = sorted(rows_of_spark(left_df), key=_key)
    right = sorted(rows_of_spark(right_df), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert close(a, b, tol), f"rows differ:\n {a}\n {b}"
