"""Runs reference SQL in DuckDB over the same Parquet tables and compares results."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` with every table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    """Nested Rows, dicts and lists become tuples so both engines' results compare alike."""
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, str([key(x) for x in v]))
        if isinstance(v, (datetime.datetime, datetime.date)):
            return (3, v.isoformat())
        return (4, str(v))
    return [key(v) for v in row]


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_rows, duck: tuple[list[str], list[tuple]], columns: list[str] | None = None,
                rel: float = 1e-9) -> None:
    """Same rows in any order, floats within ``rel``; column names must match too."""
    cols, rows = duck
    if columns is not None:
        assert columns == cols, (columns, cols)
    left = sorted((normalize(tuple(r)) for r in spark_rows), key=_sort_key)
    right = sorted((normalize(tuple(r)) for r in rows), key=_sort_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert close(a, b, rel), (a, b)
