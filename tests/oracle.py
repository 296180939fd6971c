"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("accident_reports", "export_files", "export_lines", "holiday_calendar", "cause_keywords")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (NULL as None, NaN as float nan) of a DuckDB statement."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return (4, str(v.date()) if v == v.normalize() else str(v))
    if hasattr(v, "isoformat"):
        return (4, v.isoformat())
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int) or hasattr(v, "item"):
        try:
            return (2, round(float(v), 6))
        except (TypeError, ValueError):
            pass
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    return (6, str(v))


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in rec) for rec in rows)


def assert_same(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-6) -> None:
    names, want = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    a, b = normalised(tuple(r) for r in spark_df.collect()), normalised(want)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for u, v in zip(x, y):
                if u != v and not (u[0] == v[0] == 2 and math.isclose(u[1], v[1], rel_tol=rel_tol, abs_tol=1e-6)):
                    raise AssertionError(f"row differs:\n spark {x}\n sql   {y}")
