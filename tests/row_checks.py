"""Compare DataFrames with plain rows and with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text.replace("T", " ")
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=repr)


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    """The DataFrame equals the DuckDB result: columns, row count, values."""
    expected = duck(tables_dir).execute(sql)
    cols = [d[0] for d in expected.description]
    exp_rows = rows_of(expected.fetchall())
    assert df.columns == cols
    got_rows = rows_of(df.collect())
    assert len(got_rows) == len(exp_rows)
    assert got_rows == exp_rows
