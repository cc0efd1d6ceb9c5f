"""Comparison helpers: a Spark result against DuckDB SQL or a hand-made answer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["contract", "customer_master", "employee", "country", "country_coords",
          "region_lookup", "record_metadata", "contract_changes", "part", "orders", "lineitem"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (x is None, "num", round(x, 6)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort(rows):
    def k(r):
        return tuple((0, "") if x is None else (1, f"{x:.6e}") if isinstance(x, float)
                     else (1, f"{float(x):.6e}") if isinstance(x, int) and not isinstance(x, bool)
                     else (1, str(x)) for x in r)
    return sorted(rows, key=k)


def assert_rows_equal(actual, expected, rel=1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(_sort(actual), _sort(expected)):
        assert len(a) == len(e) and all(_close(x, y, rel) for x, y in zip(a, e)), f"{a} != {e}"


def assert_matches_sql(df, con, sql, rel=1e-9):
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"{df.columns} != {cols}"
    assert_rows_equal(rows_of_spark(df), expected, rel)
