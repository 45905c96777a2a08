"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        if math.isinf(f):
            return str(f)
        return round(f, digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(frame: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6) -> int:
    """Assert that the Spark result and the SQL result hold the same rows (as multisets)."""
    got = spark_df.toPandas()
    want = duckdb_frame(tables_dir, sql)
    cols = list(got.columns)
    assert cols == list(want.columns), (cols, list(want.columns))
    a, b = rows(got, cols, digits), rows(want, cols, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_sql = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} SQL rows; only in Spark: {only_spark}; only in SQL: {only_sql}"
        )
    return len(a)


def assert_frames_equal(got_df, want_df, digits: int = 6) -> int:
    """Assert two Spark DataFrames hold the same rows (as multisets), by column name."""
    got = got_df.toPandas()
    want = want_df.toPandas()
    cols = list(want.columns)
    assert sorted(got.columns) == sorted(cols), (list(got.columns), cols)
    a, b = rows(got, cols, digits), rows(want, cols, digits)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in first: {[r for r in a if r not in sb][:5]}; "
            f"only in second: {[r for r in b if r not in sa][:5]}"
        )
    return len(a)
