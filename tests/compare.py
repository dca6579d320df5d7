"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("offline_log", "online_log", "test_log", "split_plan")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """One comparable form per value: None for missing, dates for midnight
    timestamps, ints for whole floats, tuples for lists."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    out.sort(key=lambda r: tuple(str(x) for x in r))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-7)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, oracle_df: pd.DataFrame, name: str) -> None:
    assert list(spark_df.columns) == list(oracle_df.columns), (
        f"{name}: columns differ\n spark:  {list(spark_df.columns)}\n oracle: {list(oracle_df.columns)}"
    )
    cols = list(spark_df.columns)
    left = _rows(spark_df, cols)
    right = _rows(oracle_df, cols)
    assert len(left) == len(right), f"{name}: {len(left)} rows from Spark, {len(right)} from the SQL"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{name}: row {i} differs\n spark:  {a}\n oracle: {b}")
