"""Compare Spark results with DuckDB results as bags of canonical rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def canon(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (np.integer,)):
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return "null"
        if v.is_integer() and abs(v) < 2**53:
            return str(int(v))
        return f"{v:.9g}"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dict):
        return "{" + ",".join(sorted(f"{canon(k)}:{canon(x)}" for k, x in v.items())) + "}"
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and all(isinstance(i, tuple) and len(i) == 2 for i in items):
            return "{" + ",".join(sorted(f"{canon(k)}:{canon(x)}" for k, x in items)) + "}"
        return "[" + ",".join(canon(x) for x in items) + "]"
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    if not isinstance(v, str) and pd.isna(v):
        return "null"
    return str(v)


def bag(frame: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(canon(x) for x in row) for row in frame.itertuples(index=False, name=None))


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    expected = con.execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    a, b = bag(got), bag(expected)
    if a != b:
        only_spark = sorted(set(a) - set(b))[:5]
        only_sql = sorted(set(b) - set(a))[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only Spark: {only_spark}; only SQL: {only_sql}")
