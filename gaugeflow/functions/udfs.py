"""User-function surface for logic that has to be Python.

Built-in column expressions come first; these helpers cover the rest with
Arrow-batched Python: scalar functions, zero-or-more rows per input row,
accumulator aggregates that merge partial results, and functions of a whole
window's rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from gaugeflow.session import ship_by_value


def vectorized(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """A scalar Python function over pandas Series (Arrow batches), usable as a column expression."""
    return F.pandas_udf(fn, return_type)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row: ``fn`` maps each Arrow batch to its output rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


@udtf(returnType="pos int, field string, value bigint")
class SensorFields:
    """Table function: one sensor gives its level, another its time then level, others nothing."""

    def eval(self, sensor_id: str, ts: int, vc: int, first: str = "ws1", second: str = "ws2"):
        if sensor_id == first:
            yield 0, "vc", vc
        elif sensor_id == second:
            yield 0, "ts", ts
            yield 1, "vc", vc


def aggregate_with_accumulator(
    df: DataFrame,
    keys: list[str],
    create: Callable[[], object],
    add: Callable[[object, pd.DataFrame], object],
    merge: Callable[[object, object], object],
    result: Callable[[object], dict],
    schema: str,
    shards: int = 64,
    spread_by: str = "seq",
) -> DataFrame:
    """A user aggregate with its own accumulator type, computed in two phases.

    Each key's rows are first folded in ``shards`` slices (by ``spread_by``),
    each slice into one accumulator, and the small accumulators are then
    merged per key.  No task ever holds a whole hot key; ``merge`` must be
    associative.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(shards)))

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = add(create(), pdf)
        row = {k: pdf[k].iloc[0] for k in keys}
        row["_acc"] = pickle.dumps(acc)
        return pd.DataFrame([row])

    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name in keys)
    partial = sliced.groupBy(*keys, "_slice").applyInPandas(fold, f"{key_schema}, _acc binary")

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for blob in pdf["_acc"]:
            acc = merge(acc, pickle.loads(blob))
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(result(acc))
        return pd.DataFrame([row])

    return partial.groupBy(*keys).applyInPandas(finish, schema)


def apply_per_window(df: DataFrame, keys: list[str], fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn(key, rows)`` over all rows of each key and window (``keys`` names both), as a grouped map."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


# The table function and the helpers' closures run on Python workers.
ship_by_value(__name__)
