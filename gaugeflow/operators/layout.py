"""Data layout: by key, round-robin, by a user function, and per-task set-up.

These choose where rows live before heavy work.  ``part`` is returned as a
column and is also the physical partition the row is placed in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.session import saved


def partition_by_key(df: DataFrame, key: str = "sensor_id", partitions: int | None = None) -> DataFrame:
    """Hash-partition so that equal keys sit in one partition."""
    return df.repartition(partitions, key) if partitions else df.repartition(key)


def round_robin(df: DataFrame, partitions: int = 8) -> DataFrame:
    """Spread rows evenly over ``partitions``, ignoring keys; sizes differ by at most one row.

    Each row's global index is its partition's offset (a prefix sum over one
    count per input partition) plus its index inside the partition, and
    ``part = index mod partitions``.  The row is then placed in partition
    ``part`` directly.  The numbered rows are saved first: a shuffled input may
    deal its rows out differently when it is computed again.
    """
    numbered = saved(df.withColumn("_mid", F.monotonically_increasing_id()), "round-robin")
    tagged = numbered.withColumn("_src", F.shiftright("_mid", 33)).withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("_src").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_src", F.coalesce(F.sum("_cnt").over(Window.orderBy("_src").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    placed = tagged.join(offsets, "_src").withColumn("part", F.pmod(F.col("_off") + F.col("_idx"), F.lit(partitions)).cast("int"))
    return placed.drop("_mid", "_src", "_idx", "_off").repartitionById(partitions, F.col("part"))


def random_spread(df: DataFrame, partitions: int = 8, seed: int = 7) -> DataFrame:
    """Spread rows at random (the shuffle variant of round-robin)."""
    part = F.floor(F.rand(seed) * partitions).cast("int")
    return df.withColumn("part", part).repartitionById(partitions, F.col("part"))


def custom_partition(df: DataFrame, partitions: int = 2, chooser: Callable[[Column], Column] | None = None, key: str = "sensor_id") -> DataFrame:
    """Place each row in ``chooser(key) mod partitions`` (never negative); default chooser is a hash."""
    choice = chooser(F.col(key)) if chooser else F.hash(F.col(key))
    part = F.pmod(choice, F.lit(partitions)).cast("int")
    return df.withColumn("part", part).repartitionById(partitions, F.col("part"))


def with_task_setup(
    df: DataFrame,
    transform: Callable[[pd.DataFrame, object, int], pd.DataFrame],
    schema: str,
    setup: Callable[[int], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """Run ``setup(task)`` once per task before its first batch and ``teardown`` after its last.

    ``transform(batch, resource, task)`` maps each Arrow batch; the tear-down
    also runs when the task fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        resource = setup(task) if setup else None
        try:
            for batch in batches:
                yield transform(batch, resource, task)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)


def prefix_with_task_index(df: DataFrame, prefix: str = "p-") -> DataFrame:
    """``prefix + sensor_id`` per row, computed by a per-task set-up that knows the task index."""

    def setup(task: int) -> dict:
        return {"prefix": prefix, "task": task}

    def transform(batch: pd.DataFrame, resource: dict, task: int) -> pd.DataFrame:
        return pd.DataFrame(
            {"seq": batch["seq"], "value": resource["prefix"] + batch["sensor_id"].astype(str), "task": resource["task"]}
        )

    return with_task_setup(df.select("seq", "sensor_id"), transform, "seq long, value string, task int", setup, dict.clear)
