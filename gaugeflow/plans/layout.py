"""Layout jobs: round-robin, user-chosen partitions and per-task set-up.

Which row lands in which partition or task is not fixed, so these have no
reference SQL; the tests check their invariants instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import layout
from gaugeflow.tables import read_table


def rebalance_round_robin(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Readings spread evenly over partitions regardless of key; ``part`` is the partition they sit in."""
    readings = read_table(spark, root, "level_readings").select("seq", "sensor_id", "ts", "vc")
    return layout.round_robin(readings, partitions).select("part", "seq", "sensor_id", "ts", "vc")


def partition_custom(spark: SparkSession, root: str, partitions: int = 2) -> DataFrame:
    """Readings placed by a hash of the sensor id modulo the partition count (never negative)."""
    readings = read_table(spark, root, "level_readings").select("seq", "sensor_id")
    return layout.custom_partition(readings, partitions).select("part", "seq", "sensor_id")


def prefix_with_task_index(spark: SparkSession, root: str, prefix: str = "p-") -> DataFrame:
    """``prefix + sensor_id`` per reading from a per-task set-up that knows its task index."""
    return layout.prefix_with_task_index(read_table(spark, root, "level_readings"), prefix)
