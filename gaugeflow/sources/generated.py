"""Generated inputs: literal rows, index-mapped sequences, rate streams and seeded synthetic readings.

Generation is distributed: every row is a pure function of its index, so any
task can produce its share and a rerun gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.tables import LEVEL_READINGS


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A bounded input of literal rows with an explicit schema (for small inputs only)."""
    return spark.createDataFrame(list(rows), schema)


def sequence(spark: SparkSession, count: int, mapper: Callable[[Column], Column], partitions: int | None = None) -> DataFrame:
    """``count`` rows, each ``mapper(id)`` of its index ``id`` in ``0..count-1``."""
    return spark.range(0, count, 1, partitions).select(mapper(F.col("id")).alias("value"))


def rate_stream(spark: SparkSession, rows_per_second: int, mapper: Callable[[Column], Column]) -> DataFrame:
    """An unbounded stream at a fixed rate, each row ``mapper(value)`` of its index."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load().select(mapper(F.col("value")).alias("value"))


def synthetic_readings(
    spark: SparkSession,
    count: int,
    sensors: int = 3,
    seed: int = 0,
    start_ms: int = 1_772_409_600_000,
    step_ms: int = 500,
    partitions: int | None = None,
) -> DataFrame:
    """Seeded readings: ids ``ws1..ws<sensors>``, levels uniform in 0..99, one every ``step_ms``."""
    i = F.col("id")
    sensor = F.concat(F.lit("ws"), (F.pmod(F.xxhash64(i, F.lit(seed)), F.lit(sensors)) + 1).cast("string"))
    level = F.pmod(F.xxhash64(i, F.lit(seed + 1)), F.lit(100)).cast("int")
    ts = F.lit(start_ms) + i * F.lit(step_ms)
    return spark.range(0, count, 1, partitions).select(
        i.alias("seq"), sensor.alias("sensor_id"), ts.alias("ts"), level.alias("vc"), F.timestamp_millis(ts).alias("pt")
    ).select([F.col(f.name).cast(f.dataType) for f in LEVEL_READINGS.fields])
