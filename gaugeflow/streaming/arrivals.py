"""Numbered rows taken once each, however late a repeat arrives and in whatever order numbers come.

What has arrived is kept as ranges of numbers.  Arrival numbers and queue offsets leave few gaps, so the ranges are few
and no row is ever too late.  They end at multiples of a slice, so one task orders at most one slice of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators import records
from gaugeflow.streaming.running import Before, start_steps

SLICE = 1_000_000


def _slice_start(number: Column) -> Column:
    return number - F.pmod(number, F.lit(SLICE))


def first_arrivals(batch: DataFrame, number: str, arrived: DataFrame | None, keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """One row for each number that is in no range of ``arrived``, and the ranges with the batch added.

    ``keys`` name what numbers are counted within, such as a partition of a queue.  Keys and numbers must not be null.
    """
    place = [*keys, "_slice"]
    numbers = batch.select(*keys, _slice_start(F.col(number)).alias("_slice"), F.col(number).alias("_first"), F.col(number).alias("_last")).distinct()
    ranges = numbers if arrived is None else numbers.unionByName(arrived)
    in_order = Window.partitionBy(*place).orderBy("_first")
    reached = F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("_first") > reached + 1, F.lit(True)).cast("long")
    runs = ranges.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = runs.groupBy(*place, "_run").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last")).drop("_run")

    rows = batch.dropDuplicates([*keys, number])
    if arrived is not None:
        # A range comes before the row with its first number, so the rows before a row tell whether one covers it.
        both = rows.withColumns({"_slice": _slice_start(F.col(number)), "_first": F.col(number)}).unionByName(arrived, allowMissingColumns=True)
        covered = F.max("_last").over(Window.partitionBy(*place).orderBy("_first", F.col("_last").isNull()).rowsBetween(Window.unboundedPreceding, 0))
        new = both.withColumn("_covered", covered).where(F.col("_last").isNull() & (F.col("_covered").isNull() | (F.col("_covered") < F.col("_first"))))
        rows = new.select(batch.columns)
    return rows, joined


def start_deduplication(readings: DataFrame, folder: str, trigger: dict | None = None):
    """Write each arrival number once to ``folder/rows``; ``folder/arrived`` keeps the ranges of numbers written."""

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        rows, arrived = first_arrivals(batch, "seq", before("arrived"))
        return {"arrived": arrived, "rows": rows}

    return start_steps(readings, step, folder, trigger)


def start_topic_ingest(topic_records: DataFrame, topic: str, folder: str, trigger: dict | None = None):
    """Decode and parse each offset of a topic once: readings to ``folder/readings``, the others to ``folder/quarantine``."""
    place = ("topic", "partition", "offset")

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        new, arrived = first_arrivals(batch, "offset", before("arrived"), place[:2])
        parsed = records.parse_topic_records(new)
        return {"arrived": arrived, "readings": records.accepted_readings(parsed), "quarantine": records.rejected_lines(parsed, keep=place)}

    return start_steps(topic_records.where(F.col("topic") == topic), step, folder, trigger)
