"""Streaming jobs built from Spark's native streaming operators.

Each ``*_stream`` function turns a streaming DataFrame into another; each
``start_*`` function wires source, transformation and sink and returns the
running query.  Sinks write per micro-batch under the batch id, so a batch
replayed after a restart overwrites its own output instead of repeating it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators import records
from gaugeflow.session import folder_names


def event_time(df: DataFrame, ms_col: str = "ts", out: str = "t") -> DataFrame:
    """Add an event-time timestamp column from epoch milliseconds."""
    return df.withColumn(out, F.timestamp_millis(F.col(ms_col)))


def window_sums_stream(readings: DataFrame, size: str = "10 seconds", delay: str = "3 seconds") -> DataFrame:
    """Per-sensor tumbling event-time sums with a watermark; in append mode each window is written once."""
    timed = event_time(readings).withWatermark("t", delay)
    grouped = timed.groupBy("sensor_id", F.window("t", size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("vc").cast("long").alias("sum_vc")
    )
    return grouped.select(
        "sensor_id",
        F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"),
        "cnt",
        "sum_vc",
    )


def interval_join_stream(emp: DataFrame, dept: DataFrame, lower_ms: int = -5_000, upper_ms: int = 5_000, delay: str = "10 seconds") -> DataFrame:
    """Employee/department interval join on two watermarked streams; the time bounds let Spark drop old state."""
    e = event_time(emp.where(F.col("deptno").isNotNull()), "ts", "et").withWatermark("et", delay).alias("e")
    d = event_time(dept.where(F.col("deptno").isNotNull()), "ts", "dt").withWatermark("dt", delay).alias("d")
    cond = (
        (F.col("e.deptno") == F.col("d.deptno"))
        & (F.col("d.dt") >= F.col("e.et") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
        & (F.col("d.dt") <= F.col("e.et") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    )
    joined = e.join(d, cond, "inner")
    return joined.select(
        F.struct(F.col("e.empno").alias("empno"), F.col("e.ename").alias("ename"), F.col("e.deptno").alias("deptno"), F.col("e.ts").alias("ts")).alias("emp"),
        F.struct(F.col("d.deptno").alias("deptno"), F.col("d.dname").alias("dname"), F.col("d.ts").alias("ts")).alias("dept"),
    )


def window_join_stream(emp: DataFrame, dept: DataFrame, size: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """Employees and departments of one number and one event-time window; a window's state goes once the watermark has passed it."""

    def windowed(events: DataFrame, *columns: str) -> DataFrame:
        timed = event_time(events.where(F.col("deptno").isNotNull())).withWatermark("t", delay)
        return timed.select(F.window("t", size).alias("w"), "deptno", *columns, "ts")

    pairs = windowed(emp, "empno", "ename").withColumnRenamed("ts", "emp_ts").join(windowed(dept, "dname").withColumnRenamed("ts", "dept_ts"), ["w", "deptno"])
    bounds = F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end")
    return pairs.select(*bounds, "deptno", "empno", "ename", "emp_ts", "dname", "dept_ts")


def batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A sink that writes each micro-batch as Parquet under ``folder/batch=<id>``, overwriting on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    return write


def write_batches(stream: DataFrame, folder: str, checkpoint: str, mode: str = "append", trigger: dict | None = None):
    """Write each micro-batch as Parquet under ``folder/batch=<id>``, overwriting on replay."""
    writer = stream.writeStream.foreachBatch(batch_writer(folder)).option("checkpointLocation", checkpoint).outputMode(mode)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_batches(spark, folder: str, schema=None) -> DataFrame:
    """All batches written so far; with a ``schema``, an empty table before the first one."""
    reader = spark.read
    if schema is not None:
        if not folder_names(spark, folder):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(folder).drop("batch")


def start_line_ingest(lines: DataFrame, readings_folder: str, quarantine_folder: str, checkpoint: str, trigger: dict | None = None):
    """Parse a stream of raw lines; accepted readings and rejected lines go to two tables in one job."""
    return start_ingest(records.parse_lines(lines, keep=("line_id", "received_at")), ("line_id",), readings_folder, quarantine_folder, checkpoint, trigger)


def start_ingest(parsed: DataFrame, keys: tuple[str, ...], readings_folder: str, quarantine_folder: str, checkpoint: str, trigger: dict | None = None):
    """Write a stream of parsed records as two tables: accepted readings, and the ``keys`` and reason of each reject."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            records.accepted_readings(batch).write.mode("overwrite").parquet(os.path.join(readings_folder, f"batch={batch_id}"))
            records.rejected_lines(batch, keep=keys).write.mode("overwrite").parquet(
                os.path.join(quarantine_folder, f"batch={batch_id}")
            )
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def topic_stream(spark, bootstrap_servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to one topic from an explicit starting position (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def start_forward_lines(lines: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger: dict | None = None):
    """Forward a stream of raw lines to one topic, keyed by line id, resuming from the checkpointed input position.

    Delivery is at least once: after a failure the last batch may be sent
    again, and consumers drop repeats by key.
    """
    from gaugeflow.sinks.topic import lines_to_topic

    outgoing = lines_to_topic(lines, topic)
    writer = (
        outgoing.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
