"""Keyed stateful stream processors (``transformWithStateInPandas``).

Streams reject ordered window functions, so per-row running results on a
live stream keep their state per key in Spark's state store.  Within a
micro-batch a key's rows are folded in arrival order ``(pt, seq)``; between
batches, batch order is arrival order.  All state survives restarts through
the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from gaugeflow.session import ship_by_value


def _rows_in_order(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(order, kind="stable")


class RunningLevels(StatefulProcessor):
    """Per sensor, after each reading: position, total, mean, min, max and the first reading's seq and ts."""

    STATE = "n long, total long, cnt long, lo int, hi int, first_seq long, first_ts long"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("levels", self.STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows_in_order(rows, ["pt", "seq"])
        if self.state.exists():
            n, total, cnt, lo, hi, first_seq, first_ts = self.state.get()
        else:
            n, total, cnt, lo, hi, first_seq, first_ts = 0, 0, 0, None, None, None, None
        out = []
        for seq, ts, vc in zip(batch["seq"], batch["ts"], batch["vc"]):
            n += 1
            if first_seq is None:
                first_seq, first_ts = int(seq), int(ts)
            if not pd.isna(vc):
                v = int(vc)
                total, cnt = total + v, cnt + 1
                lo = v if lo is None else min(lo, v)
                hi = v if hi is None else max(hi, v)
            out.append((key[0], n, int(seq), total, total / cnt if cnt else None, lo, hi, first_seq, first_ts))
        self.state.update((n, total, cnt, lo, hi, first_seq, first_ts))
        yield pd.DataFrame(out, columns=["sensor_id", "n", "seq", "total", "avg_vc", "min_vc", "max_vc", "first_seq", "first_ts"])

    def close(self) -> None:
        pass


RUNNING_LEVELS_SCHEMA = "sensor_id string, n long, seq long, total long, avg_vc double, min_vc int, max_vc int, first_seq long, first_ts long"


class JumpAlerts(StatefulProcessor):
    """Alert when a level differs by more than ``jump`` from the previous one (0 at first).

    With ``store_below`` and ``ttl_seconds`` the baseline is kept only for
    levels under ``store_below`` and counts only while the reading's ``pt``
    is less than ``ttl_seconds`` after it.
    """

    def __init__(self, jump: int = 10, store_below: int | None = None, ttl_seconds: float | None = None):
        self.jump = jump
        self.store_below = store_below
        self.ttl_us = None if ttl_seconds is None else int(ttl_seconds * 1_000_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("baseline", "n long, vc int, at long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows_in_order(rows, ["pt", "seq"])
        n, base, at = self.state.get() if self.state.exists() else (0, None, None)
        out = []
        for seq, vc, pt in zip(batch["seq"], batch["vc"], batch["pt"]):
            n += 1
            if pd.isna(vc):
                continue
            v, now = int(vc), int(pd.Timestamp(pt).value // 1000)
            alive = base is not None and (self.ttl_us is None or now - at < self.ttl_us)
            baseline = base if alive else 0
            if abs(v - baseline) > self.jump:
                out.append((key[0], n, int(seq), v, baseline))
            if self.store_below is None or v < self.store_below:
                base, at = v, now
        self.state.update((n, base, at))
        yield pd.DataFrame(out, columns=["sensor_id", "n", "seq", "vc", "baseline"])

    def close(self) -> None:
        pass


JUMP_ALERTS_SCHEMA = "sensor_id string, n long, seq long, vc int, baseline int"


class ShardCounter(StatefulProcessor):
    """Rows seen so far by each shard; the count lives in the state store and resumes after a restart."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "cnt long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows_in_order(rows, ["pt", "seq"])
        start = self.count.get()[0] if self.count.exists() else 0
        self.count.update((start + len(batch),))
        yield pd.DataFrame({"shard": key[0], "cnt": range(start + 1, start + len(batch) + 1), "seq": batch["seq"].values})

    def close(self) -> None:
        pass


class EventTimers(StatefulProcessor):
    """Registers an event-time timer ``delay_ms`` after each reading and reports each one when it fires."""

    def __init__(self, delay_ms: int = 10_000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        for due in sorted(set(int(t) + self.delay_ms for t in batch["ts"])):
            self.handle.registerTimer(due)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"sensor_id": pd.Series([key[0]], dtype=object), "due": pd.Series([expiredTimerInfo.getExpiryTimeInMs()], dtype="int64")})

    def close(self) -> None:
        pass


class ProcessingTimers(StatefulProcessor):
    """Registers a processing-time timer ``delay_ms`` after each row is processed and reports it when it fires."""

    def __init__(self, delay_ms: int = 10_000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for _ in rows:
            pass
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.delay_ms)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        yield pd.DataFrame({"sensor_id": pd.Series([key[0]], dtype=object), "due_ms": pd.Series([due], dtype="int64")})

    def close(self) -> None:
        pass


def running_levels_stream(readings: DataFrame) -> DataFrame:
    """Per-row running levels of a live stream, one output row per reading."""
    return readings.groupBy("sensor_id").transformWithStateInPandas(RunningLevels(), RUNNING_LEVELS_SCHEMA, "append", "None")


def jump_alerts_stream(readings: DataFrame, jump: int = 10, store_below: int | None = None, ttl_seconds: float | None = None) -> DataFrame:
    """Jump alerts on a live stream, optionally with a stored-below rule and a time-to-live."""
    processor = JumpAlerts(jump, store_below, ttl_seconds)
    return readings.groupBy("sensor_id").transformWithStateInPandas(processor, JUMP_ALERTS_SCHEMA, "append", "None")


def shard_counts_stream(readings: DataFrame, shards: int = 4) -> DataFrame:
    """Per-shard running counts on a live stream, restored from the checkpoint after a restart."""
    sharded = readings.withColumn("shard", F.pmod(F.col("seq"), F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").transformWithStateInPandas(ShardCounter(), "shard int, cnt long, seq long", "append", "None")


def event_timers_stream(readings: DataFrame, delay_ms: int = 10_000, lateness: str = "0 seconds") -> DataFrame:
    """Timers on event time: the stream's watermark decides when they fire."""
    # The watermark stays in force after its column is dropped; the processor works on the raw ts.
    timed = readings.withColumn("t", F.timestamp_millis("ts")).withWatermark("t", lateness).drop("t")
    return timed.groupBy("sensor_id").transformWithStateInPandas(EventTimers(delay_ms), "sensor_id string, due long", "append", "EventTime")


def processing_timers_stream(readings: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Per sensor, one timer ``delay_ms`` after each micro-batch that brings it rows, fired on wall-clock time."""
    return readings.groupBy("sensor_id").transformWithStateInPandas(
        ProcessingTimers(delay_ms), "sensor_id string, due_ms long", "append", "ProcessingTime"
    )


def threshold_alerts_batches(readings: DataFrame, controls_reader, folder: str, checkpoint: str, trigger: dict | None = None):
    """Threshold alerts on a live stream: each micro-batch reads the control table afresh and applies
    the latest threshold set at or before each reading's arrival."""
    import os

    from gaugeflow.operators.alerts import dynamic_threshold_alert

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = dynamic_threshold_alert(batch, controls_reader())
        alerts.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Instances of these classes run on Python workers.
ship_by_value(__name__)
