"""Allowed lateness and a late output on a live stream.

Spark's windowed aggregates either drop late rows or emit once; a window that
fires when the watermark passes, fires again for each late row within the
allowed lateness, and sends rows beyond it to a second output needs its own
state.  The processor is keyed by (sensor, window start).  The readings'
watermark is declared on the event time and that column is then dropped, so
late rows still reach the processor while timers follow the watermark.

Spark's watermark is ``max(ts) - delay`` from earlier micro-batches; the
firing rule ``max - delay - 1 >= end - 1`` is therefore ``watermark >= end``,
and a window closes at ``watermark >= end + lateness``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from gaugeflow.functions.timecols import window_start_ms
from gaugeflow.session import ship_by_value

OUTPUT_SCHEMA = (
    "route string, sensor_id string, window_start long, window_end long, firing int, cnt long, sum_vc long, "
    "seq long, ts long, vc int, watermark long"
)
COLUMNS = ["route", "sensor_id", "window_start", "window_end", "firing", "cnt", "sum_vc", "seq", "ts", "vc", "watermark"]


class LatenessWindows(StatefulProcessor):
    """Per (sensor, window): fire on time, fire again per accepted late row, side-line rows after closing."""

    def __init__(self, size_ms: int, lateness_ms: int):
        self.size_ms = size_ms
        self.lateness_ms = lateness_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.window = handle.getValueState("window", "cnt long, total long, has_total boolean, firings int")

    def _load(self):
        return self.window.get() if self.window.exists() else (0, 0, False, 0)

    def _firing(self, key, start, cnt, total, has_total, firing, wm):
        return ("firing", key[0], start, start + self.size_ms, firing, cnt, total if has_total else None, None, None, None, wm)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        start = int(key[1])
        end = start + self.size_ms
        wm = timerValues.getCurrentWatermarkInMs()
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["pt", "seq"], kind="stable")
        out = []
        if wm >= end + self.lateness_ms:
            # Closed: the watermark only rises, so the window needs no state to reject rows.
            for seq, ts, vc in zip(batch["seq"], batch["ts"], batch["vc"]):
                out.append(("late", key[0], start, end, None, None, None, int(seq), int(ts), None if pd.isna(vc) else int(vc), wm))
            yield pd.DataFrame(out, columns=COLUMNS)
            return
        if not self.window.exists():
            self.handle.registerTimer(end)
            self.handle.registerTimer(end + self.lateness_ms)
        cnt, total, has_total, firings = self._load()
        if firings == 0 and cnt > 0 and wm >= end:
            # The fire timer is handled after the rows, so an overdue window fires first.
            out.append(self._firing(key, start, cnt, total, has_total, 0, wm))
            firings = 1
        for vc in batch["vc"]:
            cnt += 1
            if not pd.isna(vc):
                total, has_total = total + int(vc), True
            if wm >= end:
                out.append(self._firing(key, start, cnt, total, has_total, firings, wm))
                firings += 1
        self.window.update((cnt, total, has_total, firings))
        yield pd.DataFrame(out, columns=COLUMNS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        start = int(key[1])
        out = []
        if expiredTimerInfo.getExpiryTimeInMs() == start + self.size_ms:
            cnt, total, has_total, firings = self._load()
            if firings == 0 and cnt > 0:
                out.append(self._firing(key, start, cnt, total, has_total, 0, timerValues.getCurrentWatermarkInMs()))
                self.window.update((cnt, total, has_total, 1))
        else:
            self.window.clear()
        yield pd.DataFrame(out, columns=COLUMNS)

    def close(self) -> None:
        pass


def lateness_stream(readings: DataFrame, size_ms: int = 10_000, delay: str = "3 seconds", lateness_ms: int = 5_000) -> DataFrame:
    """Firings and late rows of per-sensor windows as one stream with a ``route`` column (``firing`` / ``late``)."""
    timed = (
        readings.withColumn("t", F.timestamp_millis("ts"))
        .withWatermark("t", delay)
        .drop("t")
        .withColumn("window_start", window_start_ms(F.col("ts"), size_ms))
    )
    return timed.groupBy("sensor_id", "window_start").transformWithStateInPandas(
        LatenessWindows(size_ms, lateness_ms), OUTPUT_SCHEMA, "append", "EventTime"
    )


# Instances of these classes run on Python workers.
ship_by_value(__name__)
