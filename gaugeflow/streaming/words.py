"""Streaming word counts: totals that survive restarts, and a count after every occurrence."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from gaugeflow.operators import records
from gaugeflow.session import ship_by_value


def word_totals_stream(lines: DataFrame) -> DataFrame:
    """Running totals per word as a streaming aggregate (state in the checkpoint's state store)."""
    tokens = records.tokenize(lines, keep=())
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_word_count(lines: DataFrame, checkpoint: str, sink, interval: str = "5 seconds", trigger: dict | None = None, name: str = "word_totals"):
    """Start the resumable word count.

    Offsets and state are saved in ``checkpoint`` at every trigger (every
    ``interval`` by default); restarting with the same checkpoint continues
    exactly where the last completed batch ended.  ``sink(batch, batch_id)``
    receives the updated totals of each batch and must be idempotent per
    batch id.  ``name`` is the query's stable identity.
    """
    writer = (
        word_totals_stream(lines)
        .writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**trigger) if trigger else writer.trigger(processingTime=interval)
    return writer.start()


class OccurrenceCounter(StatefulProcessor):
    """Per word, counts occurrences in arrival order and emits the count after each one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "cnt long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["received_at", "line_id", "pos"])
        start = self.count.get()[0] if self.count.exists() else 0
        counts = range(start + 1, start + len(batch) + 1)
        self.count.update((start + len(batch),))
        yield pd.DataFrame({"line_id": batch["line_id"].values, "pos": batch["pos"].values, "word": key[0], "cnt": list(counts)})

    def close(self) -> None:
        pass


def occurrence_counts_stream(lines: DataFrame) -> DataFrame:
    """After every word occurrence, its count so far (rows of one batch follow arrival order)."""
    tokens = records.tokenize(lines, keep=("line_id", "received_at"))
    return tokens.groupBy("word").transformWithStateInPandas(
        OccurrenceCounter(), "line_id long, pos int, word string, cnt long", "append", "None"
    )


# Instances of these classes run on Python workers.
ship_by_value(__name__)
