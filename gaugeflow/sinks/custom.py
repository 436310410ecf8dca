"""A custom row writer that opens one connection per task, writes each row and closes.

``RowStoreWriter`` follows Spark's ``foreach`` writer protocol (``open``,
``process``, ``close``), so the same object serves ``writeStream.foreach``
and, through :func:`write_each_partition`, batch jobs.  The example store is
a folder of JSON-lines files: a connection writes to a hidden file and
publishes it on a clean close, and discards it when the task fails.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame

from gaugeflow.session import ship_by_value


class FolderConnection:
    """A connection to the folder store: rows become one JSON object per line."""

    def __init__(self, folder: str, tag: str):
        self.final = os.path.join(folder, f"rows-{tag}.jsonl")
        self.temp = os.path.join(folder, f".rows-{tag}.inprogress")
        self.handle = open(self.temp, "w", encoding="utf-8")

    def send(self, record: dict) -> None:
        self.handle.write(json.dumps(record, ensure_ascii=False) + "\n")

    def close(self, ok: bool) -> None:
        self.handle.close()
        if ok:
            os.replace(self.temp, self.final)
        else:
            os.remove(self.temp)


class RowStoreWriter:
    def __init__(self, folder: str, columns: tuple[str, ...] = ("sensor_id", "ts", "vc")):
        self.folder = folder
        self.columns = columns
        self.connection = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        tag = f"{epoch_id}-{partition_id}-{uuid.uuid4().hex[:8]}"
        self.connection = FolderConnection(self.folder, tag)
        return True

    def process(self, row) -> None:
        self.connection.send({c: row[c] for c in self.columns})

    def close(self, error) -> None:
        if self.connection is not None:
            self.connection.close(error is None)
            self.connection = None


def write_each_partition(df: DataFrame, writer: RowStoreWriter) -> int:
    """Run the writer over every partition of a batch DataFrame: open, each row, close (also on failure).

    Rows reach the task in Arrow record batches and are handed to the
    connection one at a time.  Returns the number of rows written.
    """
    columns = writer.columns

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        ctx = TaskContext.get()
        writer.open(ctx.partitionId(), 0)
        error = None
        written = 0
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    writer.process(row)
                    written += 1
        except Exception as exc:
            error = exc
            raise
        finally:
            writer.close(error)
        yield pa.RecordBatch.from_pydict({"written": [written]})

    rows = df.select(*columns)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    return rows.mapInArrow(run, "written long").agg({"written": "sum"}).first()[0] or 0


def read_store(spark, folder: str, schema: str = "sensor_id string, ts bigint, vc int") -> DataFrame:
    return spark.read.schema(schema).option("pathGlobFilter", "rows-*.jsonl").json(folder)


# Instances of these classes run on Python workers.
ship_by_value(__name__)
