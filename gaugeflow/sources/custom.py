"""A user-defined source as a Python data source: numbered text records, split across tasks.

The batch reader cuts ``0..count-1`` into one range per partition; the
stream reader hands out the range between two offsets, so a restarted
stream continues from its checkpointed offset and replays nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from gaugeflow.session import ship_by_value

FORMAT = "gaugeflow_numbered"


class Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start = start
        self.end = end


def _records(prefix: str, partition: Range):
    for i in range(partition.start, partition.end):
        yield (i, f"{prefix}{i}")


class NumberedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.count = int(options.get("count", 100))
        self.parts = max(1, int(options.get("partitions", 2)))
        self.prefix = options.get("prefix", "record-")

    def partitions(self):
        step = -(-self.count // self.parts)
        return [Range(s, min(s + step, self.count)) for s in range(0, self.count, step)] or [Range(0, 0)]

    def read(self, partition: Range):
        yield from _records(self.prefix, partition)


class NumberedStreamReader(DataSourceStreamReader):
    """Every record up to ``count`` is available at once; offsets say how far a stream has read."""

    def __init__(self, options: dict):
        self.count = int(options.get("count", 100))
        self.prefix = options.get("prefix", "record-")

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        return {"next": self.count}

    def partitions(self, start: dict, end: dict):
        return [Range(start["next"], end["next"])]

    def read(self, partition: Range):
        yield from _records(self.prefix, partition)

    def commit(self, end: dict) -> None:
        pass


class NumberedSource(DataSource):
    """Options: count, partitions, prefix."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return "n long, value string"

    def reader(self, schema):
        return NumberedReader(self.options)

    def streamReader(self, schema):
        return NumberedStreamReader(self.options)


def read_numbered(spark: SparkSession, count: int = 100, partitions: int = 2, prefix: str = "record-") -> DataFrame:
    spark.dataSource.register(NumberedSource)
    return spark.read.format(FORMAT).option("count", count).option("partitions", partitions).option("prefix", prefix).load()


def stream_numbered(spark: SparkSession, count: int = 100, prefix: str = "record-") -> DataFrame:
    spark.dataSource.register(NumberedSource)
    return spark.readStream.format(FORMAT).option("count", count).option("prefix", prefix).load()


# Instances of these classes run on Python workers.
ship_by_value(__name__)
