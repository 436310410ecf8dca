"""Message-queue sources (Spark's Kafka connector, which must be on the class path).

The records have the columns ``key, value, topic, partition, offset,
timestamp, timestampType``; :func:`gaugeflow.operators.records.decode_topic_records`
turns them into readings, whether they come from a live topic or a recorded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """The records of one topic between two positions, as a batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )


def stream_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "earliest", starting_timestamp: int | None = None) -> DataFrame:
    """A topic as a stream from an explicit position: ``earliest``, ``latest``, offsets JSON or a timestamp.

    After the first run the checkpoint, not ``starting``, decides where the
    stream resumes.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp))
    else:
        reader = reader.option("startingOffsets", starting)
    return reader.load()
