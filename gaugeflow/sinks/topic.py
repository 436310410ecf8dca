"""Message-queue sinks: records are plain ``topic, key, value`` columns written by Spark's Kafka sink.

Delivery is at least once.  Records carry a unique key where the consumer
must drop repeats.  The Kafka connector package must be on the class path;
the record-building functions work without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import is_topic_name, water_sensor_text


def lines_to_topic(lines: DataFrame, topic: str = "first") -> DataFrame:
    """One record per line: key is the line id in decimal, value the line unchanged."""
    return lines.select(F.col("line_id").cast("string").alias("key"), F.col("line").alias("value"), F.lit(topic).alias("topic"))


def readings_by_sensor_topic(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)``: records go to the topic named by the sensor id, with no key.

    Readings whose id is not a legal topic name are returned as rejects.
    """
    legal = F.coalesce(is_topic_name(F.col("sensor_id")), F.lit(False))
    records = readings.where(legal).select(
        F.col("sensor_id").alias("topic"), water_sensor_text(F.col("sensor_id"), F.col("ts"), F.col("vc")).alias("value")
    )
    rejects = readings.where(~legal)
    return records, rejects


def write_topic(records: DataFrame, bootstrap_servers: str, checkpoint: str | None = None, extra: dict[str, str] | None = None):
    """Write ``topic``/``key``/``value`` records in batch, or start a stream when ``records`` is streaming."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, **(extra or {})}
    if records.isStreaming:
        writer = records.writeStream.format("kafka").option("checkpointLocation", checkpoint)
        for name, value in options.items():
            writer = writer.option(name, value)
        return writer.start()
    writer = records.write.format("kafka")
    for name, value in options.items():
        writer = writer.option(name, value)
    writer.save()
    return None
