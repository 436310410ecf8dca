"""Schemas of the stream tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEVEL_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("pt", T.TimestampType()),
    ]
)

LIVE_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
    ]
)

READING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SENSOR_TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

WORD_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

EMP_EVENTS = T.StructType(
    [
        T.StructField("empno", T.LongType()),
        T.StructField("ename", T.StringType()),
        T.StructField("deptno", T.LongType()),
        T.StructField("ts", T.LongType()),
    ]
)

DEPT_EVENTS = T.StructType(
    [
        T.StructField("deptno", T.LongType()),
        T.StructField("dname", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

LEVEL_THRESHOLDS = T.StructType(
    [
        T.StructField("ctl_id", T.LongType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("operator", T.StringType()),
        T.StructField("command", T.StringType()),
    ]
)

SENSOR_SITES = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("basin", T.StringType()),
        T.StructField("alert_level", T.IntegerType()),
        T.StructField("installed_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "level_readings": LEVEL_READINGS,
    "live_readings": LIVE_READINGS,
    "reading_lines": READING_LINES,
    "sensor_topic": SENSOR_TOPIC,
    "word_lines": WORD_LINES,
    "emp_events": EMP_EVENTS,
    "dept_events": DEPT_EVENTS,
    "level_thresholds": LEVEL_THRESHOLDS,
    "sensor_sites": SENSOR_SITES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder as Parquet with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of a data folder as a replayable file stream.

    The table is a file or a folder of part files, to which new ones may be added.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a single file only by a pattern.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
