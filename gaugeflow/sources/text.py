"""Line sources: one row per line of text files, in batch or as a replayable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "value string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` with an explicit one-column schema."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def stream_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """New text files arriving in ``folder`` as a stream of lines; the checkpoint records which were read."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder)
