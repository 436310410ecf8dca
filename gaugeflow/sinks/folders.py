"""Folder-per-key layout and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gaugeflow.session import new_output_folder


def write_folder_per_key(df: DataFrame, folder: str, key: str = "sensor_id") -> None:
    """Write ``df`` as Parquet with one sub-folder per exact key value.

    The ``rebalance`` hint clusters rows by key and lets adaptive execution
    split a hot key over several tasks and merge small keys into one, so a
    folder holds few files and no task holds a whole hot key.
    """
    df.hint("rebalance", key).write.mode("error").partitionBy(key).parquet(folder)


def write_outputs_by(df: DataFrame, folder: str, column: str) -> None:
    """Write each value of ``column`` (a route or branch) as its own output folder, in one job."""
    df.write.mode("error").partitionBy(column).parquet(folder)


def written_outputs(df: DataFrame, purpose: str, column: str) -> DataFrame:
    """Write each value of ``column`` as its own output in a fresh shared folder, and return what was written."""
    folder = f"{new_output_folder(df.sparkSession, purpose)}/outputs"
    write_outputs_by(df, folder, column)
    return read_folder_per_key(df.sparkSession, folder, df.schema).select(*df.columns)


def written_apart(kept: DataFrame, rejects: DataFrame, folder: str) -> DataFrame:
    """Write rows to ``folder/accepted`` and rejects to ``folder/quarantine``; return the accepted rows as written."""
    rejects.write.mode("error").parquet(f"{folder}/quarantine")
    kept.write.mode("error").parquet(f"{folder}/accepted")
    return kept.sparkSession.read.schema(kept.schema).parquet(f"{folder}/accepted")


def read_folder_per_key(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read the folders back; the key comes from the folder name and stays text."""
    return spark.read.schema(schema).option("basePath", folder).parquet(folder)


def print_rows(df: DataFrame, rows: int = 20) -> None:
    """Show rows on the console (batch) with nothing truncated."""
    df.show(rows, truncate=False)


def console_stream(stream: DataFrame, checkpoint: str, mode: str = "append"):
    return stream.writeStream.format("console").option("truncate", "false").option("checkpointLocation", checkpoint).outputMode(mode).start()
