"""A table of each key's latest row, merged batch by batch from a stream.

Without a table format that supports MERGE, the table is kept as numbered
Parquet versions in a folder: each micro-batch reads the current version,
keeps the latest row per key among it and the batch, and writes the next
version.  Versions are written before they are published, and the batch id
names the version, so a replayed batch after a restart rewrites the same
version instead of applying itself twice.  A row never replaces a later one,
because "latest" is decided by (pt, seq), not by arrival in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.session import folder_names
from gaugeflow.tables import LEVEL_READINGS


def latest_per_key(df: DataFrame, key: str = "sensor_id") -> DataFrame:
    """The last row per key by (pt, seq) among rows with a non-null level (partial aggregation, no sort)."""
    latest = F.max_by(F.struct("seq", "ts", "vc", "pt"), F.struct(F.col("pt"), F.col("seq")))
    grouped = df.where(F.col("vc").isNotNull()).groupBy(key).agg(latest.alias("_r"))
    return grouped.select(key, "_r.seq", "_r.ts", "_r.vc", "_r.pt")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    found = [name for name in folder_names(spark, folder) if name.startswith("version=")]
    return sorted(int(name.split("=")[1]) for name in found if "_SUCCESS" in folder_names(spark, f"{folder}/{name}"))


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table (empty before the first batch)."""
    versions = _versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], LEVEL_READINGS).select("sensor_id", "seq", "ts", "vc", "pt")
    return spark.read.schema("sensor_id string, seq bigint, ts bigint, vc int, pt timestamp").parquet(f"{folder}/version={versions[-1]}")


def merge_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    spark = batch.sparkSession
    previous = [v for v in _versions(spark, folder) if v < batch_id]
    base = (
        spark.read.parquet(f"{folder}/version={previous[-1]}")
        if previous
        else spark.createDataFrame([], "sensor_id string, seq bigint, ts bigint, vc int, pt timestamp")
    )
    merged = latest_per_key(base.unionByName(batch.select("sensor_id", "seq", "ts", "vc", "pt")))
    merged.write.mode("overwrite").parquet(f"{folder}/version={batch_id}")


def stream_latest_levels(readings_stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Start the upsert stream; the table in ``folder`` is read with :func:`current_table`."""
    writer = readings_stream.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, folder)).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
