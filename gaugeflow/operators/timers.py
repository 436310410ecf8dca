"""Event-time and processing-time timers replayed over a table.

A timer is one per (key, due time); registering it again changes nothing.
An event-time timer fires at the first row, at or after the row that first
registered it, after which the watermark has reached its due time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.scan import DEFAULT_ROWS_PER_BUCKET, bucket_rows, highest, lowest, measure_layout, running


def event_timers(df: DataFrame, delay_ms: int = 10_000, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``(key, due, fired_seq)`` for timers at ``ts + delay_ms``; the watermark after a row is max ts so far - 1.

    Plan: a key-less scan gives every row the running maximum event time.
    The watermark first reaches ``due`` at the first row that raises the
    maximum to at least ``due + 1``; those "record" rows have strictly rising
    ``ts``, so the lookup is a second scan over records and timers sorted by
    time, descending, that carries the nearest record forward.  A timer whose
    first registering row already saw that maximum fires at that row.
    """
    order = [F.col("pt").asc(), F.col("seq").asc()]
    arrival = measure_layout(df, "pt", rows_per_bucket)
    # The second scan has up to twice the rows, over falling event times.
    lookup = measure_layout(df.select((-F.col("ts")).alias("_neg")), "_neg", max(1, bucket_rows(df, rows_per_bucket) // 2))
    scanned = running(
        df.select(key, "seq", "ts", "pt"),
        [],
        order,
        "pt",
        {"_max_before": highest(F.col("ts"), inclusive=False)},
        layout=arrival,
    )
    max_here = F.greatest(F.col("_max_before"), F.col("ts"))
    scanned = scanned.withColumn("_max_here", max_here)

    registered = scanned.groupBy(key, (F.col("ts") + F.lit(delay_ms)).alias("due")).agg(
        F.min(F.struct(F.unix_micros("pt").alias("p"), F.col("seq").alias("seq"), F.col("_max_here").alias("m"))).alias("_first")
    )
    records = scanned.where(F.col("_max_before").isNull() | (F.col("ts") > F.col("_max_before"))).select(
        F.col("ts").alias("_v"), F.lit(0).alias("_kind"), F.struct(F.col("ts").alias("ts"), F.col("seq").alias("seq")).alias("_rec"),
        F.lit(None).cast("string").alias(key), F.lit(None).cast("long").alias("due"), F.lit(None).cast("long").alias("_first_seq"), F.lit(None).cast("long").alias("_first_max"),
    )
    timers = registered.select(
        (F.col("due") + 1).alias("_v"), F.lit(1).alias("_kind"), F.lit(None).cast("struct<ts:bigint,seq:bigint>").alias("_rec"),
        key, "due", F.col("_first.seq").alias("_first_seq"), F.col("_first.m").alias("_first_max"),
    )
    both = records.unionByName(timers).withColumn("_neg", -F.col("_v"))
    looked = running(
        both,
        [],
        [F.col("_neg").asc(), F.col("_kind").asc()],
        "_neg",
        {"_next": lowest(F.col("_rec"))},
        layout=lookup,
    ).where(F.col("_kind") == 1)
    fired = F.when(F.col("_first_max") >= F.col("due") + 1, F.col("_first_seq")).otherwise(F.col("_next.seq"))
    return looked.select(key, "due", fired.alias("fired_seq"))


def processing_timers(df: DataFrame, delay_seconds: int = 10, key: str = "sensor_id") -> DataFrame:
    """Distinct ``(key, pt + delay)``: every timer fires eventually, once."""
    due = F.col("pt") + F.make_dt_interval(secs=F.lit(delay_seconds))
    return df.select(key, due.alias("due")).distinct()
