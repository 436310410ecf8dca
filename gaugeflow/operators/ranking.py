"""Windowed Top-N: count per window and value, then rank inside each window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import format_millis, sliding_starts_ms


def top_values(counted: DataFrame, window_cols: list[str], n: int) -> DataFrame:
    """Keep ranks 1..n per window by count descending, then value ascending (a full tie-break).

    Spark pushes the rank limit below the shuffle (``WindowGroupLimit``), so
    each task forwards at most ``n`` rows per window.
    """
    rank = Window.partitionBy(*window_cols).orderBy(F.col("cnt").desc(), F.col("vc").asc())
    return counted.withColumn("rnk", F.row_number().over(rank)).where(F.col("rnk") <= n)


def topn_event_window(df: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000, n: int = 2) -> DataFrame:
    """The ``n`` most frequent non-null levels across all keys in each sliding event-time window."""
    exploded = df.where(F.col("vc").isNotNull()).select("vc", F.explode(sliding_starts_ms(F.col("ts"), size_ms, slide_ms)).alias("window_start"))
    counted = exploded.groupBy("window_start", "vc").agg(F.count(F.lit(1)).alias("cnt"))
    return ranked_windows(counted, size_ms, n)


def ranked_windows(counted: DataFrame, size_ms: int, n: int) -> DataFrame:
    """The ``n`` most frequent levels of each event-time window, from a count per window and level."""
    ranked = top_values(counted, ["window_start"], n)
    return ranked.select(
        "window_start",
        (F.col("window_start") + size_ms).alias("window_end"),
        F.col("rnk").cast("int").alias("rnk"),
        "vc",
        "cnt",
    )


def topn_processing_window(df: DataFrame, size: str = "10 seconds", slide: str = "5 seconds", n: int = 2, time_col: str = "pt") -> DataFrame:
    """The same ranking over processing-time windows, with the window end also as text."""
    counted = (
        df.where(F.col("vc").isNotNull())
        .groupBy(F.window(time_col, size, slide).alias("w"), "vc")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vc", "cnt")
    )
    ranked = top_values(counted, ["window_start"], n)
    return ranked.select(
        "window_start",
        "window_end",
        format_millis(F.col("window_end")).alias("window_end_text"),
        F.col("rnk").cast("int").alias("rnk"),
        "vc",
        "cnt",
    )


def label_window(start: Column, end: Column) -> list[Column]:
    return [format_millis(start).alias("window_start_text"), format_millis(end).alias("window_end_text")]
