"""Watermarks and late data on tables, replaying the stream row by row.

The watermark a row meets on arrival is ``max(ts of all earlier rows) -
delay - 1`` over the whole stream (all keys) in arrival order.  It is a
key-less prefix maximum, computed with the bucketed scan so it never runs in
one task.  A row is late for a window once the watermark has reached the
window's last instant ``end - 1``; with allowed lateness the window stays
open until ``end - 1 + lateness``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import window_start_ms
from gaugeflow.operators.alerts import checked_broadcast
from gaugeflow.operators.scan import DEFAULT_ROWS_PER_BUCKET, highest, running


def with_watermark(
    df: DataFrame,
    delay_ms: int,
    time_col: str = "pt",
    tie_col: str = "seq",
    event_col: str = "ts",
    inclusive: bool = False,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``watermark``: the largest event time of earlier rows (or up to this row) minus ``delay + 1``.

    Null for the first row when exclusive.  Arrival order is ``time_col`` then ``tie_col``.
    """
    order = [F.col(time_col).asc(), F.col(tie_col).asc()]
    scanned = running(df, [], order, time_col, {"_max_ts": highest(F.col(event_col), inclusive=inclusive)}, rows_per_bucket)
    return scanned.withColumn("watermark", F.col("_max_ts") - F.lit(delay_ms + 1)).drop("_max_ts")


def lateness_audit(df: DataFrame, delay_ms: int = 5000, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each row with the watermark it met, whether it was late and by how much."""
    marked = with_watermark(df, delay_ms, rows_per_bucket=rows_per_bucket)
    late = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    return marked.select(
        "seq",
        "sensor_id",
        "ts",
        "watermark",
        late.alias("late"),
        F.when(late, F.col("watermark") - F.col("ts")).otherwise(F.lit(0)).cast("long").alias("behind_ms"),
    )


def classify(df: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int = 0, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET, time_col: str = "pt", tie_col: str = "seq") -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark``, ``on_time`` and ``accepted``.

    ``on_time``: the window had not fired when the row arrived.  ``accepted``:
    the window was still open (within the allowed lateness).
    """
    marked = with_watermark(df, delay_ms, time_col=time_col, tie_col=tie_col, rows_per_bucket=rows_per_bucket)
    start = window_start_ms(F.col("ts"), size_ms)
    wm = F.col("watermark")
    last = F.col("window_end") - 1
    return (
        marked.withColumn("window_start", start)
        .withColumn("window_end", start + F.lit(size_ms))
        .withColumn("on_time", wm.isNull() | (wm < last))
        .withColumn("accepted", wm.isNull() | (wm < last + F.lit(lateness_ms)))
    )


def window_drop_late(df: DataFrame, size_ms: int, delay_ms: int, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET, time_col: str = "pt", tie_col: str = "seq") -> DataFrame:
    """Per key and tumbling event window: count and level sum of the rows that arrived before it fired."""
    classified = classify(df, size_ms, delay_ms, 0, rows_per_bucket, time_col, tie_col).where("on_time")
    return classified.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("vc").cast("long").alias("sum_vc")
    )


def allowed_lateness_firings(df: DataFrame, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every firing of every window: once when the watermark passes, then once per accepted late row.

    The rows that arrived before the on-time firing are exactly the rows that
    met a watermark below ``end - 1``, so the first firing is a plain
    aggregate of the on-time rows.  Each accepted late row fires again with
    the on-time totals plus the late rows up to it.  A window whose rows all
    came late first fires at its first late row.
    """
    classified = classify(df, size_ms, delay_ms, lateness_ms, rows_per_bucket).where("accepted")
    wkey = [key, "window_start", "window_end"]
    on_time = classified.where("on_time").groupBy(*wkey).agg(
        F.count(F.lit(1)).alias("on_cnt"), F.sum("vc").cast("long").alias("on_sum")
    )
    first = on_time.select(*wkey, F.lit(0).alias("firing"), F.col("on_cnt").alias("cnt"), F.col("on_sum").alias("sum_vc"))

    late = classified.where(~F.col("on_time"))
    order = Window.partitionBy(*wkey).orderBy("pt", "seq")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = late.select(*wkey, F.row_number().over(order).alias("k"), F.sum("vc").over(upto).cast("long").alias("late_sum"))
    joined = late.join(on_time, wkey, "left")
    had_first = F.when(F.col("on_cnt").isNotNull(), 1).otherwise(0)
    again = joined.select(
        *wkey,
        (had_first + F.col("k") - 1).cast("int").alias("firing"),
        (F.coalesce("on_cnt", F.lit(0)) + F.col("k")).cast("long").alias("cnt"),
        F.when(F.col("on_sum").isNull() & F.col("late_sum").isNull(), F.lit(None))
        .otherwise(F.coalesce("on_sum", F.lit(0)) + F.coalesce("late_sum", F.lit(0)))
        .cast("long")
        .alias("sum_vc"),
    )
    return first.unionByName(again)


def late_side_output(df: DataFrame, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows that reached their window after it closed, with the window start and the watermark they met."""
    classified = classify(df, size_ms, delay_ms, lateness_ms, rows_per_bucket)
    return classified.where(~F.col("accepted")).select("seq", "sensor_id", "ts", "vc", "window_start", "watermark")


def split_by_lateness(df: DataFrame, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """All rows with a ``route`` of ``main`` or ``late``: one job, two outputs."""
    classified = classify(df, size_ms, delay_ms, lateness_ms, rows_per_bucket)
    return classified.withColumn("route", F.when(F.col("accepted"), F.lit("main")).otherwise(F.lit("late")))


def window_concat(df: DataFrame, size_ms: int = 5_000, delay_ms: int = 3_000, lateness_ms: int = 5_000, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key and window, the kept rows' event times joined with ``" - "`` in arrival order."""
    kept = classify(df, size_ms, delay_ms, lateness_ms, rows_per_bucket).where("accepted")
    entry = F.struct(F.col("pt"), F.col("seq"), F.col("ts").cast("string").alias("text"))
    grouped = kept.groupBy(key, "window_start", "window_end").agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
    return grouped.select(key, "window_start", "window_end", F.array_join(F.transform("_rows", lambda r: r["text"]), " - ").alias("value"))


def misreported_windows(feed: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """Windows that a live job reported wrongly, because readings came after it had closed them or came twice.

    A delivery meets the newest time of all deliveries before it, less ``delay_ms`` and 1.  ``live_cnt`` and ``live_sum``
    are what the job saw in time, copies included; ``cnt`` and ``sum_vc`` count each arrival number once.
    """
    newest = F.max("newest").over(Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each delivery, however many readings it brings.
    marks = feed.groupBy("batch_no").agg(F.max("ts").alias("newest")).select("batch_no", (newest - delay_ms - 1).alias("mark"))
    start = window_start_ms(F.col("ts"), size_ms)
    rows = feed.join(checked_broadcast(marks), "batch_no").withColumn("window_start", start)
    in_time = F.coalesce(F.col("mark") < F.col("window_start") + size_ms - 1, F.lit(True))
    window = ["sensor_id", "window_start"]
    arrivals = rows.groupBy(*window, "seq").agg(
        F.count_if(in_time).alias("live_cnt"), F.sum(F.when(in_time, F.col("vc"))).alias("live_sum"), F.first("vc").alias("vc")
    )
    sums = arrivals.groupBy(*window).agg(
        F.sum("live_cnt").alias("live_cnt"), F.sum("live_sum").alias("live_sum"), F.count(F.lit(1)).alias("cnt"), F.sum("vc").alias("sum_vc")
    )
    return sums.where((F.col("cnt") != F.col("live_cnt")) | ~F.col("sum_vc").eqNullSafe(F.col("live_sum")))
