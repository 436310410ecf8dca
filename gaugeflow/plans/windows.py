"""Windowed jobs: event- and processing-time windows, sessions, count windows and Top-N."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import ranking, windows
from gaugeflow.plans.sqlparts import floor_to
from gaugeflow.session import new_path
from gaugeflow.sinks.folders import written_apart
from gaugeflow.tables import read_table


def _readings(spark, root):
    return read_table(spark, root, "level_readings")


def window_tumbling_event_sum(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Per sensor and 10 s event-time window: count and level sum."""
    return windows.tumbling_event(_readings(spark, root), size_ms, windows.count_and_sum())


WINDOW_TUMBLING_EVENT_SUM_SQL = f"""
SELECT sensor_id, {floor_to('ts', 10000)} AS window_start, {floor_to('ts', 10000)} + 10000 AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM level_readings GROUP BY 1, 2, 3
"""


def window_sliding_event(spark: SparkSession, root: str, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Per sensor and 10 s / 5 s sliding event-time window: count and level sum."""
    return windows.sliding_event(_readings(spark, root), size_ms, slide_ms, windows.count_and_sum())


WINDOW_SLIDING_EVENT_SQL = f"""
WITH x AS (SELECT sensor_id, vc, {floor_to('ts', 5000)} AS s FROM level_readings
           UNION ALL SELECT sensor_id, vc, {floor_to('ts', 5000)} - 5000 FROM level_readings)
SELECT sensor_id, s AS window_start, s + 10000 AS window_end, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM x GROUP BY 1, 2
"""


def window_all_time(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Per 10 s event-time window over all sensors: count, level sum and distinct sensors."""
    aggs = windows.count_and_sum() + [F.count_distinct("sensor_id").alias("sensors")]
    return windows.tumbling_event(_readings(spark, root), size_ms, aggs, key=None)


WINDOW_ALL_TIME_SQL = f"""
SELECT {floor_to('ts', 10000)} AS window_start, {floor_to('ts', 10000)} + 10000 AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc, count(DISTINCT sensor_id) AS sensors
FROM level_readings GROUP BY 1, 2
"""


def sensor_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and event-time hour: rows, missing levels, min, max and mean level."""
    aggs = [
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("vc").isNull()).alias("null_vc"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
        F.avg("vc").alias("avg_vc"),
    ]
    out = windows.tumbling_event(_readings(spark, root), 3_600_000, aggs)
    return out.select("sensor_id", F.col("window_start").alias("hour_start"), "cnt", "null_vc", "min_vc", "max_vc", "avg_vc")


SENSOR_HOURLY_SUMMARY_SQL = f"""
SELECT sensor_id, {floor_to('ts', 3600000)} AS hour_start, count(*) AS cnt, count(*) - count(vc) AS null_vc,
       min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM level_readings GROUP BY 1, 2
"""


def window_session_event(spark: SparkSession, root: str, gap_ms: int = 10_000) -> DataFrame:
    """Per sensor event-time sessions split by gaps over 10 s: count and level sum."""
    out = windows.session_event(_readings(spark, root), gap_ms, windows.count_and_sum())
    return out.select("sensor_id", "session_start", "session_end", "cnt", "sum_vc")


_SESSIONS = """
WITH o AS (SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS prev FROM level_readings),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 10000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
"""

WINDOW_SESSION_EVENT_SQL = _SESSIONS + """
SELECT sensor_id, min(ts) AS session_start, max(ts) + 10000 AS session_end, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM f GROUP BY sensor_id, sid
"""


def window_session_avg(spark: SparkSession, root: str, gap_ms: int = 10_000) -> DataFrame:
    """Per sensor event-time sessions: mean level, independent of arrival or merge order."""
    out = windows.session_event(_readings(spark, root), gap_ms, [F.avg("vc").alias("avg_vc")])
    return out.select("sensor_id", "session_start", "session_end", "avg_vc")


WINDOW_SESSION_AVG_SQL = _SESSIONS + """
SELECT sensor_id, min(ts) AS session_start, max(ts) + 10000 AS session_end, avg(vc) AS avg_vc FROM f GROUP BY sensor_id, sid
"""


def window_session_dynamic(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Processing-time sessions whose gap is each row's level in seconds; non-positive gaps are quarantined."""
    sessions, rejects = windows.session_dynamic(_readings(spark, root), F.col("vc"))
    return written_apart(sessions.select("sensor_id", "session_start", "session_end", "cnt"), rejects, folder or new_path(spark, "sessions"))


WINDOW_SESSION_DYNAMIC_SQL = """
WITH g AS (SELECT sensor_id, seq, pt, pt + to_seconds(vc) AS e FROM level_readings WHERE vc > 0),
o AS (SELECT *, max(e) OVER (PARTITION BY sensor_id ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM g),
f AS (SELECT *, sum(CASE WHEN reach IS NULL OR pt > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sensor_id, timezone('UTC', min(pt)) AS session_start, timezone('UTC', max(e)) AS session_end, count(*) AS cnt
FROM f GROUP BY sensor_id, sid
"""


def window_avg_processing(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10 s processing-time window: mean level."""
    return windows.processing_window(_readings(spark, root), "10 seconds", [F.avg("vc").alias("avg_vc")])


_PT_START = f"make_timestamp({floor_to('epoch_us(pt)', 10000000)})"
_PT_END = f"make_timestamp({floor_to('epoch_us(pt)', 10000000)} + 10000000)"

WINDOW_AVG_PROCESSING_SQL = f"""
SELECT sensor_id, {_PT_START} AS window_start, {_PT_END} AS window_end, avg(vc) AS avg_vc FROM level_readings GROUP BY 1, 2, 3
"""


def window_avg_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10 s processing-time window: mean level with the bounds as text."""
    out = windows.processing_window(_readings(spark, root), "10 seconds", [F.avg("vc").alias("avg_vc")])
    return out.select("sensor_id", *ranking.label_window(F.col("window_start"), F.col("window_end")), "avg_vc")


WINDOW_AVG_LABELLED_SQL = f"""
SELECT sensor_id, strftime({_PT_START}, '%Y-%m-%d %H:%M:%S.%g') AS window_start_text,
       strftime({_PT_END}, '%Y-%m-%d %H:%M:%S.%g') AS window_end_text, avg(vc) AS avg_vc
FROM level_readings GROUP BY 1, 2, 3
"""


def window_contents_processing(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10 s processing-time window: bounds, count and all rows in arrival order."""
    rows = windows.ordered_values(F.struct("seq", "ts", "vc"), [F.col("pt"), F.col("seq")])
    out = windows.processing_window(_readings(spark, root), "10 seconds", [F.count(F.lit(1)).alias("cnt"), rows.alias("rows")])
    return out.select("sensor_id", "window_start", "window_end", "cnt", "rows")


WINDOW_CONTENTS_PROCESSING_SQL = f"""
SELECT sensor_id, {_PT_START} AS window_start, {_PT_END} AS window_end, count(*) AS cnt,
       list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY pt, seq) AS rows
FROM level_readings GROUP BY 1, 2, 3
"""


def window_tumbling_processing_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10 s processing-time window: level sum and the first reading's ts."""
    aggs = [F.sum("vc").cast("long").alias("sum_vc"), F.min_by("ts", F.struct("pt", "seq")).alias("first_ts")]
    return windows.processing_window(_readings(spark, root), "10 seconds", aggs)


WINDOW_TUMBLING_PROCESSING_REDUCE_SQL = f"""
SELECT sensor_id, {_PT_START} AS window_start, {_PT_END} AS window_end, CAST(sum(vc) AS BIGINT) AS sum_vc,
       arg_min(ts, {{'p': pt, 's': seq}}) AS first_ts
FROM level_readings GROUP BY 1, 2, 3
"""


def window_sliding_processing(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10 s / 2 s sliding processing-time window: count and level sum."""
    return windows.processing_window(_readings(spark, root), "10 seconds", windows.count_and_sum(), slide="2 seconds")


WINDOW_SLIDING_PROCESSING_SQL = f"""
WITH b AS (SELECT sensor_id, vc, {floor_to('epoch_us(pt)', 2000000)} AS last FROM level_readings),
x AS (SELECT sensor_id, vc, last - k * 2000000 AS s FROM b, range(0, 5) AS r(k))
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM x GROUP BY 1, 2, 3
"""


def window_count_tumbling(spark: SparkSession, root: str, size: int = 5) -> DataFrame:
    """Every 5 consecutive readings of a sensor: first and last seq and level sum; no partial tail."""
    return windows.count_tumbling(_readings(spark, root), size).select("sensor_id", "w", "first_seq", "last_seq", "sum_vc")


WINDOW_COUNT_TUMBLING_SQL = """
WITH o AS (SELECT sensor_id, seq, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY pt, seq) AS n FROM level_readings)
SELECT sensor_id, (n - 1) // 5 AS w, arg_min(seq, n) AS first_seq, arg_max(seq, n) AS last_seq, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM o GROUP BY 1, 2 HAVING count(*) = 5
"""


def window_count_all(spark: SparkSession, root: str, size: int = 5) -> DataFrame:
    """Every 5 consecutive readings of the whole stream in arrival order."""
    return windows.count_tumbling(_readings(spark, root), size, key=None).select("w", "first_seq", "last_seq", "sum_vc")


WINDOW_COUNT_ALL_SQL = """
WITH o AS (SELECT seq, vc, row_number() OVER (ORDER BY pt, seq) AS n FROM level_readings)
SELECT (n - 1) // 5 AS w, arg_min(seq, n) AS first_seq, arg_max(seq, n) AS last_seq, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM o GROUP BY 1 HAVING count(*) = 5
"""


def window_count_sliding(spark: SparkSession, root: str, size: int = 10, slide: int = 2) -> DataFrame:
    """At every second reading of a sensor, count and level sum of its last 10 readings."""
    return windows.count_sliding(_readings(spark, root), size, slide).select("sensor_id", "n", "cnt", "sum_vc")


_COUNT_SLIDING = """
WITH o AS (SELECT sensor_id, seq, ts, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY pt, seq) AS n FROM level_readings),
e AS (SELECT sensor_id, n AS e FROM o WHERE n % 2 = 0)
"""

WINDOW_COUNT_SLIDING_SQL = _COUNT_SLIDING + """
SELECT e.sensor_id, e.e AS n, count(*) AS cnt, CAST(sum(o.vc) AS BIGINT) AS sum_vc
FROM e JOIN o ON o.sensor_id = e.sensor_id AND o.n BETWEEN greatest(1, e.e - 9) AND e.e
GROUP BY 1, 2
"""


def count_window_first_row(spark: SparkSession, root: str, size: int = 10, slide: int = 2) -> DataFrame:
    """For each sliding count window of a sensor, its first reading and its true size."""
    return windows.count_sliding(_readings(spark, root), size, slide).select("sensor_id", "n", "cnt", "first_seq", "first_ts", "first_vc")


COUNT_WINDOW_FIRST_ROW_SQL = _COUNT_SLIDING + """
SELECT e.sensor_id, e.e AS n, count(*) AS cnt, arg_min(o.seq, o.n) AS first_seq, arg_min(o.ts, o.n) AS first_ts,
       arg_min({'v': o.vc}, o.n).v AS first_vc
FROM e JOIN o ON o.sensor_id = e.sensor_id AND o.n BETWEEN greatest(1, e.e - 9) AND e.e
GROUP BY 1, 2
"""


def window_global_trigger(spark: SparkSession, root: str, fire_at: int = 90, keep_last: int = 5) -> DataFrame:
    """Endless per-sensor window: whenever a reading reaches ``fire_at``, report its last ``keep_last`` readings."""
    return windows.global_trigger(_readings(spark, root), F.col("vc") >= fire_at, keep_last)


def topn_event_window(spark: SparkSession, root: str, size_ms: int = 10_000, slide_ms: int = 5_000, n: int = 2) -> DataFrame:
    """The two most frequent levels in each 10 s / 5 s sliding event-time window."""
    return ranking.topn_event_window(_readings(spark, root), size_ms, slide_ms, n)


TOPN_EVENT_WINDOW_SQL = f"""
WITH x AS (SELECT vc, {floor_to('ts', 5000)} AS s FROM level_readings WHERE vc IS NOT NULL
           UNION ALL SELECT vc, {floor_to('ts', 5000)} - 5000 FROM level_readings WHERE vc IS NOT NULL),
c AS (SELECT s, vc, count(*) AS cnt FROM x GROUP BY s, vc),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, vc) AS rnk FROM c)
SELECT s AS window_start, s + 10000 AS window_end, CAST(rnk AS INTEGER) AS rnk, vc, cnt FROM r WHERE rnk <= 2
"""


def topn_processing_window(spark: SparkSession, root: str) -> DataFrame:
    """The two most frequent levels in each 10 s / 5 s sliding processing-time window."""
    return ranking.topn_processing_window(_readings(spark, root))


TOPN_PROCESSING_WINDOW_SQL = f"""
WITH x AS (SELECT vc, {floor_to('epoch_us(pt)', 5000000)} AS s FROM level_readings WHERE vc IS NOT NULL
           UNION ALL SELECT vc, {floor_to('epoch_us(pt)', 5000000)} - 5000000 FROM level_readings WHERE vc IS NOT NULL),
c AS (SELECT s, vc, count(*) AS cnt FROM x GROUP BY s, vc),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, vc) AS rnk FROM c)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       strftime(make_timestamp(s + 10000000), '%Y-%m-%d %H:%M:%S.%g') AS window_end_text,
       CAST(rnk AS INTEGER) AS rnk, vc, cnt FROM r WHERE rnk <= 2
"""


def session_level_quantiles(spark: SparkSession, root: str, gap_ms: int = 10_000) -> DataFrame:
    """Median and 95th percentile level of each sensor session, from partial summaries that merge with their sessions."""
    sessions = windows.merged_summaries(windows.level_summaries(_readings(spark, root), gap_ms), gap_ms)
    end = (F.col("last") + gap_ms).alias("session_end")
    return sessions.select("sensor_id", F.col("start").alias("session_start"), end, "cnt", windows.level_quantile(0.5).alias("p50"), windows.level_quantile(0.95).alias("p95"))
