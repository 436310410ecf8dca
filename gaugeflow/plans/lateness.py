"""Jobs driven by the stream's watermark: dropping, firing again for, and side-lining late rows; timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import lateness, records, timers
from gaugeflow.plans.sqlparts import floor_to, parse_fields, watermark_before
from gaugeflow.plans.streams import MARKS_SQL
from gaugeflow.session import new_path
from gaugeflow.sinks.folders import written_apart, written_outputs
from gaugeflow.tables import read_table


def _readings(spark, root):
    return read_table(spark, root, "level_readings")


def lateness_audit(spark: SparkSession, root: str, delay_ms: int = 5_000) -> DataFrame:
    """Every reading with the stream-wide watermark it met (5 s delay), whether it was late and by how much."""
    return lateness.lateness_audit(_readings(spark, root), delay_ms)


LATENESS_AUDIT_SQL = f"""
WITH o AS (SELECT seq, sensor_id, ts, {watermark_before(5000)} AS watermark FROM level_readings)
SELECT seq, sensor_id, ts, watermark, coalesce(ts <= watermark, false) AS late,
       CASE WHEN ts <= watermark THEN watermark - ts ELSE 0 END AS behind_ms FROM o
"""


def window_event_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor 10 s window counts and sums of the rows that arrived before their window fired (no disorder allowed)."""
    return lateness.window_drop_late(_readings(spark, root), 10_000, 0)


def window_event_bounded(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor 10 s window counts and sums with 3 s of tolerated disorder; rows for fired windows are dropped."""
    return lateness.window_drop_late(_readings(spark, root), 10_000, 3_000)


def _drop_late_sql(delay: int) -> str:
    return f"""
WITH o AS (SELECT sensor_id, ts, vc, {floor_to('ts', 10000)} AS s, {watermark_before(delay)} AS wm FROM level_readings)
SELECT sensor_id, s AS window_start, s + 10000 AS window_end, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM o WHERE wm IS NULL OR wm < s + 10000 - 1 GROUP BY 1, 2
"""


WINDOW_EVENT_MONOTONIC_SQL = _drop_late_sql(0)
WINDOW_EVENT_BOUNDED_SQL = _drop_late_sql(3000)


def allowed_lateness_firings(spark: SparkSession, root: str) -> DataFrame:
    """Every firing of every per-sensor 10 s window: on time, then again for each late row within 5 s of lateness."""
    out = lateness.allowed_lateness_firings(_readings(spark, root))
    return out.select("sensor_id", "window_start", "window_end", "firing", "cnt", "sum_vc")


ALLOWED_LATENESS_FIRINGS_SQL = f"""
WITH o AS (SELECT sensor_id, seq, pt, ts, vc, {floor_to('ts', 10000)} AS s, {watermark_before(3000)} AS wm FROM level_readings),
a AS (SELECT *, wm IS NULL OR wm < s + 9999 AS on_time FROM o WHERE wm IS NULL OR wm < s + 9999 + 5000),
f AS (SELECT sensor_id, s, count(*) AS on_cnt, sum(vc) AS on_sum FROM a WHERE on_time GROUP BY 1, 2),
l AS (SELECT sensor_id, s, row_number() OVER (PARTITION BY sensor_id, s ORDER BY pt, seq) AS k,
             sum(vc) OVER (PARTITION BY sensor_id, s ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS late_sum
      FROM a WHERE NOT on_time)
SELECT sensor_id, s AS window_start, s + 10000 AS window_end, 0 AS firing, on_cnt AS cnt, CAST(on_sum AS BIGINT) AS sum_vc FROM f
UNION ALL
SELECT l.sensor_id, l.s, l.s + 10000, CAST(CASE WHEN f.on_cnt IS NULL THEN 0 ELSE 1 END + l.k - 1 AS INTEGER),
       coalesce(f.on_cnt, 0) + l.k,
       CAST(CASE WHEN f.on_sum IS NULL AND l.late_sum IS NULL THEN NULL ELSE coalesce(f.on_sum, 0) + coalesce(l.late_sum, 0) END AS BIGINT)
FROM l LEFT JOIN f ON f.sensor_id = l.sensor_id AND f.s = l.s
"""


def late_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Readings that reached their window after it closed, with the window start and the watermark they met.

    One job writes them and the readings that were in time as two outputs.
    """
    return written_outputs(split_by_lateness(spark, root), "lateness", "route").where("route = 'late'").drop("route")


LATE_SIDE_OUTPUT_SQL = f"""
WITH o AS (SELECT seq, sensor_id, ts, vc, {floor_to('ts', 10000)} AS window_start, {watermark_before(3000)} AS watermark FROM level_readings)
SELECT * FROM o WHERE watermark >= window_start + 10000 - 1 + 5000
"""


def window_concat_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 5 s window, the kept rows' event times joined in arrival order (3 s delay, 5 s lateness)."""
    return lateness.window_concat(_readings(spark, root))


WINDOW_CONCAT_LATENESS_SQL = f"""
WITH o AS (SELECT sensor_id, seq, pt, ts, {floor_to('ts', 5000)} AS s, {watermark_before(3000)} AS wm FROM level_readings)
SELECT sensor_id, s AS window_start, s + 5000 AS window_end, string_agg(CAST(ts AS VARCHAR), ' - ' ORDER BY pt, seq) AS value
FROM o WHERE wm IS NULL OR wm < s + 5000 - 1 + 5000 GROUP BY 1, 2
"""


def lines_window_event_bounded(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Whole job from raw lines: parse, quarantine rejects, watermark with 3 s delay, 10 s window sums."""
    lines = read_table(spark, root, "reading_lines")
    parsed = records.parse_lines(lines, keep=("line_id", "received_at"))
    accepted = records.accepted_readings(parsed)
    sums = lateness.window_drop_late(accepted, 10_000, 3_000, time_col="received_at", tie_col="line_id")
    return written_apart(sums, records.rejected_lines(parsed), folder or new_path(spark, "line-windows"))


LINES_WINDOW_EVENT_BOUNDED_SQL = f"""
WITH p AS (SELECT line_id, received_at, {parse_fields('line')} FROM reading_lines),
a AS (SELECT * FROM p WHERE accepted),
o AS (SELECT sensor_id, ts, vc, {floor_to('ts', 10000)} AS s, {watermark_before(3000, order='received_at, line_id')} AS wm FROM a)
SELECT sensor_id, s AS window_start, s + 10000 AS window_end, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM o WHERE wm IS NULL OR wm < s + 10000 - 1 GROUP BY 1, 2
"""


def timer_event(spark: SparkSession, root: str, delay_ms: int = 10_000) -> DataFrame:
    """Per sensor and due time ts + 10 s, the reading at which the watermark first reached it (null: end of input)."""
    return timers.event_timers(_readings(spark, root), delay_ms)


TIMER_EVENT_SQL = """
WITH o AS (SELECT sensor_id, seq, pt, ts, max(ts) OVER (ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS m,
                  row_number() OVER (ORDER BY pt, seq) AS pos FROM level_readings),
t AS (SELECT sensor_id, ts + 10000 AS due, min(pos) AS first_pos FROM o GROUP BY 1, 2)
SELECT t.sensor_id, t.due,
       (SELECT arg_min(o.seq, o.pos) FROM o WHERE o.pos >= t.first_pos AND o.m - 1 >= t.due) AS fired_seq
FROM t
"""


def timer_processing(spark: SparkSession, root: str, delay_seconds: int = 10) -> DataFrame:
    """Distinct processing-time timers (sensor, pt + 10 s); each fires once."""
    return timers.processing_timers(_readings(spark, root), delay_seconds)


TIMER_PROCESSING_SQL = "SELECT DISTINCT sensor_id, timezone('UTC', pt) + INTERVAL 10 SECOND AS due FROM level_readings"


def split_by_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Main and late outputs of one job as a ``route`` column (late: window closed beyond the lateness)."""
    return lateness.split_by_lateness(_readings(spark, root)).select("route", "seq", "sensor_id", "ts", "vc", "window_start", "watermark")


def correct_live_windows(spark: SparkSession, root: str, size_ms: int = 10_000, delay_ms: int = 3_000) -> DataFrame:
    """The 10 s windows that a live feed reported wrongly because of late or replayed readings, with their right values."""
    return lateness.misreported_windows(read_table(spark, root, "live_readings"), size_ms, delay_ms)


CORRECT_LIVE_WINDOWS_SQL = f"""
WITH {MARKS_SQL},
r AS (SELECT sensor_id, {floor_to('ts', 10000)} AS window_start, seq, vc, met - 3000 AS mark FROM live_readings JOIN marks USING (batch_no)),
l AS (SELECT sensor_id, window_start, count(*) AS live_cnt, CAST(sum(vc) AS BIGINT) AS live_sum
      FROM r WHERE mark IS NULL OR mark < window_start + 9999 GROUP BY ALL),
a AS (SELECT sensor_id, window_start, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
      FROM (SELECT DISTINCT sensor_id, window_start, seq, vc FROM r) GROUP BY ALL)
SELECT sensor_id, window_start, coalesce(live_cnt, 0) AS live_cnt, live_sum, cnt, sum_vc FROM a LEFT JOIN l USING (sensor_id, window_start)
WHERE cnt <> coalesce(live_cnt, 0) OR sum_vc IS DISTINCT FROM live_sum
"""
