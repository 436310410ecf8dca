"""Join jobs: employee/department streams, control thresholds and the site table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import alerts, joins
from gaugeflow.plans.sqlparts import floor_to
from gaugeflow.tables import read_table


def _staff(spark, root):
    return read_table(spark, root, "emp_events"), read_table(spark, root, "dept_events")


def join_inner_history(spark: SparkSession, root: str) -> DataFrame:
    """Every employee/department pair with equal deptno over all history (bag semantics)."""
    return joins.join_inner_history(*_staff(spark, root))


JOIN_INNER_HISTORY_SQL = """
SELECT e.empno, e.ename, e.deptno, e.ts AS emp_ts, d.dname, d.ts AS dept_ts
FROM emp_events e JOIN dept_events d ON e.deptno = d.deptno
"""


def join_tumbling_window(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Employee/department pairs of one department in the same 10 s event-time window."""
    return joins.join_tumbling_window(*_staff(spark, root), size_ms)


JOIN_TUMBLING_WINDOW_SQL = f"""
SELECT {floor_to('e.ts', 10000)} AS window_start, {floor_to('e.ts', 10000)} + 10000 AS window_end,
       e.deptno, e.empno, e.ts AS emp_ts, d.dname, d.ts AS dept_ts
FROM emp_events e JOIN dept_events d ON e.deptno = d.deptno AND {floor_to('e.ts', 10000)} = {floor_to('d.ts', 10000)}
"""


def join_sliding_window(spark: SparkSession, root: str, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Employee/department pairs of one department, once per 10 s / 5 s sliding window holding both."""
    return joins.join_sliding_window(*_staff(spark, root), size_ms, slide_ms)


JOIN_SLIDING_WINDOW_SQL = f"""
WITH e AS (SELECT *, {floor_to('ts', 5000)} - k * 5000 AS s FROM emp_events, range(0, 2) AS r(k) WHERE deptno IS NOT NULL),
d AS (SELECT *, {floor_to('ts', 5000)} - k * 5000 AS s FROM dept_events, range(0, 2) AS r(k) WHERE deptno IS NOT NULL)
SELECT e.s AS window_start, e.s + 10000 AS window_end, e.deptno, e.empno, e.ts AS emp_ts, d.dname, d.ts AS dept_ts
FROM e JOIN d ON e.deptno = d.deptno AND e.s = d.s
"""


def join_session_window(spark: SparkSession, root: str, gap_ms: int = 10_000) -> DataFrame:
    """Employee/department pairs in the same activity session of a department, sessions formed over both streams."""
    return joins.join_session_window(*_staff(spark, root), gap_ms)


EVENT_SESSIONS_SQL = """
WITH u AS (SELECT deptno, ts, 0 AS side, empno, ename, NULL AS dname FROM emp_events WHERE deptno IS NOT NULL
           UNION ALL SELECT deptno, ts, 1, NULL, NULL, dname FROM dept_events WHERE deptno IS NOT NULL),
o AS (SELECT *, lag(ts) OVER (PARTITION BY deptno ORDER BY ts, side) AS prev FROM u),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 10000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY deptno ORDER BY ts, side ROWS UNBOUNDED PRECEDING) AS sid FROM o),
s AS (SELECT deptno, sid, min(ts) AS session_start, max(ts) + 10000 AS session_end FROM f GROUP BY 1, 2)
"""

JOIN_SESSION_WINDOW_SQL = f"""{EVENT_SESSIONS_SQL}
SELECT s.session_start, s.session_end, s.deptno, a.empno, a.ts AS emp_ts, b.dname, b.ts AS dept_ts
FROM s JOIN f a ON a.deptno = s.deptno AND a.sid = s.sid AND a.side = 0
       JOIN f b ON b.deptno = s.deptno AND b.sid = s.sid AND b.side = 1
"""


def join_interval(spark: SparkSession, root: str, lower_ms: int = -5_000, upper_ms: int = 5_000) -> DataFrame:
    """Each employee event with the department events of its department within 5 s either way (inclusive)."""
    return joins.join_interval(*_staff(spark, root), lower_ms, upper_ms)


JOIN_INTERVAL_SQL = """
SELECT {'empno': e.empno, 'ename': e.ename, 'deptno': e.deptno, 'ts': e.ts} AS emp,
       {'deptno': d.deptno, 'dname': d.dname, 'ts': d.ts} AS dept
FROM emp_events e JOIN dept_events d ON e.deptno = d.deptno AND d.ts BETWEEN e.ts - 5000 AND e.ts + 5000
"""


def dynamic_threshold_alert(spark: SparkSession, root: str) -> DataFrame:
    """Readings above the latest valid threshold command entered at or before their arrival (0 before any)."""
    return alerts.dynamic_threshold_alert(read_table(spark, root, "level_readings"), read_table(spark, root, "level_thresholds"))


DYNAMIC_THRESHOLD_ALERT_SQL = """
WITH c AS (SELECT ctl_id, entered_at, CAST(command AS INTEGER) AS n FROM level_thresholds
           WHERE regexp_full_match(command, '[+-]?[0-9]+') AND TRY_CAST(command AS INTEGER) IS NOT NULL),
r AS (SELECT l.seq, l.sensor_id, l.ts, l.vc,
             (SELECT arg_max({'n': c.n, 'id': c.ctl_id}, {'t': c.entered_at, 'id': c.ctl_id}) FROM c WHERE c.entered_at <= l.pt) AS ctl
      FROM level_readings l)
SELECT seq, sensor_id, ts, vc, coalesce(ctl.n, 0) AS threshold, ctl.id AS ctl_id FROM r
WHERE vc IS NOT NULL AND vc > coalesce(ctl.n, 0)
"""


def join_broadcast_sites(spark: SparkSession, root: str) -> DataFrame:
    """Readings enriched with their site row; the small site table is copied to every task after a size check."""
    return alerts.join_sites(read_table(spark, root, "level_readings"), read_table(spark, root, "sensor_sites"))


JOIN_BROADCAST_SITES_SQL = """
SELECT r.seq, r.sensor_id, r.ts, r.vc, s.site_name, s.basin, s.alert_level
FROM level_readings r JOIN sensor_sites s ON r.sensor_id = s.sensor_id
"""


def site_level_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Readings above their site's alert level."""
    return alerts.site_level_alerts(read_table(spark, root, "level_readings"), read_table(spark, root, "sensor_sites"))


SITE_LEVEL_ALERTS_SQL = """
SELECT r.seq, r.sensor_id, r.ts, r.vc, s.alert_level, s.site_name
FROM level_readings r JOIN sensor_sites s ON r.sensor_id = s.sensor_id
WHERE r.vc IS NOT NULL AND s.alert_level IS NOT NULL AND r.vc > s.alert_level
"""


def site_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Flood episodes: when a site's level rose above its alert level, until when it stayed there, and its peak."""
    return alerts.alert_episodes(read_table(spark, root, "level_readings"), read_table(spark, root, "sensor_sites"))


SITE_ALERT_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, site_name, alert_level FROM level_readings JOIN sensor_sites USING (sensor_id)
           WHERE vc IS NOT NULL AND alert_level IS NOT NULL),
e AS (SELECT *, count(*) FILTER (vc <= alert_level) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS episode FROM r)
SELECT sensor_id, arg_min(seq, {'ts': ts, 'seq': seq}) AS first_seq, site_name, alert_level, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS cnt, max(vc) AS peak_vc
FROM e WHERE vc > alert_level GROUP BY sensor_id, site_name, alert_level, episode
"""
