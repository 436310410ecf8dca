"""Live-stream jobs run over a replayable file stream of the tables until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.ranking import ranked_windows
from gaugeflow.operators.running import arrival_order
from gaugeflow.operators.scan import count_rows, highest, lowest, total
from gaugeflow.plans.joins import EVENT_SESSIONS_SQL
from gaugeflow.plans.running import BASELINES_SQL
from gaugeflow.plans.sqlparts import floor_to, parse_fields
from gaugeflow.session import folder_names, new_output_folder, new_path
from gaugeflow.streaming import jobs
from gaugeflow.streaming.alerts import start_expiring_jump_alerts, start_jump_alerts, start_topic_alerts
from gaugeflow.streaming.deliveries import start_lateness_windows, start_ranked_windows, start_sessions, start_silence_alarms, start_timers
from gaugeflow.streaming.history import start_history_join
from gaugeflow.streaming.running import newest_state, start_count_windows, start_running, start_running_ranks
from gaugeflow.streaming.sessions import EVENT, placed_events, session_pairs, start_session_join
from gaugeflow.tables import stream_table


def run_to_end(spark: SparkSession, stream: DataFrame, purpose: str, mode: str = "append") -> DataFrame:
    """Process all that a stream's source holds now, and return what was written."""
    base = new_output_folder(spark, purpose)
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    query = jobs.write_batches(stream, out, checkpoint, mode=mode, trigger={"availableNow": True})
    query.awaitTermination()
    return jobs.read_batches(spark, out, stream.schema)


def stream_window_event_append(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor 10 s window sums with a 3 s watermark, each window written once when it closes.

    Windows still open when the input ends are not written, as on a live stream.
    """
    readings = stream_table(spark, root, "level_readings")
    return run_to_end(spark, jobs.window_sums_stream(readings), "window-append")


def stream_interval_join_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """The employee/department interval join on two live streams, with state bounded by watermarks."""
    emp = stream_table(spark, root, "emp_events")
    dept = stream_table(spark, root, "dept_events")
    return run_to_end(spark, jobs.interval_join_stream(emp, dept), "interval-join")


def stream_running_levels(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """After each reading, the sum, mean, minimum and maximum level of its sensor so far.

    Called again with the same ``folder``, the stream goes on from the saved totals with new files.
    """
    folder = folder or new_path(spark, "running-levels")
    vc = F.col("vc")
    specs = {"n": count_rows(), "sum_vc": total(vc.cast("long")), "levels": total(F.when(vc.isNotNull(), 1)), "min_vc": lowest(vc), "max_vc": highest(vc)}
    start_running(stream_table(spark, root, "level_readings"), "sensor_id", arrival_order(), "pt", specs, folder, {"availableNow": True}).awaitTermination()
    rows = jobs.read_batches(spark, f"{folder}/rows", "sensor_id string, n long, seq long, sum_vc long, levels long, min_vc int, max_vc int")
    mean = (F.col("sum_vc") / F.col("levels")).alias("avg_vc")
    return rows.select("sensor_id", "n", "seq", F.coalesce("sum_vc", F.lit(0)).cast("long").alias("sum_vc"), mean, "min_vc", "max_vc")


STREAM_RUNNING_LEVELS_SQL = """
SELECT sensor_id, row_number() OVER w AS n, seq, CAST(coalesce(sum(vc) OVER w, 0) AS BIGINT) AS sum_vc,
       avg(vc) OVER w AS avg_vc, min(vc) OVER w AS min_vc, max(vc) OVER w AS max_vc
FROM level_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING)
"""


def stream_join_window(spark: SparkSession, root: str) -> DataFrame:
    """Employees and departments that meet in a 10 s event-time window, joined on two live streams."""
    emp, dept = stream_table(spark, root, "emp_events"), stream_table(spark, root, "dept_events")
    return run_to_end(spark, jobs.window_join_stream(emp, dept), "window-join")


STREAM_JOIN_WINDOW_SQL = f"""
SELECT {floor_to('e.ts', 10000)} AS window_start, {floor_to('e.ts', 10000)} + 10000 AS window_end,
       e.deptno, empno, ename, e.ts AS emp_ts, dname, d.ts AS dept_ts
FROM emp_events e JOIN dept_events d ON e.deptno = d.deptno AND {floor_to('e.ts', 10000)} = {floor_to('d.ts', 10000)}
"""


def stream_count_window(spark: SparkSession, root: str, size: int = 10, slide: int = 2, folder: str | None = None) -> DataFrame:
    """At every second reading of a sensor, its last 10: their number, sum and first reading.

    Called again with the same ``folder``, the stream goes on with the windows that were open.
    """
    folder = folder or new_path(spark, "count-windows")
    start_count_windows(stream_table(spark, root, "level_readings"), size, slide, folder, {"availableNow": True}).awaitTermination()
    return jobs.read_batches(spark, f"{folder}/windows", "sensor_id string, n long, cnt long, sum_vc long, first_seq long, first_ts long, first_vc int")


STREAM_COUNT_WINDOW_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY pt, seq) AS n FROM level_readings)
SELECT sensor_id, n, count(*) OVER w AS cnt, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc,
       first_value(seq) OVER w AS first_seq, first_value(ts) OVER w AS first_ts, first_value(vc) OVER w AS first_vc
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY n ROWS 9 PRECEDING) QUALIFY n % 2 = 0
"""


def stream_running_ranks(spark: SparkSession, root: str, k: int = 3, folder: str | None = None) -> DataFrame:
    """After each reading, its sensor's three highest levels, level histogram, and readings of lowest and highest level so far.

    Called again with the same ``folder``, the stream goes on from the saved levels.
    """
    folder = folder or new_path(spark, "running-ranks")
    start_running_ranks(stream_table(spark, root, "level_readings"), k, folder, {"availableNow": True}).awaitTermination()
    columns = "sensor_id string, n long, top array<int>, hist map<int,long>"
    return jobs.read_batches(spark, f"{folder}/rows", f"{columns}, min_seq long, min_ts long, min_vc int, max_seq long, max_ts long, max_vc int")


STREAM_RUNNING_RANKS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY pt, seq) AS n FROM level_readings),
a AS (SELECT sensor_id, n, list(vc) FILTER (vc IS NOT NULL) OVER w AS levels,
             min({'vc': vc, 'n': n, 'seq': seq, 'ts': ts}) FILTER (vc IS NOT NULL) OVER w AS lo,
             max({'vc': vc, 'n': -n, 'seq': seq, 'ts': ts}) FILTER (vc IS NOT NULL) OVER w AS hi
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY n ROWS UNBOUNDED PRECEDING))
SELECT sensor_id, n, coalesce(list_reverse_sort(levels)[1:3], []) AS top, coalesce(list_histogram(levels), MAP {}) AS hist,
       lo.seq AS min_seq, lo.ts AS min_ts, lo.vc AS min_vc, hi.seq AS max_seq, hi.ts AS max_ts, hi.vc AS max_vc
FROM a
"""

# The watermark that each delivery of the live feed meets, less the allowed disorder, and the one after it.
MARKS_SQL = """
marks AS (SELECT batch_no, max(max(ts)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS met,
                 max(max(ts)) OVER (ORDER BY batch_no) - 1 AS after FROM live_readings GROUP BY batch_no)"""


def stream_topn_event_window(spark: SparkSession, root: str, size_ms: int = 10_000, slide_ms: int = 5_000, n: int = 2, folder: str | None = None) -> DataFrame:
    """The two most frequent levels of each 10 s window sliding every 5 s, written once the window closes.

    Windows that are open at the end of the input follow from their counts so far, and stay open for a later
    call with the same ``folder``.
    """
    folder = folder or new_path(spark, "ranked-windows")
    start_ranked_windows(stream_table(spark, root, "live_readings"), size_ms, slide_ms, folder, {"availableNow": True}).awaitTermination()
    columns = "window_start long, vc int, cnt long"
    counts = jobs.read_batches(spark, f"{folder}/closed", columns).unionByName(newest_state(spark, f"{folder}/open", columns))
    return ranked_windows(counts, size_ms, n)


STREAM_TOPN_EVENT_WINDOW_SQL = f"""
WITH {MARKS_SQL},
r AS (SELECT {floor_to('ts', 5000)} - k * 5000 AS window_start, vc, met FROM live_readings JOIN marks USING (batch_no), range(0, 2) AS s(k)),
c AS (SELECT window_start, vc, count(*) AS cnt FROM r WHERE vc IS NOT NULL AND (met IS NULL OR met < window_start + 9999) GROUP BY ALL)
SELECT window_start, window_start + 10000 AS window_end, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, vc) AS rnk, vc, cnt
FROM c QUALIFY rnk <= 2
"""


def timer_event_stream(spark: SparkSession, root: str, wait_ms: int = 10_000, folder: str | None = None) -> DataFrame:
    """A callback per sensor 10 s of event time after each reading, after the delivery that takes the watermark there.

    Timers still waiting at the end of the input are returned with the last delivery and no watermark; a later
    call with the same ``folder`` goes on waiting for them.
    """
    folder = folder or new_path(spark, "timers")
    start_timers(stream_table(spark, root, "live_readings"), wait_ms, folder, {"availableNow": True}).awaitTermination()
    fired = jobs.read_batches(spark, f"{folder}/fired", "sensor_id string, due long, batch_no long, watermark long")
    last = newest_state(spark, f"{folder}/feed", "batch_no long")
    waiting = newest_state(spark, f"{folder}/waiting", "sensor_id string, due long").join(F.broadcast(last))
    return fired.unionByName(waiting, allowMissingColumns=True)


TIMER_EVENT_STREAM_SQL = f"""
WITH {MARKS_SQL},
t AS (SELECT DISTINCT sensor_id, ts + 10000 AS due, batch_no AS set_in FROM live_readings),
f AS (SELECT sensor_id, due, set_in, min(m.batch_no) AS batch_no FROM t LEFT JOIN marks m ON m.batch_no >= set_in AND m.after >= due GROUP BY ALL)
SELECT DISTINCT sensor_id, due, coalesce(f.batch_no, (SELECT max(batch_no) FROM marks)) AS batch_no, after AS watermark
FROM f LEFT JOIN marks ON marks.batch_no = f.batch_no
"""


def stream_allowed_lateness(
    spark: SparkSession, root: str, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000, folder: str | None = None
) -> DataFrame:
    """Per-sensor 10 s windows that fire again for rows up to 5 s late; rows later than that go to an output of their own.

    Windows that have not fired by the end of the input are returned with their totals so far, and stay open for
    a later call with the same ``folder``.
    """
    folder = folder or new_path(spark, "lateness-windows")
    readings = stream_table(spark, root, "live_readings")
    start_lateness_windows(readings, size_ms, delay_ms, lateness_ms, folder, {"availableNow": True}).awaitTermination()
    window, totals = "sensor_id string, window_start long", "cnt long, sum_vc long"
    main = jobs.read_batches(spark, f"{folder}/main", f"{window}, firing long, {totals}")
    unfired = newest_state(spark, f"{folder}/windows", f"{window}, {totals}, firings long").where("firings = 0").withColumnRenamed("firings", "firing")
    late = jobs.read_batches(spark, f"{folder}/late", f"{window}, seq long").withColumn("route", F.lit("late"))
    rows = main.unionByName(unfired).withColumn("route", F.lit("main")).unionByName(late, allowMissingColumns=True)
    end = (F.col("window_start") + size_ms).alias("window_end")
    return rows.select("route", "sensor_id", "window_start", end, F.col("firing").cast("int").alias("firing"), "cnt", "sum_vc", "seq")


STREAM_ALLOWED_LATENESS_SQL = f"""
WITH {MARKS_SQL},
r AS (SELECT *, {floor_to('ts', 10000)} AS window_start, coalesce(met - 3000, -1) AS wm FROM live_readings JOIN marks USING (batch_no)),
a AS (SELECT *, wm >= window_start + 9999 AS again FROM r WHERE wm < window_start + 14999),
c AS (SELECT *, count(*) OVER w AS cnt, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc, bool_or(NOT again) OVER (PARTITION BY sensor_id, window_start) AS fired,
             count(*) FILTER (again) OVER w AS nth, lead(again) OVER (PARTITION BY sensor_id, window_start ORDER BY batch_no, seq) AS next
      FROM a WINDOW w AS (PARTITION BY sensor_id, window_start ORDER BY batch_no, seq ROWS UNBOUNDED PRECEDING))
SELECT 'main' AS route, sensor_id, window_start, window_start + 10000 AS window_end,
       CASE WHEN again AND NOT fired THEN nth - 1 ELSE nth END AS firing, cnt, sum_vc, NULL AS seq
FROM c WHERE again OR next IS NULL OR next
UNION ALL
SELECT 'late', sensor_id, window_start, window_start + 10000, NULL, NULL, NULL, seq FROM r WHERE wm >= window_start + 14999
"""


def topic_threshold_alerts(spark: SparkSession, root: str, topic: str = "water-levels", folder: str | None = None) -> DataFrame:
    """Records of a topic whose level exceeds the threshold that operators had last set when they were produced.

    Called again with the same ``folder``, both streams go on where they stopped.
    """
    folder = folder or new_path(spark, "topic-alerts")
    topic_records, controls = stream_table(spark, root, "sensor_topic"), stream_table(spark, root, "level_thresholds")
    start_topic_alerts(topic_records, controls, topic, folder, {"availableNow": True}).awaitTermination()
    columns = "partition int, offset long, sensor_id string, ts long, vc int, threshold int, ctl_id long"
    return jobs.read_batches(spark, f"{folder}/alerts", columns).unionByName(newest_state(spark, f"{folder}/recent", columns))


TOPIC_THRESHOLD_ALERTS_SQL = f"""
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp" AS made_at, decode(value) AS v FROM sensor_topic WHERE topic = 'water-levels'),
r AS (SELECT "partition", "offset", made_at, {parse_fields('v')} FROM d),
c AS (SELECT ctl_id, entered_at, CAST(command AS INTEGER) AS n FROM level_thresholds
      WHERE regexp_full_match(command, '[+-]?[0-9]+') AND TRY_CAST(command AS INTEGER) IS NOT NULL),
m AS (SELECT r.*, (SELECT arg_max({{'n': c.n, 'id': c.ctl_id}}, {{'t': c.entered_at, 'id': c.ctl_id}}) FROM c WHERE c.entered_at <= r.made_at) AS ctl
      FROM r WHERE accepted)
SELECT "partition", "offset", sensor_id, ts, vc, coalesce(ctl.n, 0) AS threshold, ctl.id AS ctl_id FROM m WHERE vc > coalesce(ctl.n, 0)
"""


def stream_session_window(spark: SparkSession, root: str, gap_ms: int = 10_000, delay_ms: int = 3_000, folder: str | None = None) -> DataFrame:
    """Sessions of each sensor on a live feed, which grow and merge as late readings arrive, each reported once.

    Sessions still open at the end of the input are returned too, and stay open for a later call with the same
    ``folder``.
    """
    folder = folder or new_path(spark, "sessions")
    start_sessions(stream_table(spark, root, "live_readings"), gap_ms, delay_ms, folder, {"availableNow": True}).awaitTermination()
    columns = "sensor_id string, start long, last long, cnt long, sum_vc long"
    sessions = jobs.read_batches(spark, f"{folder}/closed", columns).unionByName(newest_state(spark, f"{folder}/open", columns))
    return sessions.select("sensor_id", F.col("start").alias("session_start"), (F.col("last") + gap_ms).alias("session_end"), "cnt", "sum_vc")


def silent_sensor_alarm(spark: SparkSession, root: str, wait_ms: int = 10_000, folder: str | None = None) -> DataFrame:
    """An alarm for each sensor that sends nothing newer for 10 s of event time.

    Timers still waiting at the end of the input are returned with the last delivery and no watermark; a later call
    with the same ``folder`` goes on waiting for them.
    """
    folder = folder or new_path(spark, "alarms")
    start_silence_alarms(stream_table(spark, root, "live_readings"), wait_ms, folder, {"availableNow": True}).awaitTermination()
    fired = jobs.read_batches(spark, f"{folder}/fired", "sensor_id string, last_ts long, due long, batch_no long, watermark long")
    waiting = newest_state(spark, f"{folder}/sensors", "sensor_id string, last_ts long, waiting boolean").where("waiting")
    numbers = [int(name.removeprefix("batch=")) for name in folder_names(spark, f"{folder}/feed") if name.startswith("batch=")]
    last = F.lit(max(numbers, default=None)).cast("long").alias("batch_no")
    return fired.unionByName(waiting.select("sensor_id", "last_ts", (F.col("last_ts") + wait_ms).alias("due"), last), allowMissingColumns=True)


SILENT_SENSOR_ALARM_SQL = f"""
WITH {MARKS_SQL},
b AS (SELECT sensor_id, batch_no, max(ts) AS last_ts FROM live_readings GROUP BY ALL),
r AS (SELECT *, max(last_ts) OVER (PARTITION BY sensor_id ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM b QUALIFY earlier IS NULL OR last_ts > earlier),
s AS (SELECT *, lead(batch_no) OVER (PARTITION BY sensor_id ORDER BY batch_no) AS withdrawn FROM r),
f AS (SELECT sensor_id, last_ts, withdrawn, min(m.batch_no) AS fired FROM s LEFT JOIN marks m ON m.batch_no >= s.batch_no AND m.after >= last_ts + 10000 GROUP BY ALL)
SELECT sensor_id, last_ts, last_ts + 10000 AS due, coalesce(fired, (SELECT max(batch_no) FROM marks)) AS batch_no, after AS watermark
FROM f LEFT JOIN marks ON marks.batch_no = fired WHERE withdrawn IS NULL OR fired < withdrawn
"""


def dynamic_jump_alert(spark: SparkSession, root: str, limit: int = 10, folder: str | None = None) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more than the limit that operators had set last.

    Called again with the same ``folder``, both streams go on where they stopped.
    """
    folder = folder or new_path(spark, "jump-alerts")
    readings, controls = stream_table(spark, root, "level_readings"), stream_table(spark, root, "level_thresholds")
    start_jump_alerts(readings, controls, limit, folder, {"availableNow": True}).awaitTermination()
    columns = "sensor_id string, n long, seq long, vc int, prev_vc int, limit_vc int, ctl_id long"
    return jobs.read_batches(spark, f"{folder}/alerts", columns).unionByName(newest_state(spark, f"{folder}/recent", columns))


DYNAMIC_JUMP_ALERT_SQL = """
WITH o AS (SELECT sensor_id, seq, vc, pt, row_number() OVER w AS n, coalesce(last_value(vc IGNORE NULLS) OVER b, 0) AS prev_vc FROM level_readings
           WINDOW w AS (PARTITION BY sensor_id ORDER BY pt, seq), b AS (PARTITION BY sensor_id ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT ctl_id, entered_at, CAST(command AS INTEGER) AS n FROM level_thresholds
      WHERE regexp_full_match(command, '[+-]?[0-9]+') AND TRY_CAST(command AS INTEGER) IS NOT NULL),
m AS (SELECT o.*, (SELECT arg_max({'n': c.n, 'id': c.ctl_id}, {'t': c.entered_at, 'id': c.ctl_id}) FROM c WHERE c.entered_at <= o.pt) AS ctl FROM o)
SELECT sensor_id, n, seq, vc, prev_vc, coalesce(ctl.n, 10) AS limit_vc, ctl.id AS ctl_id FROM m
WHERE abs(CAST(vc AS BIGINT) - prev_vc) > coalesce(ctl.n, 10)
"""


def stream_jump_alert_ttl(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Jumps by more than 10 against the sensor's latest level under 30, which expires after 10 s.

    Called again with the same ``folder``, the stream goes on from the baselines that are still alive.
    """
    folder = folder or new_path(spark, "expiring-alerts")
    start_expiring_jump_alerts(stream_table(spark, root, "level_readings"), 10, 30, 10, folder, {"availableNow": True}).awaitTermination()
    return jobs.read_batches(spark, f"{folder}/alerts", "sensor_id string, seq long, pt timestamp, vc int, baseline int")


STREAM_JUMP_ALERT_TTL_SQL = f"{BASELINES_SQL} SELECT sensor_id, seq, pt, vc, baseline FROM t WHERE vc IS NOT NULL AND abs(vc - baseline) > 10"


def stream_join_session(spark: SparkSession, root: str, gap_ms: int = 10_000, folder: str | None = None) -> DataFrame:
    """Employees and departments that meet in an activity session of the department, joined on two live streams.

    Sessions still open at the end of the input are joined too, and stay open for a later call with the same ``folder``.
    """
    folder = folder or new_path(spark, "session-join")
    emp, dept = stream_table(spark, root, "emp_events"), stream_table(spark, root, "dept_events")
    start_session_join(emp, dept, gap_ms, folder, {"availableNow": True}).awaitTermination()
    still_open = newest_state(spark, f"{folder}/open", "is_emp boolean, deptno long, ts long, empno long, ename string, dname string").select(EVENT)
    rest = session_pairs(placed_events(still_open, gap_ms))
    columns = "session_start long, session_end long, deptno long, empno long, ename string, emp_ts long, dname string, dept_ts long"
    return jobs.read_batches(spark, f"{folder}/pairs", columns).unionByName(rest)


STREAM_JOIN_SESSION_SQL = f"""{EVENT_SESSIONS_SQL}
SELECT s.session_start, s.session_end, s.deptno, a.empno, a.ename, a.ts AS emp_ts, b.dname, b.ts AS dept_ts
FROM s JOIN f a ON a.deptno = s.deptno AND a.sid = s.sid AND a.side = 0
       JOIN f b ON b.deptno = s.deptno AND b.sid = s.sid AND b.side = 1
"""


def stream_join_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Employees and departments with equal numbers, whatever their times, joined on two live streams.

    Called again with the same ``folder``, new files are joined with all rows before them.
    """
    folder = folder or new_path(spark, "history-join")
    emp, dept = stream_table(spark, root, "emp_events"), stream_table(spark, root, "dept_events")
    start_history_join(emp, dept, folder, {"availableNow": True}).awaitTermination()
    pairs = jobs.read_batches(spark, f"{folder}/pairs", "deptno long, empno long, ename string, emp_ts long, dname string, dept_ts long")
    return pairs.select("deptno", "empno", "ename", "emp_ts", "dname", "dept_ts")


STREAM_JOIN_HISTORY_SQL = """
SELECT deptno, empno, ename, e.ts AS emp_ts, dname, d.ts AS dept_ts FROM emp_events e JOIN dept_events d USING (deptno)
"""
