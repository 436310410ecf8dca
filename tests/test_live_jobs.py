"""Jobs on live feeds: any cut into batches, late rows, repeats and restarts give the rows of a plain replay."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.joins import dealt_join
from gaugeflow.plans import streams
from gaugeflow.streaming.history import start_history_join
from gaugeflow.streaming.jobs import read_batches
from gaugeflow.tables import read_table, stream_table
from tests.compare import assert_same, duckdb_over


def replayed_sessions(rows: list, gap: int, delay: int) -> tuple[list[tuple], list[tuple]]:
    """Sessions and late rows, delivery by delivery, from all rows of every open session."""
    deliveries, opened, closed, late, newest = defaultdict(list), [], [], [], None
    for r in rows:
        deliveries[r.batch_no].append(r)
    for _, new in sorted(deliveries.items()):
        mark = float("-inf") if newest is None else newest - delay - 1
        closed += [s for s in opened if s[-1].ts + gap - 1 <= mark]
        pool = new + [r for s in opened if s[-1].ts + gap - 1 > mark for r in s]
        newest = max([r.ts for r in new] + ([] if newest is None else [newest]))
        opened = []
        for r in sorted(pool, key=lambda r: (r.sensor_id, r.ts)):
            if opened and opened[-1][-1].sensor_id == r.sensor_id and r.ts - opened[-1][-1].ts <= gap:
                opened[-1].append(r)
            else:
                opened.append([r])
        late += [(r.sensor_id, r.ts, r.seq) for s in opened if s[-1].ts + gap - 1 <= mark for r in s]
        opened = [s for s in opened if s[-1].ts + gap - 1 > mark]

    def total(session):
        levels = [r.vc for r in session if r.vc is not None]
        return sum(levels) if levels else None

    return sorted((s[0].sensor_id, s[0].ts, s[-1].ts + gap, len(s), total(s)) for s in closed + opened), sorted(late)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sessions_equal_a_replay(spark, data_dir, scratch_dir, name):
    source = os.path.join(data_dir, name)
    got = sorted(tuple(r) for r in streams.stream_session_window(spark, source, folder=scratch_dir).collect())
    sessions, late = replayed_sessions(read_table(spark, source, "live_readings").collect(), 10_000, 3_000)
    assert got == sessions
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/late").select("sensor_id", "ts", "seq").collect()) == late


def test_a_late_row_joins_two_open_sessions(spark, scratch_dir):
    rows = [(1, 0, "a", 0, 1), (2, 0, "a", 12_000, 2), (3, 1, "a", 6_000, 4), (4, 2, "a", 90_000, 8), (5, 3, "a", 1_000, 16), (6, 3, "b", 89_000, None)]
    for part in (0, 1):
        batch = spark.createDataFrame([r for r in rows if (r[1] > 1) == part], "seq long, batch_no long, sensor_id string, ts long, vc int")
        batch.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/live_readings.parquet")
        got = sorted(tuple(r) for r in streams.stream_session_window(spark, f"{scratch_dir}/in", folder=f"{scratch_dir}/out").collect())
    assert got == [("a", 0, 22_000, 3, 7), ("a", 90_000, 100_000, 1, 8), ("b", 89_000, 99_000, 1, None)]
    assert [r.seq for r in spark.read.parquet(f"{scratch_dir}/out/late").collect()] == [5]
    assert spark.read.parquet(f"{scratch_dir}/out/open/batch=3").count() == 2


CUT = {
    "stream_join_session": (streams.stream_join_session, streams.STREAM_JOIN_SESSION_SQL, {"emp_events": ("ts", [0.3, 0.8]), "dept_events": ("ts", [0.5])}),
    "dynamic_jump_alert": (streams.dynamic_jump_alert, streams.DYNAMIC_JUMP_ALERT_SQL, {"level_readings": ("pt", [0.3, 0.8]), "level_thresholds": ("entered_at", [0.6])}),
    "stream_jump_alert_ttl": (streams.stream_jump_alert_ttl, streams.STREAM_JUMP_ALERT_TTL_SQL, {"level_readings": ("pt", [0.3, 0.8])}),
    "silent_sensor_alarm": (streams.silent_sensor_alarm, streams.SILENT_SENSOR_ALARM_SQL, {"live_readings": ("batch_no", [0.4, 0.5])}),
}


@pytest.mark.parametrize("job", CUT)
def test_restarts_change_nothing(spark, data_dir, scratch_dir, job):
    run, sql, tables = CUT[job]
    source = os.path.join(data_dir, "odd")
    parts = max(len(shares) for _, shares in tables.values()) + 1
    for part in range(parts):
        for name, (order, shares) in tables.items():
            table = read_table(spark, source, name)
            value = F.col(order).cast("double")
            cuts = [float("-inf"), *table.agg(F.percentile(value, shares)).first()[0], float("inf")]
            if part <= len(shares):
                some = table.where((value > cuts[part]) & (value <= cuts[part + 1]))
                some.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/{name}.parquet")
        got = run(spark, f"{scratch_dir}/in", folder=f"{scratch_dir}/out")
    assert_same(got, duckdb_over(source), sql)


def test_history_join_writes_each_pair_once_whichever_row_comes_first(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "odd")
    emp, dept = read_table(spark, source, "emp_events"), read_table(spark, source, "dept_events")
    early = F.col("ts") < emp.agg(F.expr("percentile_approx(ts, 0.5)")).first()[0]
    # Late employees meet early departments first; then the other halves follow, departments alone in between.
    for employees, departments in ((~early, early), (F.lit(False), ~early), (early, F.lit(False))):
        emp.where(employees).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/emp_events.parquet")
        dept.where(departments).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/dept_events.parquet")
        sides = (stream_table(spark, f"{scratch_dir}/in", name) for name in ("emp_events", "dept_events"))
        start_history_join(*sides, f"{scratch_dir}/out", {"availableNow": True}, rows_per_share=20).awaitTermination()
    pairs = read_batches(spark, f"{scratch_dir}/out/pairs").select("deptno", "empno", "ename", "emp_ts", "dname", "dept_ts")
    assert_same(pairs, duckdb_over(source), streams.STREAM_JOIN_HISTORY_SQL)


def test_a_dealt_join_spreads_keys_that_are_frequent_on_either_side(spark):
    left = spark.range(400).select(F.when(F.col("id") < 300, 1).otherwise(F.col("id") % 50).alias("k"), F.col("id").alias("a"))
    right = spark.range(300).select(F.when(F.col("id") < 100, 1).when(F.col("id") < 200, 7).otherwise(F.col("id") % 50).alias("k"), F.col("id").alias("b"))
    pairs = dealt_join(left, right, "k", rows_per_share=10)
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, left.join(right, "k").collect()))
