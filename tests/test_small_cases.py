"""Small hand-checked cases: the two recorded join results, running operators on one key,
a late-data trace, window boundaries and parsing edge cases."""

import datetime

from pyspark.sql import functions as F

from gaugeflow.operators import alerts, folds, joins, lateness, records, running, windows
from gaugeflow.plans.words import count_words
from gaugeflow.tables import DEPT_EVENTS, EMP_EVENTS, LEVEL_READINGS, LEVEL_THRESHOLDS

T0 = datetime.datetime(2026, 3, 2, 0, 0, 0)


def readings(spark, rows):
    """rows: (seq, sensor_id, ts, vc, pt in seconds after T0)."""
    data = [(s, k, ts, vc, T0 + datetime.timedelta(seconds=p)) for s, k, ts, vc, p in rows]
    return spark.createDataFrame(data, LEVEL_READINGS)


def one_key(spark, values):
    return readings(spark, [(i + 1, "ws1", 1000 * (i + 1), v, i + 1) for i, v in enumerate(values)])


def by_n(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("n").collect()]


def test_inner_join_golden(spark):
    emp = spark.createDataFrame([(0, "a1", 1, 0), (0, "a2", 1, 0), (0, "c3", 3, 0), (0, "d4", 4, 0)], EMP_EVENTS)
    dept = spark.createDataFrame([(1, "aa1", 10), (1, "aa2", 9), (3, "cc3", 8), (4, "dd4", 7)], DEPT_EVENTS)
    pairs = sorted(f"{r.ename}-{r.dname}" for r in joins.join_inner_history(emp, dept).collect())
    assert pairs == ["a1-aa1", "a1-aa2", "a2-aa1", "a2-aa2", "c3-cc3", "d4-dd4"]


def test_tumbling_window_join_golden(spark):
    # keys a and b become departments 1 and 2; times are seconds
    emp = spark.createDataFrame([(1, "a", 1, 1000), (2, "a", 1, 2000), (3, "b", 2, 3000)], EMP_EVENTS)
    dept = spark.createDataFrame([(1, "a", 1000), (2, "b", 2000)], DEPT_EVENTS)
    pairs = sorted((r.emp_ts, r.dept_ts) for r in joins.join_tumbling_window(emp, dept, 10_000).collect())
    assert pairs == [(1000, 1000), (2000, 1000), (3000, 2000)]


def test_word_count_splits_on_single_spaces(spark):
    lines = spark.createDataFrame([("High  water",), ("water at noon ",), ("\tnoon high",)], "line string")
    counts = {r.word: r.cnt for r in count_words(lines).collect()}
    assert counts == {"High": 1, "": 1, "water": 2, "at": 1, "noon": 1, "\tnoon": 1, "high": 1}


def test_project_filter_flat_map(spark):
    df = readings(spark, [(1, "sensor_1", 1, 1, 0), (2, "sensor_1", 2, 2, 1), (3, "sensor_2", 2, 2, 2), (4, "sensor_3", 3, 3, 3)])
    assert [r.sensor_id for r in records.project_sensor_id(df).collect()] == ["sensor_1", "sensor_1", "sensor_2", "sensor_3"]
    assert records.filter_sensor(df, "sensor_1").count() == 2
    flat = records.flat_map_sensor_fields(df, "sensor_1", "sensor_2").orderBy("seq", "pos").collect()
    assert [(r.sensor_id, r.field, r.value) for r in flat] == [
        ("sensor_1", "vc", 1), ("sensor_1", "vc", 2), ("sensor_2", "ts", 2), ("sensor_2", "vc", 2)
    ]


def test_odd_even_with_negative_and_null(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (-3,), (None,)], "vc int")
    odd, even = records.split_odd_even(df)
    assert sorted(r.vc for r in odd.collect()) == [-3, 1, 3, 5]
    assert sorted(r.vc for r in even.collect()) == [2, 4]


def test_running_operators_on_one_key(spark):
    df = one_key(spark, [15, 5, 40, 5, 40, 21])
    assert by_n(running.running_sum(df), "sum_vc") == [(15,), (20,), (60,), (65,), (105,), (126,)]
    assert by_n(running.running_avg(df), "avg_vc") == [(15.0,), (10.0,), (20.0,), (16.25,), (21.0,), (21.0,)]
    assert by_n(running.running_min_max(df), "min_vc", "max_vc") == [(15, 15), (5, 15), (5, 40), (5, 40), (5, 40), (5, 40)]
    assert by_n(running.running_min_max_by(df), "min_seq", "max_seq") == [(1, 1), (2, 1), (2, 3), (2, 3), (2, 3), (2, 3)]
    assert [r.seq for r in running.jump_alert(df).orderBy("n").collect()] == [1, 3, 4, 5, 6]
    tops = [list(r.top) for r in folds.running_top_k(df, 3).orderBy("n").collect()]
    assert tops == [[15], [15, 5], [40, 15, 5], [40, 15, 5], [40, 40, 15], [40, 40, 21]]
    sliding = windows.count_sliding(df, 4, 2).orderBy("n").collect()
    assert [(r.n, r.sum_vc) for r in sliding] == [(2, 20), (4, 65), (6, 106)]
    tumbling = windows.count_tumbling(df, 4).collect()
    assert [(r.w, r.sum_vc) for r in tumbling] == [(0, 65)]


def test_running_reduce_keeps_null_until_a_level_arrives(spark):
    df = one_key(spark, [None, None, 4, None, 6])
    assert by_n(running.running_reduce(df), "ts", "vc") == [(1000, None), (1000, None), (1000, 4), (1000, 4), (1000, 10)]


def test_late_data_trace(spark):
    # 10 ms windows, 3 ms delay, 5 ms allowed lateness, one key, arrival order = seq
    times = [1, 9, 12, 13, 5, 17, 6, 18, 7, 11]
    df = readings(spark, [(i + 1, "k", ts, 1, i + 1) for i, ts in enumerate(times)])
    audit = {r.seq: r.watermark for r in lateness.lateness_audit(df, 3).collect()}
    assert [audit[s] for s in range(1, 11)] == [None, -3, 5, 8, 9, 9, 13, 13, 14, 14]
    firings = lateness.allowed_lateness_firings(df, 10, 3, 5).orderBy("window_start", "firing").collect()
    assert [(r.window_start, r.firing, r.cnt) for r in firings] == [(0, 0, 2), (0, 1, 3), (0, 2, 4), (10, 0, 5)]
    late = lateness.late_side_output(df, 10, 3, 5).collect()
    assert [(r.seq, r.ts, r.watermark) for r in late] == [(9, 7, 14)]


def test_tumbling_starts_floor_negative_times(spark):
    df = readings(spark, [(1, "k", -1, 1, 0), (2, "k", 0, 1, 1), (3, "k", 9, 1, 2), (4, "k", 10, 1, 3)])
    out = windows.tumbling_event(df, 10, windows.count_and_sum()).orderBy("window_start").collect()
    assert [(r.window_start, r.cnt) for r in out] == [(-10, 1), (0, 2), (10, 1)]


def test_dynamic_gap_sessions(spark):
    df = readings(spark, [(1, "k", 0, 10, 0), (2, "k", 0, 10, 10), (3, "k", 0, 5, 21), (4, "k", 0, 0, 30), (5, "k", 0, None, 31)])
    sessions, rejects = windows.session_dynamic(df, F.col("vc"))
    got = sorted((r.session_start, r.session_end, r.cnt) for r in sessions.collect())
    sec = lambda s: T0 + datetime.timedelta(seconds=s)
    assert got == [(sec(0), sec(20), 2), (sec(21), sec(26), 1)]
    assert sorted(r.seq for r in rejects.collect()) == [4, 5]


def test_interval_join_bounds_are_inclusive(spark):
    emp = spark.createDataFrame([(1, "e", 7, 10)], EMP_EVENTS)
    dept = spark.createDataFrame([(7, "d", t) for t in (4, 5, 15, 16)], DEPT_EVENTS)
    got = sorted(r.dept.ts for r in joins.join_interval(emp, dept, -5, 5).collect())
    assert got == [5, 15]


def test_threshold_applies_from_its_arrival(spark):
    df = readings(spark, [(1, "k", 0, 5, 1), (2, "k", 0, 10, 3), (3, "k", 0, 11, 4)])
    controls = spark.createDataFrame(
        [(100, T0 + datetime.timedelta(seconds=2), "op", "10"), (101, T0 + datetime.timedelta(seconds=2.5), "op", " 99")],
        LEVEL_THRESHOLDS,
    )
    got = sorted((r.seq, r.threshold, r.ctl_id) for r in alerts.dynamic_threshold_alert(df, controls).collect())
    assert got == [(1, 0, None), (3, 10, 100)]


def test_ttl_baseline(spark):
    df = readings(spark, [(1, "k", 0, 20, 0), (2, "k", 0, 50, 1), (3, "k", 0, 25, 2), (4, "k", 0, 25, 13)])
    got = [(r.seq, r.baseline) for r in running.jump_alert_ttl(df).orderBy("n").collect()]
    assert got == [(1, 0), (2, 20), (4, 0)]


def test_tokens_follow_single_space_rules(spark):
    lines = spark.createDataFrame([(1, "a  b  "), (2, ""), (3, "  "), (4, " a"), (5, "x\ty")], "line_id long, line string")
    got = {}
    for r in records.tokenize(lines).orderBy("line_id", "pos").collect():
        got.setdefault(r.line_id, []).append(r.word)
    assert got == {1: ["a", "", "b"], 2: [""], 4: ["", "a"], 5: ["x\ty"]}


def test_strict_line_parsing(spark):
    lines = spark.createDataFrame(
        [(1, "ws1,1,2,x"), (2, "ws1,1"), (3, "ws1,1, 2"), (4, "ws1,1,2\r"), (5, "ws1,+5,-3"), (6, "ws1,1,99999999999"),
         (7, ",1,2"), (8, "ws1,1.0,2"), (9, "ws1,１,2"), (10, " ws1 ,1,2")],
        "line_id long, line string",
    )
    got = {r.line_id: (r.accepted, r.sensor_id, r.ts, r.vc) for r in records.parse_lines(lines).collect()}
    assert got[1] == (True, "ws1", 1, 2)
    assert got[5] == (True, "ws1", 5, -3)
    assert got[10] == (True, " ws1 ", 1, 2)
    for rejected in (2, 3, 4, 6, 7, 8, 9):
        assert got[rejected] == (False, None, None, None)


def test_int_list_elements_and_rejects(spark):
    controls = spark.createDataFrame([(1, T0, "op", "45,50, 40"), (2, T0, "op", "4 5,,x"), (3, T0, "op", None)], LEVEL_THRESHOLDS)
    assert sorted((r.ctl_id, r.pos, r.n) for r in records.explode_int_list(controls).collect()) == [(1, 0, 45), (1, 1, 50), (1, 2, 40)]
    assert sorted((r.ctl_id, r.pos) for r in records.int_list_rejects(controls).collect()) == [(2, 0), (2, 1), (2, 2)]


def test_typed_lines_say_why_they_are_rejected(spark):
    lines = [
        ("emp", "7,Ann,10,5,more"), ("emp", "7,Ann, 10,5"), ("emp", "7,Ann"), ("dept", "-3,,+5"), ("dept", "1,a,b,5"), ("pair", "x,9223372036854775808"),
        ("pair", ",1"), ("other", "1,2"), (None, "1,2"), ("pair", None),
    ]
    got = records.parse_typed_lines(spark.createDataFrame(lines, "kind string, line string")).drop("kind", "line").collect()
    assert [tuple(r) for r in got] == [
        (7, "Ann", 10, 5, True, None),
        (None, None, None, None, False, "deptno is not a 64-bit integer"),
        (None, None, None, None, False, "too few fields"),
        (None, "", -3, 5, True, None),
        (None, None, None, None, False, "ts is not a 64-bit integer"),
        (None, None, None, None, False, "ts is not a 64-bit integer"),
        (None, "", None, 1, True, None),
        (None, None, None, None, False, "unknown kind"),
        (None, None, None, None, False, "unknown kind"),
        (None, None, None, None, False, "null line"),
    ]
