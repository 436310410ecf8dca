"""Property tests: count windows, TTL baselines and lateness against plain Python models on generated rows."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gaugeflow.operators import lateness, running, scan, windows
from gaugeflow.tables import LEVEL_READINGS

T0 = datetime.datetime(2026, 3, 2)

# Made-up readings: a few keys, small times and gaps, replayed copies and null levels.
row = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(min_value=-30, max_value=60),
    st.one_of(st.none(), st.integers(min_value=-1, max_value=99)),
    st.integers(min_value=0, max_value=3),
)
rows_strategy = st.lists(row, min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_frame(spark, generated):
    out, clock = [], 0
    for seq, (key, ts, vc, step) in enumerate(generated):
        clock += step
        out.append((seq, key, ts, vc, T0 + datetime.timedelta(seconds=clock)))
        if step == 0 and seq % 3 == 0:
            out.append(out[-1])
    out.sort(key=lambda r: (r[4], r[0]))
    return out, spark.createDataFrame(out, LEVEL_READINGS)


def by_key(rows):
    keyed = {}
    for r in rows:
        keyed.setdefault(r[1], []).append(r)
    return keyed


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


@SETTINGS
@given(rows_strategy)
def test_count_windows(spark, generated):
    rows, df = to_frame(spark, generated)
    tumbling, sliding = [], []
    for key, kr in by_key(rows).items():
        for w in range(len(kr) // 3):
            chunk = kr[3 * w : 3 * w + 3]
            tumbling.append((key, w, chunk[0][0], chunk[-1][0], _sum([r[3] for r in chunk])))
        for n in range(2, len(kr) + 1, 2):
            frame = kr[max(0, n - 4) : n]
            sliding.append((key, n, len(frame), _sum([r[3] for r in frame]), frame[0][0]))
    got_t = sorted(tuple(r) for r in windows.count_tumbling(df, 3, rows_per_bucket=7).collect())
    got_s = sorted((r.sensor_id, r.n, r.cnt, r.sum_vc, r.first_seq) for r in windows.count_sliding(df, 4, 2, rows_per_bucket=7).collect())
    assert got_t == sorted(tumbling)
    assert got_s == sorted(sliding)


@SETTINGS
@given(rows_strategy)
def test_ttl_baseline(spark, generated):
    rows, df = to_frame(spark, generated)
    expected = []
    for key, kr in by_key(rows).items():
        base = None
        for n, (seq, _, _, vc, pt) in enumerate(kr, start=1):
            if vc is None:
                continue
            alive = base is not None and (pt - base[1]).total_seconds() < 2
            baseline = base[0] if alive else 0
            if abs(vc - baseline) > 10:
                expected.append((key, n, seq, vc, baseline))
            if vc < 30:
                base = (vc, pt)
    got = sorted(tuple(r) for r in running.jump_alert_ttl(df, ttl_seconds=2, rows_per_bucket=7).collect())
    assert got == sorted(expected)


@SETTINGS
@given(rows_strategy)
def test_lateness_classes(spark, generated):
    rows, df = to_frame(spark, generated)
    expected, max_ts = [], None
    for seq, key, ts, vc, pt in rows:
        wm = None if max_ts is None else max_ts - 3 - 1
        end = ts - (ts % 10) + 10
        if wm is not None and wm >= end - 1 + 5:
            expected.append((seq, ts, wm))
        max_ts = ts if max_ts is None else max(max_ts, ts)
    got = sorted((r.seq, r.ts, r.watermark) for r in lateness.late_side_output(df, 10, 3, 5, rows_per_bucket=7).collect())
    assert got == sorted(expected)


def test_buckets_follow_the_rows_despite_stray_times(spark):
    # Made-up times: one in 1970, one far in the future, and a burst that holds half the rows.
    times = [0, 10**15, *range(10**12, 10**12 + 20_000), *(10**13 + 5 * i for i in range(20_000))]
    df = spark.createDataFrame([(t,) for t in times], "ts long")
    sizes = [r["count"] for r in scan.add_time_buckets(df, "ts", 500).groupBy("_bucket").count().collect()]
    assert max(sizes) <= 1000 and sum(sizes) == len(times)
