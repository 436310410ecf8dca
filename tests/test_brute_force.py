"""Operators against literal row-by-row simulations of their rules, on random disordered rows."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import lateness, timers, windows
from gaugeflow.tables import LEVEL_READINGS

T0 = datetime.datetime(2026, 3, 2)


def make_rows(seed: int, n: int = 400):
    """Made-up readings: three keys, bursts, disorder, replayed copies and null levels."""
    rng = random.Random(seed)
    rows, seq, clock = [], 0, 0
    for _ in range(n):
        clock += rng.choice([1, 1, 2, 3, 40])
        key = rng.choice(["a", "a", "a", "b", "c"])
        ts = clock * 1000 + rng.randint(-200, 200) - (rng.random() < 0.1) * rng.randint(1000, 30000)
        vc = None if rng.random() < 0.05 else rng.randint(-1, 99)
        row = (seq, key, ts, vc, T0 + datetime.timedelta(milliseconds=clock * 1000 + rng.randint(0, 999)))
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
        seq += 1
    rows.sort(key=lambda r: (r[4], r[0]))
    return rows


def simulate_firings(rows, size, delay, lateness_ms):
    """Replay rows one at a time with the firing rules of allowed lateness."""
    max_ts = None
    windows_state = {}
    out = []
    for seq, key, ts, vc, pt in rows:
        wm_before = None if max_ts is None else max_ts - delay - 1
        start = ts - (ts % size)
        end = start + size
        w = windows_state.setdefault((key, start), {"rows": [], "fired": 0})
        if wm_before is None or wm_before < end - 1 + lateness_ms:
            w["rows"].append(vc)
            if wm_before is not None and wm_before >= end - 1:
                out.append((key, start, w["fired"], len(w["rows"]), _sum(w["rows"])))
                w["fired"] += 1
        max_ts = ts if max_ts is None else max(max_ts, ts)
        wm_after = max_ts - delay - 1
        for (k, s), other in windows_state.items():
            if other["fired"] == 0 and other["rows"] and wm_after >= s + size - 1 and not other.get("due"):
                other["due"] = True
                out.append((k, s, 0, len(other["rows"]), _sum(other["rows"])))
                other["fired"] = 1
    for (k, s), other in windows_state.items():
        if other["fired"] == 0 and other["rows"]:
            out.append((k, s, 0, len(other["rows"]), _sum(other["rows"])))
    return sorted(out)


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def simulate_timers(rows, delay):
    max_ts = None
    pending = {}
    fired = {}
    for seq, key, ts, vc, pt in rows:
        due = ts + delay
        if (key, due) not in pending and (key, due) not in fired:
            pending[(key, due)] = True
        max_ts = ts if max_ts is None else max(max_ts, ts)
        for timer in [t for t in pending if max_ts - 1 >= t[1]]:
            fired[timer] = seq
            del pending[timer]
    for timer in pending:
        fired[timer] = None
    return sorted((k, d, s) for (k, d), s in fired.items())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_allowed_lateness_matches_replay(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, LEVEL_READINGS)
    got = sorted(
        (r.sensor_id, r.window_start, r.firing, r.cnt, r.sum_vc)
        for r in lateness.allowed_lateness_firings(df, 10_000, 3_000, 5_000).collect()
    )
    assert got == simulate_firings(rows, 10_000, 3_000, 5_000)


@pytest.mark.parametrize("seed", [4, 5])
def test_event_timers_match_replay(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, LEVEL_READINGS)
    got = sorted((r.sensor_id, r.due, r.fired_seq) for r in timers.event_timers(df, 10_000).collect())
    assert got == simulate_timers(rows, 10_000)


@pytest.mark.parametrize("seed", [6])
def test_global_trigger_last_n_matches_replay(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, LEVEL_READINGS)
    got = sorted((r.sensor_id, r.n, r.cnt, r.sum_vc) for r in windows.global_trigger(df, F.col("vc") >= 90, 5).collect())
    expected, seen = [], {}
    for seq, key, ts, vc, pt in rows:
        seen.setdefault(key, []).append(vc)
        if vc is not None and vc >= 90:
            last = seen[key][-5:]
            expected.append((key, len(seen[key]), len(last), _sum(last)))
    assert got == sorted(expected)
