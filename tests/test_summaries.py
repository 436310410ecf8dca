"""Quantiles of level sessions from partial summaries: within the stated error, in whatever order summaries merge."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.windows import level_quantile, level_summaries, merged_summaries
from gaugeflow.plans.windows import session_level_quantiles
from gaugeflow.tables import read_table


def assert_quantile(levels: list[int], share: float, value: int) -> None:
    n = len(levels)
    assert value in levels
    assert sum(v < value for v in levels) <= (share + 0.01) * n
    assert sum(v <= value for v in levels) >= (share - 0.01) * n


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sessions(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    series = defaultdict(list)
    for r in read_table(spark, folder, "level_readings").collect():
        series[r.sensor_id].append((r.ts, r.vc))
    sessions = {}
    for sensor, rows in series.items():
        last = None
        for ts, vc in sorted(rows, key=lambda r: r[0]):
            if last is None or ts - last > 10_000:
                start = ts
                sessions[sensor, start] = [ts, []]
            sessions[sensor, start][0] = last = ts
            if vc is not None:
                sessions[sensor, start][1].append(vc)
    got = session_level_quantiles(spark, folder).collect()
    assert {(r.sensor_id, r.session_start): (r.session_end, r.cnt) for r in got} == {k: (end + 10_000, len(levels)) for k, (end, levels) in sessions.items()}
    for r in got:
        levels = sessions[r.sensor_id, r.session_start][1]
        if levels:
            assert_quantile(levels, 0.5, r.p50)
            assert_quantile(levels, 0.95, r.p95)
        else:
            assert (r.p50, r.p95) == (None, None)


def test_summaries_of_one_large_session_merge_in_any_order(spark):
    rng = random.Random(1)
    levels = [int(rng.expovariate(0.001)) for _ in range(60_000)]
    rows = spark.createDataFrame([("a", n * 7, vc) for n, vc in enumerate(levels)], "sensor_id string, ts long, vc int")
    parts = [level_summaries(rows.where(F.pmod(F.hash("ts"), F.lit(3)) == n), 10_000) for n in (2, 0, 1)]
    both = merged_summaries(parts[0].unionByName(parts[1]), 10_000)
    merged = merged_summaries(parts[2].unionByName(both.select(parts[2].columns)), 10_000)
    (r,) = merged.select("cnt", level_quantile(0.5).alias("p50"), level_quantile(0.95).alias("p95")).collect()
    assert r.cnt == len(levels)
    assert_quantile(levels, 0.5, r.p50)
    assert_quantile(levels, 0.95, r.p95)
