"""Series of readings: thinning equals a plain replay, however the series is cut into parts."""

import os
import random

import pytest

from gaugeflow.operators.series import thin_series
from gaugeflow.tables import LEVEL_READINGS, read_table


def replayed(rows: list, limit: int) -> list[int]:
    """The arrival numbers of the readings kept, one reading after the other."""
    kept, numbers = {}, []
    for r in sorted((r for r in rows if r.vc is not None), key=lambda r: (r.pt, r.seq)):
        if r.sensor_id not in kept or abs(r.vc - kept[r.sensor_id]) > limit:
            kept[r.sensor_id] = r.vc
            numbers.append(r.seq)
    return sorted(numbers)


@pytest.mark.parametrize("folder,rows_per_bucket", [("sf0.001", 300), ("odd", 50), ("odd", 10**6)])
def test_thinned_series_equal_a_replay(spark, data_dir, folder, rows_per_bucket):
    readings = read_table(spark, os.path.join(data_dir, folder), "level_readings")
    thinned = thin_series(readings, 10, rows_per_bucket)
    assert sorted(r.seq for r in thinned.collect()) == replayed(readings.collect(), 10)
    assert thinned.exceptAll(readings.select(thinned.columns)).isEmpty()


def test_slow_drift_over_many_parts_depends_on_the_level_kept_long_before(spark):
    rng, level, rows = random.Random(3), 50, []
    for i in range(2_000):
        level += rng.choice((-1, 0, 0, 1))
        rows.append((i, "ws1", i, level, i))
    extremes = [(2_000, "ws1", 0, 2**31 - 1, 2_000), (2_001, "ws1", 0, -(2**31), 2_001), (2_002, "ws1", 0, None, 2_002)]
    plain = spark.createDataFrame(rows + extremes, "seq long, sensor_id string, ts long, vc int, at long")
    readings = plain.selectExpr("seq", "sensor_id", "ts", "vc", "timestamp_seconds(at) AS pt")
    assert sorted(r.seq for r in thin_series(readings, 10, 4).collect()) == replayed(readings.collect(), 10)
    assert thin_series(spark.createDataFrame([], LEVEL_READINGS), 10).isEmpty()
