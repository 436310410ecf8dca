"""Running folds with a rule of the caller's own, against a fold of one row after the other."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.prefix import running_fold
from gaugeflow.plans.running import running_smoothed_level
from gaugeflow.tables import read_table


@pytest.mark.parametrize("rows_per_bucket", [7, 100_000])
def test_fold_that_depends_on_order(spark, rows_per_bucket):
    # Steps x -> a * x + b modulo a prime: the order of steps matters.
    prime, rng = 10_007, random.Random(1)
    rows = [(rng.choice("hhhhhhhabc"), t // 3, n, rng.randrange(prime), rng.randrange(prime)) for n, t in enumerate(range(12_000))]
    df = spark.createDataFrame(rows, "sensor_id string, pt long, seq long, a long, b long").repartition(5)

    def rule(earlier, later):
        return {"x": earlier["x"] * later["x"] % prime, "y": (earlier["y"] * later["x"] + later["y"]) % prime}

    got = running_fold(df, {"x": F.col("a"), "y": F.col("b")}, rule, rows_per_bucket=rows_per_bucket)
    expected, state = {}, defaultdict(lambda: (1, 0))
    for key, _, n, a, b in rows:
        x, y = state[key]
        expected[n] = state[key] = x * a % prime, (y * a + b) % prime
    assert {r.seq: (r.x, r.y) for r in got.collect()} == expected
    assert got.columns == [*df.columns, "x", "y"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_smoothed_levels(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    expected, state = [], defaultdict(lambda: (0, None))
    for r in sorted(read_table(spark, folder, "level_readings").collect(), key=lambda r: (r.pt, r.seq)):
        n, level = state[r.sensor_id]
        level = level if r.vc is None else r.vc if level is None else 0.8 * level + 0.2 * r.vc
        state[r.sensor_id] = n + 1, level
        expected.append((r.sensor_id, n + 1, r.seq, level))
    got = sorted(tuple(r) for r in running_smoothed_level(spark, folder).collect())
    assert [r[:3] for r in got] == [r[:3] for r in sorted(expected)]
    assert all(a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for (*_, a), (*_, b) in zip(got, sorted(expected), strict=True))


def test_no_rows(spark):
    df = spark.createDataFrame([], "sensor_id string, pt long, seq long")
    assert running_fold(df, {"n": F.lit(1)}, lambda a, b: {"n": np.add(a["n"], b["n"])}).collect() == []
