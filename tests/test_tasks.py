"""A table that outgrows its tasks gets more of them, so no task grows with the table."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import alerts, folds, running, scan, series, windows
from gaugeflow.session import saved
from gaugeflow.streaming.running import running_from
from gaugeflow.tables import LEVEL_READINGS, SENSOR_SITES

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def readings(spark, rows):
    return spark.createDataFrame([(i, key, i * 1000, i * 7 % 90, START + timedelta(seconds=i)) for i, key in rows], LEVEL_READINGS)


def live_totals(df):
    first = scan.lowest(F.struct("pt", "seq"))
    return running_from(df, "sensor_id", running.arrival_order(), "pt", {"first": first}, None)[1]


def episodes(df):
    sites = [(f"ws{i}", "made up", "made up", 30, START) for i in range(5)]
    return alerts.alert_episodes(df, df.sparkSession.createDataFrame(sites, SENSOR_SITES))


@pytest.mark.parametrize("job", [running.running_sum, running.running_reduce, running.jump_alert, live_totals, episodes])
def test_rows_are_sorted_only_in_tasks_of_bounded_size(spark, job):
    df = readings(spark, [(i, f"ws{i % 5}") for i in range(3000)])
    plan = job(df)._jdf.queryExecution().executedPlan().toString().split("\n")
    sorting = [i for i, line in enumerate(plan) if "SortAggregate" in line]
    assert sorting
    for i in sorting:
        assert "Exchange" in next(line for line in plan[i:] if "Exchange" in line or "Scan" in line)


def test_tasks_of_a_table_too_large_for_one_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 50)
    df = readings(spark, [(i, f"ws{i}") for i in range(200)])
    assert scan.dealt(df, 200, "sensor_id").rdd.getNumPartitions() == 8


@pytest.mark.parametrize("job", [running.running_min_max, running.running_reduce, running.running_sum])
def test_a_task_gets_a_quarter_of_a_million_rows(spark, monkeypatch, job):
    monkeypatch.setattr(scan, "measure_layout", lambda *_: scan.BucketLayout((0,), rows=16_000_000))
    assert job(readings(spark, [(i, f"ws{i}") for i in range(200)])).rdd.getNumPartitions() == 64


def test_only_frequent_keys_are_cut(spark):
    df = readings(spark, [(i, "often" if i % 2 else f"ws{i}") for i in range(2000)])
    rows, frequent = scan.cut_frequent(df, ["sensor_id"], "pt", scan.measure_layout(df, "pt", 100))
    assert [r.sensor_id for r in frequent.collect()] == ["often"]
    buckets = {r.sensor_id: r.n for r in rows.groupBy("sensor_id").agg(F.countDistinct(scan.BUCKET).alias("n")).collect()}
    assert buckets.pop("often") >= 15 and set(buckets.values()) == {1}


def test_histograms_start_from_rows_of_counts():
    names = ["sensor_id", scan.BUCKET, "vc", "_row", "_place", "_count"]
    rows = [("a", 1, 5, False, 3, 2), ("a", 1, 2, False, 3, 1), ("a", 1, 5, True, None, None), ("a", 1, 7, True, None, None), ("b", 0, 2, True, None, None)]
    table = pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*rows), [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()])})
    for size in (1, 2, 5):
        found = [r for b in folds._histograms(iter(table.to_batches(size)), "sensor_id", ["sensor_id"]) for r in b.to_pylist()]
        assert [(r["_place"], dict(r["hist"])) for r in found] == [(4, {2: 1, 5: 3}), (5, {2: 1, 5: 3, 7: 1}), (1, {2: 1})]


@pytest.mark.parametrize(
    "job",
    [
        running.running_min_max_by,
        running.jump_alert,
        folds.running_top_k,
        folds.running_histogram,
        lambda df: windows.count_sliding(df, 10, 2),
        lambda df: series.thin_series(df, 10),
    ],
    ids=["min_max_by", "jump_alert", "top_k", "histogram", "count_sliding", "thin"],
)
def test_tasks_grow_in_number(spark, monkeypatch, job):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 50, raising=False)
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(i, f"ws{i % 5}", i * 1000, i * 7 % 90, start + timedelta(seconds=i)) for i in range(1000)]
    done = job(spark.createDataFrame(rows, LEVEL_READINGS).repartition(2))
    assert done.rdd.getNumPartitions() == 20


def test_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(40, numPartitions=1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = [r.size for r in saved(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 40 << 20 and max(found) <= 10 << 20
