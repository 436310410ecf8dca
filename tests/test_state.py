"""Keyed stateful processors on streams, and the user-function helpers."""

import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from gaugeflow.functions import udfs
from gaugeflow.operators import running
from gaugeflow.streaming import jobs, state
from gaugeflow.tables import LEVEL_READINGS, read_table
from tests.test_streams import _split


def _replay(spark, data_dir, scratch_dir, build, parts=3, table="level_readings", schema=LEVEL_READINGS, order=("pt", "seq")):
    """Feed a table to a stream in ``parts`` files, restarting the query between files."""
    source_rows = read_table(spark, os.path.join(data_dir, "sf0.001"), table)
    staged, source = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "in")
    os.makedirs(source)
    _split(spark, source_rows, staged, table, parts, list(order))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for k in range(1, parts + 1):
        shutil.copy(os.path.join(staged, f"{table}-{k}.parquet"), source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.write_batches(build(stream), out, ckpt, trigger={"availableNow": True}).awaitTermination()
    return source_rows, jobs.read_batches(spark, out)


def test_running_levels_stream_matches_batch(spark, data_dir, scratch_dir):
    rows, got = _replay(spark, data_dir, scratch_dir, state.running_levels_stream)
    expected = running.running_sum(rows).join(running.running_min_max(rows), ["sensor_id", "n"]).join(running.running_avg(rows), ["sensor_id", "n"])
    a = sorted((r.sensor_id, r.n, r.total, r.first_seq, r.min_vc, r.max_vc, r.avg_vc) for r in got.collect())
    b = sorted((r.sensor_id, r.n, r.sum_vc, r.first_seq, r.min_vc, r.max_vc, r.avg_vc) for r in expected.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:6] == y[:6]
        assert (x[6] is None and y[6] is None) or abs(x[6] - y[6]) < 1e-9


def test_jump_alert_streams_match_batch(spark, data_dir, scratch_dir):
    rows, got = _replay(spark, data_dir, scratch_dir, lambda s: state.jump_alerts_stream(s, 10, 30, 10))
    expected = running.jump_alert_ttl(rows)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_shard_counts_resume_after_restart(spark, data_dir, scratch_dir):
    rows, got = _replay(spark, data_dir, scratch_dir, state.shard_counts_stream)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in running.shard_running_count(rows).collect())


def test_event_timers_fire_once_the_watermark_passes(spark, data_dir, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    shutil.copy(os.path.join(data_dir, "sf0.001", "level_readings.parquet"), source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = spark.readStream.schema(LEVEL_READINGS).parquet(source)
        jobs.write_batches(state.event_timers_stream(stream), out, ckpt, trigger={"availableNow": True}).awaitTermination()

    run()
    # A far-future reading (made up for the test) moves the watermark past every timer.
    # Timers fire in the batch after the watermark passes them, so two such rows are fed.
    for i in range(2):
        row = [(10**9 + i, "zz", 9 * 10**12 + i, 0, None)]
        staged = os.path.join(scratch_dir, f"sentinel{i}")
        spark.createDataFrame(row, LEVEL_READINGS).coalesce(1).write.parquet(staged)
        produced = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(staged, produced), os.path.join(source, f"sentinel{i}.parquet"))
        run()
    fired = jobs.read_batches(spark, out).where(F.col("sensor_id") != "zz")
    rows = read_table(spark, os.path.join(data_dir, "sf0.001"), "level_readings")
    expected = rows.select("sensor_id", (F.col("ts") + 10_000).alias("due")).distinct()
    got_set, want = {tuple(r) for r in fired.collect()}, {tuple(r) for r in expected.collect()}
    assert got_set == want, (len(got_set), len(want), sorted(got_set - want)[:3], sorted(want - got_set)[:3])


def test_accumulator_aggregate_merges_partials(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "odd"), "level_readings")

    def add(acc, pdf):
        values = pdf["vc"].dropna()
        return (acc[0] + int(values.sum()), acc[1] + len(values))

    out = udfs.aggregate_with_accumulator(
        rows, ["sensor_id"], lambda: (0, 0), add, lambda a, b: (a[0] + b[0], a[1] + b[1]),
        lambda acc: {"avg_vc": acc[0] / acc[1] if acc[1] else None}, "sensor_id string, avg_vc double", shards=8,
    )
    expected = {r.sensor_id: r.avg_vc for r in rows.groupBy("sensor_id").agg(F.avg("vc").alias("avg_vc")).collect()}
    for r in out.collect():
        assert (r.avg_vc is None and expected[r.sensor_id] is None) or abs(r.avg_vc - expected[r.sensor_id]) < 1e-9
    assert out.count() == len(expected)


def test_table_function_and_scalar_and_flat_map(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "sf0.001"), "level_readings")
    rows.createOrReplaceTempView("readings_for_udtf")
    spark.udtf.register("sensor_fields", udfs.SensorFields)
    via_udtf = spark.sql("SELECT r.seq, f.* FROM readings_for_udtf r, LATERAL sensor_fields(r.sensor_id, r.ts, r.vc) f")
    from gaugeflow.operators.records import flat_map_sensor_fields

    expected = flat_map_sensor_fields(rows).select("seq", "pos", "field", "value")
    assert sorted(tuple(r) for r in via_udtf.collect()) == sorted(tuple(r) for r in expected.collect())

    doubled = udfs.vectorized(lambda s: s * 2, "long")
    assert rows.select(doubled(F.col("seq")).alias("d")).agg(F.sum("d")).first()[0] == 2 * rows.agg(F.sum("seq")).first()[0]

    flat = udfs.flat_map_rows(rows.select("seq"), lambda b: pd.concat([b, b]), "seq long")
    assert flat.count() == 2 * rows.count()

    per_window = udfs.apply_per_window(
        rows.withColumn("w", F.col("ts") - F.pmod(F.col("ts"), F.lit(10_000))),
        ["sensor_id", "w"],
        lambda key, pdf: pd.DataFrame({"sensor_id": [key[0]], "w": [key[1]], "cnt": [len(pdf)]}),
        "sensor_id string, w long, cnt long",
    )
    assert per_window.agg(F.sum("cnt")).first()[0] == rows.count()


def test_allowed_lateness_on_a_stream_follows_the_trace(spark, scratch_dir):
    import datetime
    import time

    from gaugeflow.streaming.lateness import lateness_stream

    # The late-data trace: 10 ms windows, 3 ms delay, 5 ms lateness, one row per micro-batch.
    t0 = datetime.datetime(2026, 3, 2)
    times = [1, 9, 12, 13, 5, 17, 6, 18, 7, 11]
    rows = [(i + 1, "k", ts, 1, t0 + datetime.timedelta(seconds=i)) for i, ts in enumerate(times)]
    # Two far-future rows (made up for the test) let the last windows fire.
    rows += [(100, "zz", 1000, 0, t0 + datetime.timedelta(seconds=100)), (101, "zz", 2000, 0, t0 + datetime.timedelta(seconds=101))]
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    now = time.time() - 1000
    for i, row in enumerate(rows):
        staged = os.path.join(scratch_dir, f"row{i}")
        spark.createDataFrame([row], LEVEL_READINGS).coalesce(1).write.parquet(staged)
        produced = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        target = os.path.join(source, f"row{i:03d}.parquet")
        shutil.copy(os.path.join(staged, produced), target)
        os.utime(target, (now + i, now + i))
    stream = spark.readStream.schema(LEVEL_READINGS).option("maxFilesPerTrigger", 1).parquet(source)
    query = lateness_stream(stream, 10, "3 milliseconds", 5).writeStream.format("memory").queryName("lateness_trace").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    out = spark.table("lateness_trace").where(F.col("sensor_id") == "k")
    firings = sorted((r.window_start, r.firing, r.cnt) for r in out.where("route = 'firing'").collect())
    assert firings == [(0, 0, 2), (0, 1, 3), (0, 2, 4), (10, 0, 5)]
    assert [(r.seq, r.ts) for r in out.where("route = 'late'").collect()] == [(9, 7)]


def test_processing_timers_fire_on_wall_clock(spark, data_dir):
    import time

    folder = os.path.join(data_dir, "sf0.001")
    stream = state.processing_timers_stream(spark.readStream.schema(LEVEL_READINGS).option("pathGlobFilter", "level_readings.parquet").parquet(folder), 500)
    query = stream.writeStream.format("memory").queryName("processing_timers").trigger(processingTime="200 milliseconds").start()
    sensors = read_table(spark, folder, "level_readings").select("sensor_id").distinct().count()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("processing_timers").count() < sensors:
            time.sleep(0.5)
    finally:
        query.stop()
    fired = spark.table("processing_timers")
    assert fired.select("sensor_id").distinct().count() == sensors
