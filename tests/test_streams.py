"""Streaming jobs over replayed files: results match the batch jobs and survive a restart."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugeflow.operators import windows
from gaugeflow.plans import records, running, streams
from gaugeflow.plans import words as word_jobs
from gaugeflow.plans.words import count_words
from gaugeflow.streaming import arrivals, jobs, upsert, words
from gaugeflow.tables import LEVEL_READINGS, READING_LINES, WORD_LINES, read_table, stream_table
from tests.compare import assert_same, duckdb_over


def _copy_table(data_dir, name, target, new_name=None):
    os.makedirs(target, exist_ok=True)
    shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(target, f"{new_name or name}.parquet"))


def _split(spark, df, target, name, parts, order):
    """Write ``df`` as ``parts`` files of consecutive rows, named so they sort in order."""
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(*order)))
    for k in range(1, parts + 1):
        chunk = ranked.where(F.col("_k") == k).drop("_k")
        chunk.coalesce(1).write.parquet(os.path.join(target, f"_part{k}"))
        produced = [f for f in os.listdir(os.path.join(target, f"_part{k}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(target, f"_part{k}", produced), os.path.join(target, f"{name}-{k}.parquet"))


def test_window_sums_stream_matches_batch_after_restart(spark, data_dir, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    _copy_table(data_dir, "level_readings", source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = spark.readStream.schema(LEVEL_READINGS).option("pathGlobFilter", "level_readings*.parquet").parquet(source)
        jobs.write_batches(jobs.window_sums_stream(stream), out, ckpt, trigger={"availableNow": True}).awaitTermination()

    run()
    # A far-future row (made up for the test) moves the watermark past every real window.
    sentinel = spark.createDataFrame([(10**9, "zz", 10**14, 0, None)], LEVEL_READINGS)
    sentinel.coalesce(1).write.parquet(os.path.join(scratch_dir, "sentinel"))
    produced = [f for f in os.listdir(os.path.join(scratch_dir, "sentinel")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(scratch_dir, "sentinel", produced), os.path.join(source, "level_readings-sentinel.parquet"))
    run()
    got = sorted(tuple(r) for r in jobs.read_batches(spark, out).collect())
    batch = windows.tumbling_event(read_table(spark, os.path.join(data_dir, "sf0.001"), "level_readings"), 10_000, windows.count_and_sum())
    assert got == sorted(tuple(r) for r in batch.collect())


def test_word_count_resumes_without_loss_or_repeats(spark, data_dir, scratch_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "word_lines")
    staged = os.path.join(scratch_dir, "staged")
    _split(spark, lines, staged, "word_lines", 3, ["received_at", "line_id"])
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def sink(batch, batch_id):
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(out, f"b={batch_id}"))

    def run():
        stream = spark.readStream.schema(WORD_LINES).option("maxFilesPerTrigger", 1).parquet(source)
        words.start_word_count(stream, ckpt, sink, trigger={"availableNow": True}).awaitTermination()

    shutil.copy(os.path.join(staged, "word_lines-1.parquet"), source)
    run()
    shutil.copy(os.path.join(staged, "word_lines-2.parquet"), source)
    shutil.copy(os.path.join(staged, "word_lines-3.parquet"), source)
    run()
    updates = spark.read.parquet(out)
    latest = updates.groupBy("word").agg(F.max_by("cnt", "batch").alias("cnt"))
    assert sorted(tuple(r) for r in latest.collect()) == sorted(tuple(r) for r in count_words(lines).collect())


def test_occurrence_counts_stream(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stream = stream_table(spark, folder, "word_lines")
    query = words.occurrence_counts_stream(stream).writeStream.format("memory").queryName("occurrences").outputMode("append").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.table("occurrences")
    final = got.groupBy("word").agg(F.max("cnt").alias("cnt"))
    expected = count_words(read_table(spark, folder, "word_lines"))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in expected.collect())
    assert got.count() == expected.agg(F.sum("cnt")).first()[0]


def test_dedupe_and_upsert_streams(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    readings = read_table(spark, folder, "level_readings")
    stream = stream_table(spark, folder, "level_readings")
    arrivals.start_deduplication(stream, os.path.join(scratch_dir, "dedupe"), {"availableNow": True}).awaitTermination()
    deduped = jobs.read_batches(spark, os.path.join(scratch_dir, "dedupe", "rows"))
    assert deduped.count() == readings.select("seq").distinct().count() == deduped.select("seq").distinct().count()

    table = os.path.join(scratch_dir, "latest")
    upsert.stream_latest_levels(stream, table, os.path.join(scratch_dir, "c2"), {"availableNow": True}).awaitTermination()
    got = upsert.current_table(spark, table)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in upsert.latest_per_key(readings).collect())


def test_line_ingest_stream_splits_good_and_bad(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "odd")
    stream = spark.readStream.schema(READING_LINES).option("pathGlobFilter", "reading_lines.parquet").parquet(folder)
    good, bad = os.path.join(scratch_dir, "good"), os.path.join(scratch_dir, "bad")
    jobs.start_line_ingest(stream, good, bad, os.path.join(scratch_dir, "ckpt"), {"availableNow": True}).awaitTermination()
    total = read_table(spark, folder, "reading_lines").count()
    accepted, rejected = spark.read.parquet(good).count(), spark.read.parquet(bad).count()
    assert accepted + rejected == total and rejected > 0


def test_topic_ingest_stream_on_recorded_records(spark, data_dir, scratch_dir):
    from gaugeflow.operators.records import decode_topic_records

    folder = os.path.join(data_dir, "odd")
    arrivals.start_topic_ingest(stream_table(spark, folder, "sensor_topic"), "water-levels", scratch_dir, {"availableNow": True}).awaitTermination()
    expected = decode_topic_records(read_table(spark, folder, "sensor_topic"), "water-levels")
    for table, rows in (("readings", expected.where("accepted").drop("accepted", "reason")), ("quarantine", expected.where("NOT accepted"))):
        got = jobs.read_batches(spark, f"{scratch_dir}/{table}")
        assert sorted(map(str, got.collect())) == sorted(map(str, rows.select(got.columns).collect()))


@pytest.mark.parametrize(
    "job,table,order,sql",
    [
        (running.shard_running_count, "level_readings", ["pt", "seq"], running.SHARD_RUNNING_COUNT_SQL),
        (streams.stream_running_levels, "level_readings", ["pt", "seq"], streams.STREAM_RUNNING_LEVELS_SQL),
        (streams.stream_count_window, "level_readings", ["pt", "seq"], streams.STREAM_COUNT_WINDOW_SQL),
        (streams.stream_running_ranks, "level_readings", ["pt", "seq"], streams.STREAM_RUNNING_RANKS_SQL),
        (word_jobs.word_count_running, "word_lines", ["received_at", "line_id"], word_jobs.WORD_COUNT_RUNNING_SQL),
        (word_jobs.word_count_resumable, "word_lines", ["received_at", "line_id"], word_jobs.WORD_COUNT_RESUMABLE_SQL),
        (records.ingest_reading_lines, "reading_lines", ["received_at", "line_id"], records.INGEST_READING_LINES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_jobs_go_on_where_they_stopped(spark, data_dir, scratch_dir, job, table, order, sql):
    source = os.path.join(data_dir, "sf0.001")
    halves = read_table(spark, source, table).withColumn("_half", F.ntile(2).over(Window.orderBy(*order)))
    for half in (1, 2):
        halves.where(F.col("_half") == half).drop("_half").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/{table}.parquet")
        done = job(spark, f"{scratch_dir}/in", folder=f"{scratch_dir}/out")
    assert_same(done, duckdb_over(source), sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_topn_event_window, streams.STREAM_TOPN_EVENT_WINDOW_SQL),
        (streams.stream_allowed_lateness, streams.STREAM_ALLOWED_LATENESS_SQL),
        (streams.timer_event_stream, streams.TIMER_EVENT_STREAM_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_live_feed_jobs_keep_what_is_open_between_deliveries(spark, data_dir, scratch_dir, job, sql):
    source = os.path.join(data_dir, "sf0.001")
    feed = read_table(spark, source, "live_readings")
    for some in ("batch_no < 5", "batch_no = 5", "batch_no > 5"):
        feed.where(some).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/live_readings.parquet")
        done = job(spark, f"{scratch_dir}/in", folder=f"{scratch_dir}/out")
    assert_same(done, duckdb_over(source), sql)


def test_topic_alerts_wait_for_thresholds_that_arrive_late(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    queue, controls = read_table(spark, source, "sensor_topic"), read_table(spark, source, "level_thresholds")
    middle = queue.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    # The first half of the records comes with a quarter of the commands.
    early = controls.agg(F.expr("percentile_approx(entered_at, 0.25)")).first()[0]
    for first in (True, False):
        for table, name, column, cut in ((queue, "sensor_topic", "timestamp", middle), (controls, "level_thresholds", "entered_at", early)):
            part = table.where((F.col(column) < F.lit(cut)) == F.lit(first))
            part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/{name}.parquet")
        done = streams.topic_threshold_alerts(spark, f"{scratch_dir}/in", folder=f"{scratch_dir}/out")
    assert_same(done, duckdb_over(source), streams.TOPIC_THRESHOLD_ALERTS_SQL)


@pytest.mark.parametrize(
    "job,table,number,sql",
    [
        (records.ingest_sensor_topic, "sensor_topic", "offset", records.INGEST_SENSOR_TOPIC_SQL),
        (records.dedupe_replayed_readings, "level_readings", "seq", records.DEDUPE_REPLAYED_READINGS_SQL),
        (records.latest_level_upsert, "level_readings", "seq", records.LATEST_LEVEL_UPSERT_SQL),
        (streams.topic_threshold_alerts, "sensor_topic", "offset", streams.TOPIC_THRESHOLD_ALERTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_late_rows_and_late_repeats_count_once_across_restarts(spark, data_dir, scratch_dir, job, table, number, sql):
    source = os.path.join(data_dir, "sf0.001")
    rows = read_table(spark, source, table)
    _copy_table(data_dir, "level_thresholds", f"{scratch_dir}/in")
    # The newest rows come first, then every third row, then all of them once more.
    middle = rows.agg(F.expr(f"percentile_approx({number}, 0.6)")).first()[0]
    for part in (rows.where(F.col(number) > middle), rows.where(F.col(number) % 3 == 0), rows):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/{table}.parquet")
        done = job(spark, f"{scratch_dir}/in", folder=f"{scratch_dir}/out")
    assert_same(done, duckdb_over(source), sql)
