"""Layout invariants and sink round trips."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from gaugeflow.operators import layout
from gaugeflow.plans import records
from gaugeflow.plans import layout as layout_jobs
from gaugeflow.sinks import custom, rolling_files
from gaugeflow.tables import read_table


def test_round_robin_is_even_and_physical(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = layout_jobs.rebalance_round_robin(spark, folder, 8)
    sizes = [r["count"] for r in out.groupBy("part").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert out.count() == read_table(spark, folder, "level_readings").count()
    mismatched = out.where(F.col("part") != F.spark_partition_id()).count()
    assert mismatched == 0


def test_round_robin_keeps_all_rows_of_a_shuffled_wide_input(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "sf0.01"), "level_readings")
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        wide = rows.withColumn("filler", F.repeat(F.col("sensor_id"), F.lit(128))).repartition("seq")
        sizes = [r["count"] for r in layout.round_robin(wide, 8).groupBy("part").count().collect()]
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sum(sizes) == rows.count() and max(sizes) - min(sizes) <= 1


def test_custom_partition_keeps_a_key_together(spark, data_dir):
    out = layout_jobs.partition_custom(spark, os.path.join(data_dir, "odd"), 3)
    assert out.where((F.col("part") < 0) | (F.col("part") > 2)).count() == 0
    assert out.groupBy("sensor_id").agg(F.count_distinct("part").alias("k")).where("k > 1").count() == 0
    assert out.where(F.col("part") != F.spark_partition_id()).count() == 0


def test_task_setup_runs_once_per_task(spark, data_dir):
    readings = read_table(spark, os.path.join(data_dir, "sf0.001"), "level_readings").repartition(4)
    out = layout.prefix_with_task_index(readings, "p-")
    rows = out.collect()
    assert all(r.value.startswith("p-") for r in rows)
    assert {r.task for r in rows} == {0, 1, 2, 3}


def test_rolling_files_respect_size_and_names(spark, scratch_dir):
    lines = spark.createDataFrame([(f"line {i:04d} " + "x" * 40,) for i in range(200)], "value string").repartition(3)
    folder = os.path.join(scratch_dir, "out")
    os.makedirs(folder)
    rolling_files.write_rolling_text(lines, folder, "pre-", ".txt", max_bytes=300)
    names = [n for n in os.listdir(folder) if not n.startswith("_")]
    assert names and all(n.startswith("pre-") and n.endswith(".txt") for n in names)
    assert all(os.path.getsize(os.path.join(folder, n)) <= 300 for n in names)
    back = sorted(r.value for r in rolling_files.read_rolling_text(spark, folder, "pre-", ".txt").collect())
    assert back == sorted(r.value for r in lines.collect())
    assert not os.listdir(os.path.join(folder, "_staging"))


def test_a_commit_moves_no_files(scratch_dir, monkeypatch):
    writer = rolling_files.RollingTextWriter({"path": scratch_dir, "prefix": "ws-", "suffix": ".log", "maxBytes": "10"})
    tasks = [writer.write(iter([pa.RecordBatch.from_pydict({"value": [f"line {i}" for i in range(50)]})])) for _ in range(2)]
    moved = []
    replace = os.replace
    monkeypatch.setattr(os, "replace", lambda source, target: (moved.append(target), replace(source, target)))
    writer.commit(tasks)
    assert len(moved) == 1  # the list that makes all 100 files visible
    assert len([n for n in os.listdir(scratch_dir) if n.startswith("ws-")]) == 100
    writer.commit([])
    writer.commit([writer.write(iter([pa.RecordBatch.from_pydict({"value": ["again"]})]))])
    assert len([n for n in os.listdir(scratch_dir) if n.startswith("ws-")]) == 100


def test_folders_whose_lists_name_single_files_can_be_read(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "_commits"))
    for name, text in (("ws-a.log", "one\n\n"), ("ws-b.log", "two\n"), ("_commits/first", "ws-a.log\nws-b.log")):
        with open(os.path.join(scratch_dir, name), "w") as handle:
            handle.write(text)
    assert sorted(r.value for r in rolling_files.read_rolling_text(spark, scratch_dir, "ws-", ".log").collect()) == ["", "one", "two"]


def test_custom_writer_discards_a_failed_task(spark, scratch_dir):
    writer = custom.RowStoreWriter(scratch_dir, ("sensor_id",))

    class Row(dict):
        def __getitem__(self, key):
            return dict.__getitem__(self, key)

    writer.open(0, 0)
    writer.process(Row(sensor_id="ws1"))
    writer.close(RuntimeError("made-up failure"))
    assert os.listdir(scratch_dir) == []
    writer.open(1, 0)
    writer.process(Row(sensor_id="ws2"))
    writer.close(None)
    assert len(os.listdir(scratch_dir)) == 1


def test_routes_are_written_as_separate_outputs(spark, data_dir, scratch_dir):
    from gaugeflow.plans import records as record_jobs
    from gaugeflow.sinks.folders import write_outputs_by

    routed = record_jobs.route_side_outputs(spark, os.path.join(data_dir, "sf0.001"))
    target = os.path.join(scratch_dir, "routes")
    write_outputs_by(routed, target, "route")
    assert sorted(n for n in os.listdir(target) if n.startswith("route=")) == ["route=main", "route=ws1", "route=ws2"]
    assert spark.read.parquet(target).count() == routed.count()


def test_threshold_alerts_on_a_stream_match_batch(spark, data_dir, scratch_dir):
    from gaugeflow.operators.alerts import dynamic_threshold_alert
    from gaugeflow.streaming.state import threshold_alerts_batches
    from gaugeflow.tables import stream_table

    folder = os.path.join(data_dir, "sf0.001")
    controls = lambda: read_table(spark, folder, "level_thresholds")
    out = os.path.join(scratch_dir, "alerts")
    threshold_alerts_batches(stream_table(spark, folder, "level_readings"), controls, out, os.path.join(scratch_dir, "ckpt"), {"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out).drop("batch")
    expected = dynamic_threshold_alert(read_table(spark, folder, "level_readings"), controls())
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_routes_are_written_as_separate_outputs(spark, data_dir):
    out = records.route_side_outputs(spark, os.path.join(data_dir, "sf0.001"))
    folders = {os.path.basename(os.path.dirname(f)) for f in out.inputFiles()}
    assert folders == {"route=main", "route=ws1", "route=ws2"}
