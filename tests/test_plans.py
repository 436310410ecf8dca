"""Plan shapes: pushdown, pruning, bucketed exchanges, rank-limit pushdown, no Python in native jobs."""

import os

import pytest

from gaugeflow.operators.running import shard_running_count
from gaugeflow.plans import joins, lateness, records, running, windows
from gaugeflow.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_filter_reaches_the_scan(spark, folder, capsys):
    text = plan_text(records.filter_sensor(spark, folder), capsys)
    assert "EqualTo(sensor_id,ws1)" in text


def test_projection_prunes_columns(spark, folder, capsys):
    text = plan_text(records.project_sensor_id(spark, folder), capsys)
    assert "ReadSchema: struct<sensor_id:string>" in text


def shard_counts(spark, folder):
    return shard_running_count(read_table(spark, folder, "level_readings"))


@pytest.mark.parametrize("job", [running.running_sum, running.jump_alert, running.running_top3, shard_counts, windows.window_count_sliding])
def test_keyed_prefixes_exchange_on_key_and_bucket(spark, folder, capsys, job):
    text = plan_text(job(spark, folder), capsys)
    assert "_bucket" in text and "hashpartitioning(" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_stream_wide_watermark_is_bucketed(spark, folder, capsys):
    text = plan_text(lateness.lateness_audit(spark, folder), capsys)
    assert "hashpartitioning(_bucket" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_top_n_limit_is_pushed_below_the_shuffle(spark, folder, capsys):
    text = plan_text(windows.topn_event_window(spark, folder), capsys)
    assert "WindowGroupLimit" in text


def test_small_site_table_is_broadcast(spark, folder, capsys):
    text = plan_text(joins.join_broadcast_sites(spark, folder), capsys)
    assert "BroadcastExchange" in text or "BroadcastHashJoin" in text


def test_interval_join_is_an_equi_join_on_time_buckets(spark, folder, capsys):
    text = plan_text(joins.join_interval(spark, folder), capsys)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_a_hot_key_is_cut_into_bounded_buckets(spark):
    from pyspark.sql import functions as F

    from gaugeflow.operators.running import running_sum
    from gaugeflow.operators.scan import BUCKET, add_time_buckets
    from gaugeflow.sources.generated import synthetic_readings

    readings = synthetic_readings(spark, 20_000, sensors=3, seed=1)
    # Made-up skew for the test: nine rows in ten belong to one sensor.
    skewed = readings.withColumn("sensor_id", F.when(F.col("seq") % 10 != 0, F.lit("hot")).otherwise(F.col("sensor_id")))
    buckets = add_time_buckets(skewed, "pt", 1000).where(F.col("sensor_id") == "hot").groupBy(BUCKET).count()
    sizes = [r["count"] for r in buckets.collect()]
    assert len(sizes) >= 15 and max(sizes) <= 1000
    sums = running_sum(skewed, rows_per_bucket=1000).where(F.col("sensor_id") == "hot")
    assert sums.agg(F.max("n")).first()[0] == skewed.where(F.col("sensor_id") == "hot").count()
