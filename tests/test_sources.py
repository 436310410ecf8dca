"""Sources: generated, literal, custom and text inputs."""

import os

from pyspark.sql import functions as F

from gaugeflow.sources import custom, generated, text
from gaugeflow.tables import LEVEL_READINGS


def test_sequence_maps_each_index(spark):
    out = generated.sequence(spark, 100, lambda i: F.concat(F.lit("n-"), i.cast("string")), partitions=4)
    assert sorted(r.value for r in out.collect()) == sorted(f"n-{i}" for i in range(100))


def test_synthetic_readings_are_seeded_and_in_range(spark):
    a = generated.synthetic_readings(spark, 1000, sensors=3, seed=5, partitions=4)
    b = generated.synthetic_readings(spark, 1000, sensors=3, seed=5, partitions=2)
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in LEVEL_READINGS]
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(F.min("vc"), F.max("vc"), F.count_distinct("sensor_id")).first()
    assert 0 <= stats[0] and stats[1] <= 99 and stats[2] == 3


def test_literal_rows(spark):
    out = generated.from_rows(spark, [("ws1", 1, 1), ("ws2", 2, 2)], "id string, ts long, vc int")
    assert out.count() == 2


def test_custom_source_batch_and_stream(spark):
    batch = custom.read_numbered(spark, 100, partitions=3)
    assert batch.rdd.getNumPartitions() == 3
    assert sorted(r.n for r in batch.collect()) == list(range(100))
    query = custom.stream_numbered(spark, 30).writeStream.format("memory").queryName("numbered").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.value for r in spark.table("numbered").collect()) == sorted(f"record-{i}" for i in range(30))


def test_text_lines_keep_every_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "words.txt")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("low tide \n\n  flood\twarning\nRiver\n")
    assert [r.value for r in text.read_lines(spark, path).collect()] == ["low tide ", "", "  flood\twarning", "River"]
