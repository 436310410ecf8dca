"""Jobs over single records: ingest, project, filter, flat-map, tokenise, split, route, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import records as R
from gaugeflow.plans.sqlparts import parse_fields
from gaugeflow.session import new_path
from gaugeflow.sinks.folders import print_rows, written_apart, written_outputs
from gaugeflow.streaming.arrivals import start_deduplication, start_topic_ingest
from gaugeflow.streaming.jobs import read_batches, start_line_ingest
from gaugeflow.streaming.upsert import current_table, stream_latest_levels
from gaugeflow.tables import LEVEL_READINGS, read_table, stream_table


def _ingested(spark: SparkSession, folder: str, keys: str) -> DataFrame:
    """Readings and rejects of an ingest as one table; rejects have no reading."""
    readings = read_batches(spark, f"{folder}/readings", f"{keys}, sensor_id string, ts long, vc int")
    rejects = read_batches(spark, f"{folder}/quarantine", f"{keys}, reason string").drop("reason")
    return readings.withColumn("accepted", F.lit(True)).unionByName(rejects.withColumn("accepted", F.lit(False)), allowMissingColumns=True)


def ingest_reading_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every raw line parsed into a typed reading, or marked rejected (``accepted = false``).

    The lines are read as a stream that writes ``readings`` and ``quarantine`` below ``folder``; called again
    with the same folder, it takes only lines from new files.
    """
    folder = folder or new_path(spark, "line-ingest")
    lines = stream_table(spark, root, "reading_lines")
    start_line_ingest(lines, f"{folder}/readings", f"{folder}/quarantine", f"{folder}/checkpoint", {"availableNow": True}).awaitTermination()
    return _ingested(spark, folder, "line_id long")


INGEST_READING_LINES_SQL = f"SELECT line_id, {parse_fields('line')} FROM reading_lines"


def ingest_sensor_topic(spark: SparkSession, root: str, topic: str = "water-levels", folder: str | None = None) -> DataFrame:
    """Records of one topic from the earliest offset, one per offset, decoded and parsed.

    The records are read as a stream that writes ``readings`` and ``quarantine`` below ``folder`` and resumes there.
    No record is too late, and no repeat, however long after the first delivery it arrives.
    """
    folder = folder or new_path(spark, "topic-ingest")
    start_topic_ingest(stream_table(spark, root, "sensor_topic"), topic, folder, {"availableNow": True}).awaitTermination()
    return _ingested(spark, folder, "topic string, partition int, offset long")


INGEST_SENSOR_TOPIC_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM sensor_topic WHERE topic = 'water-levels'),
d AS (SELECT topic, "partition", "offset", decode(value) AS v FROM r)
SELECT topic, "partition", "offset", {parse_fields('v')} FROM d
"""


def union_reading_sources(spark: SparkSession, root: str) -> DataFrame:
    """Readings from the reading table, the line source and the topic source as one bag."""
    table = read_table(spark, root, "level_readings").select(F.lit("readings").alias("source"), "sensor_id", "ts", "vc")
    lines = R.accepted_readings(R.parse_lines(read_table(spark, root, "reading_lines"))).select(
        F.lit("lines").alias("source"), "sensor_id", "ts", "vc"
    )
    topic = R.decode_topic_records(read_table(spark, root, "sensor_topic"), "water-levels").where("accepted").select(
        F.lit("topic").alias("source"), "sensor_id", "ts", "vc"
    )
    return R.union_all(table, lines, topic)


UNION_READING_SOURCES_SQL = f"""
SELECT 'readings' AS source, sensor_id, ts, vc FROM level_readings
UNION ALL
SELECT 'lines', sensor_id, ts, vc FROM (SELECT {parse_fields('line')} FROM reading_lines) WHERE accepted
UNION ALL
SELECT 'topic', sensor_id, ts, vc FROM (
  SELECT {parse_fields('v')} FROM (SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
                                  FROM sensor_topic WHERE topic = 'water-levels')) WHERE accepted
"""


def project_sensor_id(spark: SparkSession, root: str) -> DataFrame:
    """The sensor id of every reading, one row per input row."""
    return R.project_sensor_id(read_table(spark, root, "level_readings"))


PROJECT_SENSOR_ID_SQL = "SELECT sensor_id FROM level_readings"


def filter_sensor(spark: SparkSession, root: str, sensor: str = "ws1") -> DataFrame:
    """The readings of one sensor, compared exactly."""
    return R.filter_sensor(read_table(spark, root, "level_readings"), sensor)


FILTER_SENSOR_SQL = "SELECT seq, sensor_id, ts, vc, timezone('UTC', pt) AS pt FROM level_readings WHERE sensor_id = 'ws1'"


def flat_map_sensor_fields(spark: SparkSession, root: str, first: str = "ws1", second: str = "ws2") -> DataFrame:
    """Zero, one or two field values per reading, depending on the sensor."""
    return R.flat_map_sensor_fields(read_table(spark, root, "level_readings"), first, second)


FLAT_MAP_SENSOR_FIELDS_SQL = """
SELECT seq, sensor_id, 0 AS pos, 'vc' AS field, CAST(vc AS BIGINT) AS value FROM level_readings WHERE sensor_id = 'ws1'
UNION ALL SELECT seq, sensor_id, 0, 'ts', ts FROM level_readings WHERE sensor_id = 'ws2'
UNION ALL SELECT seq, sensor_id, 1, 'vc', CAST(vc AS BIGINT) FROM level_readings WHERE sensor_id = 'ws2'
"""


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per single-space token of every text line, with its position."""
    return R.tokenize(read_table(spark, root, "word_lines"))


TOKENS_SQL = """
WITH t AS (SELECT line_id, CASE WHEN line = '' THEN ['']
                                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
           FROM word_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t
"""

TOKENIZE_LINES_SQL = TOKENS_SQL


def explode_int_list(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One row per valid integer element of each comma-separated threshold command; the others go to quarantine."""
    commands = read_table(spark, root, "level_thresholds")
    return written_apart(R.explode_int_list(commands), R.int_list_rejects(commands), folder or new_path(spark, "int-lists"))


EXPLODE_INT_LIST_SQL = """
WITH t AS (SELECT ctl_id, string_split(command, ',') AS parts FROM level_thresholds WHERE command IS NOT NULL),
e AS (SELECT ctl_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS el FROM t),
c AS (SELECT ctl_id, pos, regexp_replace(regexp_replace(el, '^ +', ''), ' +$', '') AS x FROM e)
SELECT ctl_id, pos, TRY_CAST(x AS INTEGER) AS n FROM c
WHERE regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL
"""


def split_odd_even(spark: SparkSession, root: str) -> DataFrame:
    """Both branches of the odd/even split, tagged by branch."""
    readings = read_table(spark, root, "level_readings").select("seq", "vc")
    odd, even = R.split_odd_even(readings)
    return written_outputs(R.tag_branches({"odd": odd, "even": even}), "branches", "branch")


SPLIT_ODD_EVEN_SQL = """
SELECT 'odd' AS branch, seq, vc FROM level_readings WHERE vc % 2 <> 0
UNION ALL SELECT 'even', seq, vc FROM level_readings WHERE vc % 2 = 0
"""


def route_side_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its route: ws1, ws2 or main."""
    readings = read_table(spark, root, "level_readings").select("seq", "sensor_id", "ts", "vc")
    return written_outputs(R.route(readings), "routes", "route")


ROUTE_SIDE_OUTPUTS_SQL = """
SELECT CASE WHEN sensor_id = 'ws1' THEN 'ws1' WHEN sensor_id = 'ws2' THEN 'ws2' ELSE 'main' END AS route,
       seq, sensor_id, ts, vc FROM level_readings
"""


def connect_readings_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Readings and threshold commands mapped to one row type and merged."""
    return R.connect(read_table(spark, root, "level_readings"), read_table(spark, root, "level_thresholds"))


CONNECT_READINGS_THRESHOLDS_SQL = """
SELECT 'reading' AS side, seq AS id, timezone('UTC', pt) AS at, sensor_id AS text, vc AS n FROM level_readings
UNION ALL
SELECT 'control', ctl_id, timezone('UTC', entered_at), command, CAST(NULL AS INTEGER) FROM level_thresholds
"""


def dedupe_replayed_readings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One row per arrival number: replays of an at-least-once source removed on a stream with bounded state.

    Called again with the same ``folder``, the stream goes on with new files.
    """
    folder = folder or new_path(spark, "deduplicated")
    start_deduplication(stream_table(spark, root, "level_readings"), folder, {"availableNow": True}).awaitTermination()
    return read_batches(spark, f"{folder}/rows", LEVEL_READINGS)


DEDUPE_REPLAYED_READINGS_SQL = "SELECT DISTINCT seq, sensor_id, ts, vc, timezone('UTC', pt) AS pt FROM level_readings"


def print_labelled_readings(spark: SparkSession, root: str, label: str = "readings") -> DataFrame:
    """Readings tagged with a label; the first 20 are printed to the console, and all are returned."""
    labelled = R.label(read_table(spark, root, "level_readings"), label)
    print_rows(labelled, 20)
    return labelled


PRINT_LABELLED_READINGS_SQL = "SELECT 'readings' AS label, seq, sensor_id, ts, vc FROM level_readings"


def latest_level_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each sensor's latest non-null reading: the readings are streamed and merged batch by batch into a table.

    Called again with the same ``folder``, new files are merged into the table there.
    """
    folder = folder or new_path(spark, "latest-levels")
    stream = stream_table(spark, root, "level_readings")
    stream_latest_levels(stream, f"{folder}/table", f"{folder}/checkpoint", {"availableNow": True}).awaitTermination()
    return current_table(spark, f"{folder}/table").select("sensor_id", "seq", "ts", "vc", "pt")


LATEST_LEVEL_UPSERT_SQL = """
SELECT sensor_id, seq, ts, vc, timezone('UTC', pt) AS pt FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY pt DESC, seq DESC) AS rn
  FROM level_readings WHERE vc IS NOT NULL) WHERE rn = 1
"""


def ingest_typed_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write lines ``(kind, line)`` as typed rows to ``folder/accepted/kind=<kind>``, rejected ones to ``folder/quarantine``.

    Returns every line with its fields, and whether it was accepted.
    """
    parsed = R.parse_typed_lines(lines)
    parsed.where("accepted").drop("accepted", "reason").write.mode("error").partitionBy("kind").parquet(f"{folder}/accepted")
    parsed.where("NOT accepted").select("kind", "line", "reason").write.mode("error").parquet(f"{folder}/quarantine")
    return parsed.drop("reason").select("kind", "line", "empno", "name", "deptno", "ts", "accepted")
