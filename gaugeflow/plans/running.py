"""Jobs emitting one row per reading with the sensor's running state in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import folds, running
from gaugeflow.operators.prefix import Parts, running_fold, smoothing
from gaugeflow.operators.scan import count_rows
from gaugeflow.session import new_path
from gaugeflow.streaming.jobs import read_batches
from gaugeflow.streaming.running import start_running
from gaugeflow.tables import read_table, stream_table

# Per sensor, in arrival order, up to and including the current row.
_W = "WINDOW w AS (PARTITION BY sensor_id ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _readings(spark, root):
    return read_table(spark, root, "level_readings")


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's running level sum with its first reading's seq and ts."""
    return running.running_sum(_readings(spark, root))


RUNNING_SUM_SQL = f"""
SELECT sensor_id, row_number() OVER w AS n, first_value(seq) OVER w AS first_seq, first_value(ts) OVER w AS first_ts,
       CAST(coalesce(sum(vc) OVER w, 0) AS BIGINT) AS sum_vc
FROM level_readings {_W}
"""


def running_total(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's 64-bit level total so far."""
    return running.running_total(_readings(spark, root))


RUNNING_TOTAL_SQL = f"SELECT sensor_id, row_number() OVER w AS n, CAST(coalesce(sum(vc) OVER w, 0) AS BIGINT) AS total FROM level_readings {_W}"


def running_avg(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the mean of the sensor's levels so far."""
    return running.running_avg(_readings(spark, root))


RUNNING_AVG_SQL = f"SELECT sensor_id, row_number() OVER w AS n, CAST(avg(vc) OVER w AS DOUBLE) AS avg_vc FROM level_readings {_W}"


def running_min_max(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's smallest and largest level so far, with its first reading's ts."""
    return running.running_min_max(_readings(spark, root))


RUNNING_MIN_MAX_SQL = f"""
SELECT sensor_id, row_number() OVER w AS n, first_value(ts) OVER w AS first_ts, min(vc) OVER w AS min_vc, max(vc) OVER w AS max_vc
FROM level_readings {_W}
"""


def running_min_max_by(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the whole earliest readings holding the sensor's minimum and maximum so far."""
    return running.running_min_max_by(_readings(spark, root))


RUNNING_MIN_MAX_BY_SQL = f"""
WITH s AS (
  SELECT sensor_id, row_number() OVER w AS n,
         min(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'p': epoch_us(pt), 's': seq, 'ts': ts}} END) OVER w AS lo,
         max(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'p': -epoch_us(pt), 's': -seq, 'ts': ts}} END) OVER w AS hi
  FROM level_readings {_W})
SELECT sensor_id, n, lo.s AS min_seq, lo.ts AS min_ts, lo.vc AS min_vc, -hi.s AS max_seq, hi.ts AS max_ts, hi.vc AS max_vc FROM s
"""


def running_reduce(spark: SparkSession, root: str) -> DataFrame:
    """The left fold per sensor: first ts kept, levels added."""
    return running.running_reduce(_readings(spark, root))


RUNNING_REDUCE_SQL = f"""
SELECT sensor_id, row_number() OVER w AS n, first_value(ts) OVER w AS ts, CAST(sum(vc) OVER w AS BIGINT) AS vc
FROM level_readings {_W}
"""


def running_top3(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far, duplicates kept."""
    return folds.running_top_k(_readings(spark, root), k=3)


RUNNING_TOP3_SQL = f"""
SELECT sensor_id, row_number() OVER w AS n,
       CAST(coalesce(list_slice(list_sort(list(vc) FILTER (WHERE vc IS NOT NULL) OVER w, 'DESC'), 1, 3), []) AS INTEGER[]) AS top
FROM level_readings {_W}
"""


def value_histogram_running(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's map from level to count so far."""
    return folds.running_histogram(_readings(spark, root))


VALUE_HISTOGRAM_RUNNING_SQL = f"""
SELECT sensor_id, row_number() OVER w AS n,
       coalesce(histogram(vc) FILTER (WHERE vc IS NOT NULL) OVER w, MAP {{}}) AS hist
FROM level_readings {_W}
"""


def value_histogram_final(spark: SparkSession, root: str) -> DataFrame:
    """Rows per sensor and level over the whole stream."""
    return folds.final_histogram(_readings(spark, root))


VALUE_HISTOGRAM_FINAL_SQL = "SELECT sensor_id, vc, count(*) AS cnt FROM level_readings WHERE vc IS NOT NULL GROUP BY sensor_id, vc"


def jump_alert(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose level jumps by more than 10 from the sensor's previous level (0 at first)."""
    return running.jump_alert(_readings(spark, root))


JUMP_ALERT_SQL = f"""
WITH o AS (
  SELECT sensor_id, seq, vc, row_number() OVER w AS n,
         coalesce(last_value(vc IGNORE NULLS) OVER b, 0) AS prev_vc
  FROM level_readings {_W}, b AS (PARTITION BY sensor_id ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT sensor_id, n, seq, vc, prev_vc FROM o WHERE vc IS NOT NULL AND abs(vc - prev_vc) > 10
"""


def jump_alert_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Jump alerts against a baseline stored only below 30 and valid for 10 s of processing time."""
    return running.jump_alert_ttl(_readings(spark, root))


BASELINES_SQL = f"""
WITH o AS (
  SELECT sensor_id, seq, vc, pt, row_number() OVER w AS n,
         last_value(CASE WHEN vc < 30 THEN {{'vc': vc, 'p': epoch_us(pt)}} END IGNORE NULLS) OVER b AS base
  FROM level_readings {_W}, b AS (PARTITION BY sensor_id ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
t AS (SELECT *, CASE WHEN base IS NOT NULL AND epoch_us(pt) - base.p < 10000000 THEN base.vc ELSE 0 END AS baseline FROM o)
"""

JUMP_ALERT_TTL_SQL = f"{BASELINES_SQL} SELECT sensor_id, n, seq, vc, baseline FROM t WHERE vc IS NOT NULL AND abs(vc - baseline) > 10"


def shard_running_count(spark: SparkSession, root: str, shards: int = 4, folder: str | None = None) -> DataFrame:
    """After each reading, the count of rows its shard (seq mod 4) has seen.

    The readings are a stream; called again with the same ``folder``, it goes on from the saved counts with new files.
    """
    folder = folder or new_path(spark, "shard-counts")
    rows = stream_table(spark, root, "level_readings").select(F.pmod("seq", F.lit(shards)).cast("int").alias("shard"), "seq", "pt")
    start_running(rows, "shard", running.arrival_order(), "pt", {"cnt": count_rows()}, folder, {"availableNow": True}).awaitTermination()
    return read_batches(spark, f"{folder}/rows", "shard int, cnt long, seq long")


SHARD_RUNNING_COUNT_SQL = """
SELECT CAST(seq % 4 AS INTEGER) AS shard, row_number() OVER (PARTITION BY seq % 4 ORDER BY pt, seq) AS cnt, seq FROM level_readings
"""


def running_smoothed_level(spark: SparkSession, root: str, weight: float = 0.2) -> DataFrame:
    """After each reading, the sensor's exponentially smoothed level."""
    parts, smooth = smoothing(F.col("vc"), weight)

    def rule(earlier: Parts, later: Parts) -> Parts:
        return smooth(earlier, later) | {"n": earlier["n"] + later["n"]}

    readings = _readings(spark, root).select("sensor_id", "seq", "pt", "vc")
    folded = running_fold(readings, parts | {"n": F.lit(1).cast("long")}, rule)
    return folded.select("sensor_id", "n", "seq", F.nanvl("smoothed", F.lit(None).cast("double")).alias("smoothed"))
