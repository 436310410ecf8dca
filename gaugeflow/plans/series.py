"""Jobs that turn readings into series and reports for people: thinned, regular, hourly, by river basin."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import window_start_ms
from gaugeflow.operators import series
from gaugeflow.operators.alerts import checked_broadcast
from gaugeflow.plans.sqlparts import floor_to
from gaugeflow.tables import read_table


def _sound_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a possible level; others come from faulty sensors."""
    return read_table(spark, root, "level_readings").where(F.col("vc").between(0, 99))


def thin_level_series(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The readings that matter: those whose level moved by more than 10 since the last one kept of their sensor."""
    return series.thin_series(read_table(spark, root, "level_readings"), limit)


def resample_levels(spark: SparkSession, root: str, step_ms: int = 60_000, max_age_ms: int = 3_600_000) -> DataFrame:
    """Each sensor's latest known level at every full minute, carried through quiet times for up to an hour."""
    return series.resample(read_table(spark, root, "level_readings"), step_ms, max_age_ms)


RESAMPLE_LEVELS_SQL = f"""
WITH p AS (SELECT *, unnest(range(-{floor_to('-ts', 60000)}, ts + 3600001, 60000)) AS at_ms FROM level_readings WHERE vc IS NOT NULL),
b AS (SELECT sensor_id, at_ms, max({{'ts': ts, 'seq': seq, 'vc': vc}}) AS r FROM p GROUP BY ALL)
SELECT sensor_id, at_ms, r.vc AS vc, at_ms - r.ts AS age_ms FROM b
"""


def hourly_level_rise(spark: SparkSession, root: str) -> DataFrame:
    """How far each sensor's water rose at most within each hour, and between which times."""
    return series.steepest_rises(_sound_readings(spark, root))


HOURLY_LEVEL_RISE_SQL = f"""
WITH r AS (SELECT DISTINCT sensor_id, ts, vc, {floor_to('ts', 3600000)} AS hour_start FROM level_readings WHERE vc BETWEEN 0 AND 99),
m AS (SELECT a.sensor_id, a.hour_start, max({{'rise': b.vc - a.vc, 'b': -b.ts, 'a': -a.ts}}) AS m
      FROM r a JOIN r b ON a.sensor_id = b.sensor_id AND a.hour_start = b.hour_start AND a.ts < b.ts AND a.vc < b.vc GROUP BY ALL)
SELECT sensor_id, hour_start, coalesce(m.rise, 0) AS rise, -m.a AS from_ts, -m.b AS to_ts
FROM (SELECT DISTINCT sensor_id, hour_start FROM r) LEFT JOIN m USING (sensor_id, hour_start)
"""


def basin_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """Levels and flooded sensors of each river basin by the hour, from cleaned readings that count once each.

    Readings are summed up by sensor and hour first, so only these sums meet the sites.
    """
    sensor = F.translate(F.trim("sensor_id"), ascii_uppercase, ascii_lowercase).alias("sensor_id")
    readings = _sound_readings(spark, root).select(sensor, "ts", "vc").distinct()
    hours = readings.groupBy("sensor_id", window_start_ms(F.col("ts"), series.HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("vc").alias("sum_vc"), F.max("vc").alias("max_vc")
    )
    sites = read_table(spark, root, "sensor_sites").select("sensor_id", "basin", "alert_level")
    placed = hours.join(checked_broadcast(sites), "sensor_id", "left")
    return placed.groupBy("basin", "hour_start").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.sum("cnt").alias("cnt"),
        (F.sum("sum_vc") / F.sum("cnt")).alias("avg_vc"),
        F.max("max_vc").alias("max_vc"),
        F.count_if(F.col("max_vc") > F.col("alert_level")).alias("flooded"),
    )


BASIN_HOURLY_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT translate(trim(sensor_id, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS sensor_id, ts, vc
           FROM level_readings WHERE vc BETWEEN 0 AND 99)
SELECT basin, {floor_to('ts', 3600000)} AS hour_start, count(DISTINCT sensor_id) AS sensors, count(*) AS cnt, avg(vc) AS avg_vc,
       max(vc) AS max_vc, count(DISTINCT sensor_id) FILTER (vc > alert_level) AS flooded
FROM r LEFT JOIN sensor_sites USING (sensor_id) GROUP BY ALL
"""
