"""Threshold alerts: a control stream's latest threshold, and a site table's alert levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.parsing import INTEGER_TEXT, strict_integer
from gaugeflow.operators.scan import DEFAULT_ROWS_PER_BUCKET, ROWS_PER_TASK, bucket_rows, highest, lowest, running

# Small tables are copied to every task only below this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def valid_thresholds(controls: DataFrame) -> DataFrame:
    """Controls whose command is exactly one integer (sign allowed, no spaces), with the value as ``n``."""
    n = strict_integer(F.col("command"), 32)
    return controls.where(F.col("command").rlike(INTEGER_TEXT)).withColumn("n", n).where(F.col("n").isNotNull())


def threshold_ranges(controls: DataFrame, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each valid control with the time range it governs: from its own arrival to the next valid control's.

    Order is (entered_at, ctl_id); of several controls at the same instant the
    highest id wins, because the others' ranges are empty.  The last range is
    open-ended (``until`` null).  This scans the control stream only.
    """
    valid = valid_thresholds(controls).select(
        F.unix_micros("entered_at").alias("at"), "ctl_id", "n", F.struct(F.unix_micros("entered_at").alias("at"), F.col("ctl_id")).alias("_key")
    )
    newest_first = [F.col("at").desc(), F.col("ctl_id").desc()]
    following = running(valid.withColumn("_neg", -F.col("at")), [], newest_first, "_neg", {"_next": lowest(F.col("_key"), inclusive=False)}, rows_per_bucket)
    return following.select("at", F.col("_next.at").alias("until"), "ctl_id", "n")


def dynamic_threshold_alert(
    readings: DataFrame,
    controls: DataFrame,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
    lookup_buckets: int = 10_000,
    limit: int = BROADCAST_ROW_LIMIT,
    keep: tuple[str, ...] = ("seq", "sensor_id", "ts", "vc"),
    level: str = "vc",
    default: int = 0,
) -> DataFrame:
    """Readings whose ``level`` exceeds the latest valid threshold set at or before their arrival (``default`` before any).

    The control ranges are cut into time buckets of equal width (about
    ``lookup_buckets`` over the readings' time span) and each reading is
    matched to the one range holding its arrival by an equi-join on the bucket
    plus a range filter.  The bucketed range table has at most
    ``lookup_buckets`` plus twice the number of controls rows, and it is
    broadcast only after counting it; the readings are never sorted.
    Thresholds are global and never apply backwards.
    """
    span = readings.agg(F.min(F.unix_micros("pt")).alias("lo"), F.max(F.unix_micros("pt")).alias("hi")).first()
    empty_out = readings.where(F.lit(False))
    if span["lo"] is None:
        return empty_out.select(*keep, F.lit(default).alias("threshold"), F.lit(None).cast("long").alias("ctl_id"))
    lo, hi = span["lo"], span["hi"]
    width = max(1, -(-(hi - lo + 1) // max(1, lookup_buckets)))
    ranges = threshold_ranges(controls, rows_per_bucket).where(F.col("until").isNull() | (F.col("until") > F.lit(lo)))
    until = F.coalesce(F.col("until"), F.lit(hi + 1))
    first_b = F.floor((F.greatest(F.col("at"), F.lit(lo)) - F.lit(lo)) / F.lit(width))
    last_b = F.floor((F.least(until, F.lit(hi + 1)) - 1 - F.lit(lo)) / F.lit(width))
    cut = ranges.where(until > F.col("at")).select(
        "at", until.alias("until"), "ctl_id", "n", F.explode(F.sequence(first_b, F.greatest(first_b, last_b))).alias("_b")
    )
    cut = checked_broadcast(cut, limit)
    pt = F.unix_micros(F.col("r.pt"))
    r = readings.where(F.col(level).isNotNull()).withColumn("_b", F.floor((F.unix_micros("pt") - F.lit(lo)) / F.lit(width))).alias("r")
    matched = r.join(cut.alias("c"), (F.col("r._b") == F.col("c._b")) & (pt >= F.col("c.at")) & (pt < F.col("c.until")), "left")
    threshold = F.coalesce(F.col("c.n"), F.lit(default))
    return matched.where(F.col(f"r.{level}") > threshold).select(
        *[F.col(f"r.{name}") for name in keep], threshold.alias("threshold"), F.col("c.ctl_id").alias("ctl_id")
    )


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(small)`` when it has at most ``limit`` rows, else the plain frame (a shuffle join)."""
    size = small.limit(limit + 1).count()
    return F.broadcast(small) if size <= limit else small


def join_sites(readings: DataFrame, sites: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Readings enriched with their site row; exact id match; readings without a site are dropped."""
    s = sites.select("sensor_id", "site_name", "basin", "alert_level")
    joined = readings.join(checked_broadcast(s, limit), "sensor_id", "inner")
    return joined.select("seq", "sensor_id", "ts", "vc", "site_name", "basin", "alert_level")


def site_level_alerts(readings: DataFrame, sites: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Readings above their site's alert level; null levels never alert."""
    enriched = join_sites(readings.where(F.col("vc").isNotNull()), sites.where(F.col("alert_level").isNotNull()), limit)
    return enriched.where(F.col("vc") > F.col("alert_level")).select("seq", "sensor_id", "ts", "vc", "alert_level", "site_name")


def alert_episodes(readings: DataFrame, sites: DataFrame, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Longest runs of a sensor's readings above its site's alert level, in order of event time.

    Readings above the level belong together when the latest earlier one at or below it is the same.  One ordered
    scan finds that one, and the reading just before, by which replayed copies are left out.
    """
    levels = join_sites(readings.where(F.col("vc").isNotNull()), sites.where(F.col("alert_level").isNotNull()))
    here, above = F.struct("ts", "seq"), F.col("vc") > F.col("alert_level")
    specs = {"_below": highest(F.when(~above, here), inclusive=False), "_previous": highest(here, inclusive=False)}
    # A few sites may have most readings; small buckets spread them evenly over the tasks.
    target = min(bucket_rows(levels, rows_per_bucket), ROWS_PER_TASK // 2)
    scanned = running(levels, ["sensor_id"], [F.col("ts").asc(), F.col("seq").asc()], "ts", specs, target)
    episodes = scanned.where(above & ~F.col("_previous").eqNullSafe(here)).groupBy("sensor_id", "site_name", "alert_level", "_below")
    grouped = episodes.agg(F.min(here).alias("_first"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("cnt"), F.max("vc").alias("peak_vc"))
    first = F.col("_first.seq").alias("first_seq"), F.col("_first.ts").alias("start_ts")
    return grouped.select("sensor_id", first[0], "site_name", "alert_level", first[1], "end_ts", "cnt", "peak_vc")
