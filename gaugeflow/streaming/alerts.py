"""Alerts on live streams: against limits that operators type on a stream of their own, or against a passing baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators import records
from gaugeflow.operators.alerts import dynamic_threshold_alert, valid_thresholds
from gaugeflow.operators.running import arrival_order
from gaugeflow.operators.scan import count_rows, highest
from gaugeflow.streaming.arrivals import first_arrivals
from gaugeflow.streaming.running import Before, running_from, start_steps

PLACE = ["partition", "offset"]
READING = [*PLACE, "sensor_id", "ts", "vc", "pt"]


def start_topic_alerts(topic_records: DataFrame, controls: DataFrame, topic: str, folder: str, trigger: dict | None = None):
    """Alert on records of a topic whose level exceeds the threshold last set when they were produced.

    One query reads both streams, each of which must keep its own order.  A threshold typed before a record was
    produced may arrive after it.  So alerts are final, in ``folder/alerts``, once a later command has arrived;
    until then ``folder/recent`` holds them as they stand, rewritten with each batch.  Tombstones and values that
    don't parse go to ``folder/quarantine``.  ``folder/arrived`` keeps the ranges of offsets seen, so repeats count once.
    """
    value = records.parse_topic_records(topic_records.where(F.col("topic") == topic), keep=("timestamp",)).withColumnRenamed("timestamp", "pt")
    both = value.unionByName(controls.select("ctl_id", "entered_at", "command"), allowMissingColumns=True)

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        commands = batch.where(F.col("ctl_id").isNotNull()).select("ctl_id", "entered_at", "command")
        new, arrived = first_arrivals(batch.where(F.col("offset").isNotNull()), "offset", before("arrived"), ("partition",))
        known, waiting = before("commands"), before("waiting")
        if known is not None:
            commands = commands.unionByName(known)
        readings = new.where("accepted").select(READING)
        if waiting is not None:
            readings = readings.unionByName(waiting)
        newest = F.lit(commands.agg(F.max(F.unix_micros("entered_at"))).first()[0]).cast("long")
        final = F.coalesce(F.unix_micros("pt") < newest, F.lit(False))
        alerts = dynamic_threshold_alert(readings, commands, keep=tuple(READING))
        return {
            "commands": commands,
            "arrived": arrived,
            "waiting": readings.where(~final),
            "quarantine": new.where("not accepted").select(*PLACE, "reason"),
            "alerts": alerts.where(final).drop("pt"),
            "recent": alerts.where(~final).drop("pt"),
        }

    return start_steps(both, step, folder, trigger)


def level_at(condition: Column) -> Column:
    """The row's level with its place in arrival order, where a condition holds: the highest of them is the latest."""
    return F.when(condition, F.struct(F.unix_micros("pt").alias("p"), F.col("seq").alias("s"), F.col("vc").alias("vc")))


def start_jump_alerts(readings: DataFrame, controls: DataFrame, limit: int, folder: str, trigger: dict | None = None, key: str = "sensor_id"):
    """Alert when a key's level jumps by more than the limit that operators had set last (``limit`` before any).

    One query reads both streams, each in its own order.  ``folder/levels`` keeps each key's number of readings and
    previous level, and ``folder/limits`` the commands that can still matter.  A limit may arrive after readings that
    it governs, so alerts are final, in ``folder/alerts``, once a later command has arrived; until then
    ``folder/recent`` holds them as they stand, and ``folder/waiting`` the readings.
    """
    columns = [key, "n", "seq", "vc", "prev_vc"]
    both = readings.select(key, "seq", "pt", "vc").unionByName(controls.select("ctl_id", "entered_at", "command"), allowMissingColumns=True)

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        commands = batch.where(F.col("ctl_id").isNotNull()).select("ctl_id", "entered_at", "command")
        rows = batch.where(F.col("seq").isNotNull()).select(key, "seq", "pt", "vc")
        specs = {"n": count_rows(), "prev": highest(level_at(F.col("vc").isNotNull()), inclusive=False)}
        done, levels = running_from(rows, key, arrival_order(), "pt", specs, before("levels"))
        done = done.where(F.col("vc").isNotNull()).withColumn("prev_vc", F.coalesce("prev.vc", F.lit(0)))
        jumps = done.select(*columns, "pt", F.abs(F.col("vc").cast("long") - F.col("prev_vc")).alias("jump"))
        if before("limits") is not None:
            commands, jumps = commands.unionByName(before("limits")), jumps.unionByName(before("waiting"))
        newest = commands.agg(F.max("entered_at")).first()[0]
        final = F.coalesce(F.col("pt") < F.lit(newest).cast("timestamp"), F.lit(False))
        alerts = dynamic_threshold_alert(jumps, commands, keep=(*columns, "pt"), level="jump", default=limit).withColumnRenamed("threshold", "limit_vc")

        # Rows to come are no older than the newest row; of the commands before it, only the last valid one counts.
        oldest = F.least(F.lit(rows.agg(F.max("pt")).first()[0]).cast("timestamp"), F.lit(newest).cast("timestamp"))
        order = F.struct("entered_at", "ctl_id")
        ruling = valid_thresholds(commands).where(F.col("entered_at") <= oldest).agg(F.max(order).alias("ruling"))
        limits = commands.join(F.broadcast(ruling)).where(F.col("ruling").isNull() | (order >= F.col("ruling"))).drop("ruling")
        return {
            "levels": levels,
            "limits": limits,
            "waiting": jumps.where(~final),
            "alerts": alerts.where(final).drop("pt"),
            "recent": alerts.where(~final).drop("pt"),
        }

    return start_steps(both, step, folder, trigger)


def start_expiring_jump_alerts(readings: DataFrame, jump: int, store_below: int, ttl_seconds: int, folder: str, trigger: dict | None = None, key: str = "sensor_id"):
    """Alert on jumps against each key's latest level under ``store_below``, which expires after ``ttl_seconds`` of arrival time.

    Alerts go to ``folder/alerts``.  ``folder/baselines`` keeps a key only until its baseline has expired, so silent
    keys leave no state.
    """
    ttl = ttl_seconds * 1_000_000

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        rows = batch.select(key, "seq", "pt", "vc")
        specs = {"base": highest(level_at(F.col("vc") < store_below), inclusive=False)}
        done, baselines = running_from(rows, key, arrival_order(), "pt", specs, before("baselines"))
        alive = F.unix_micros("pt") - F.col("base.p") < ttl
        alerts = done.withColumn("baseline", F.coalesce(F.when(alive, F.col("base.vc")), F.lit(0))).drop("base")
        alerts = alerts.where(F.abs(F.col("vc").cast("long") - F.col("baseline")) > jump)
        now = F.lit(rows.agg(F.max(F.unix_micros("pt"))).first()[0]).cast("long")
        return {"baselines": baselines.where(now - F.col("_base.p") < ttl), "alerts": alerts}

    return start_steps(readings, step, folder, trigger)
