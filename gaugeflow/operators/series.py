"""Each sensor's readings as a series: thinned, resampled to a regular grid, and searched for the steepest rise."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gaugeflow.functions.batches import key_runs
from gaugeflow.functions.timecols import window_start_ms
from gaugeflow.operators.scan import BUCKET, DEFAULT_ROWS_PER_BUCKET, add_time_buckets, dealt, measure_layout
from gaugeflow.session import ship_by_value
from gaugeflow.tables import LEVEL_READINGS

HOUR_MS = 3_600_000
# Further from every level than any limit: what a series starts from, so that its first reading is kept.
NOTHING_KEPT = 1 << 40


class KeptAfter:
    """What a part of a series makes of the level kept before it.

    The result is the same for whole ranges of levels.  The first reading settles all levels but those within the limit
    around it, and each later one narrows these, so there are never more ranges than such levels and two.
    """

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self.open = (-2 * NOTHING_KEPT, 2 * NOTHING_KEPT)
        self.settled: dict[int, list[tuple[int, int]]] = {}

    def add(self, levels: list[int]) -> None:
        limit = self.limit
        for at, level in enumerate(levels):
            first, last = self.open
            if first > last and len(self.settled) == 1:
                # Whatever was kept before, the same readings are kept from here on.
                ((kept, ranges),) = self.settled.items()
                chosen = _kept(levels[at:], kept, limit)
                self.settled = {levels[at + chosen[-1]] if chosen else kept: ranges}
                return
            moved = [r for kept in list(self.settled) if abs(level - kept) > limit for r in self.settled.pop(kept)]
            moved += [r for r in ((first, min(last, level - limit - 1)), (max(first, level + limit + 1), last)) if r[0] <= r[1]]
            self.open = (max(first, level - limit), min(last, level + limit))
            if moved:
                self.settled.setdefault(level, []).extend(moved)

    def ranges(self) -> list[dict[str, int]]:
        return [{"first": first, "last": last, "kept": kept} for kept, ranges in self.settled.items() for first, last in ranges]


def _kept(levels: list[int], kept: int, limit: int) -> list[int]:
    """Positions of the levels further than the limit from the last one kept."""
    chosen = []
    for at, level in enumerate(levels):
        if level - kept > limit or kept - level > limit:
            kept = level
            chosen.append(at)
    return chosen


RANGES = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("kept", pa.int64())]))


def _ends(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """For every part of a series, what it makes of the level kept before it."""

    def row(place: list[pa.Array], after: KeptAfter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*place, pa.array([after.ranges()], RANGES)], ["sensor_id", BUCKET, "ranges"])

    place, after = None, None
    for begins, part in key_runs(batches, "sensor_id", BUCKET):
        if begins:
            if place:
                yield row(place, after)
            place, after = [pa.array([part[c][0].as_py()], part[c].type) for c in ("sensor_id", BUCKET)], KeptAfter(limit)
        after.add(part["vc"].to_pylist())
    if place:
        yield row(place, after)


class KeptBefore:
    """The level kept before each part of a series, from the parts in their order."""

    def __init__(self) -> None:
        self.kept = NOTHING_KEPT

    def eval(self, row: Row) -> Iterator[tuple]:
        yield row["sensor_id"], row[BUCKET], self.kept
        self.kept = next((r["kept"] for r in row["ranges"] if r["first"] <= self.kept <= r["last"]), self.kept)


def _thinned(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The readings of each part that lie further than the limit from the last one kept."""
    kept = NOTHING_KEPT
    for begins, part in key_runs(batches, "sensor_id", BUCKET):
        if begins:
            kept = part["_kept"][0].as_py()
        levels = part["vc"].to_pylist()
        chosen = _kept(levels, kept, limit)
        if chosen:
            kept = levels[chosen[-1]]
            yield part.select(LEVEL_READINGS.names).take(pa.array(chosen, pa.int64()))


def thin_series(readings: DataFrame, limit: int, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Readings whose level differs by more than ``limit`` from the last one kept of their sensor, in order of arrival.

    Series pass through tasks batch by batch, so none is held in memory.  Long ones are cut into parts by time.
    A first pass finds what each part makes of any level kept before it, and a second one keeps readings part by part.
    Readings without a level are left out.
    """
    rows = readings.select(LEVEL_READINGS.names).where(F.col("vc").isNotNull())
    layout = measure_layout(rows, "pt", rows_per_bucket)
    part, order = ["sensor_id", BUCKET], ["pt", "seq"]
    placed = dealt(add_time_buckets(rows, "pt", layout=layout), layout.rows, *part)
    if len(layout.bounds) == 1:
        started = placed.withColumn("_kept", F.lit(NOTHING_KEPT))
    else:
        place = f"sensor_id string, {BUCKET} long"
        levels = placed.sortWithinPartitions(*part, *order).select(*part, "vc")
        ends = levels.mapInArrow(lambda it: _ends(it, limit), f"{place}, ranges array<struct<first: long, last: long, kept: long>>")
        before = F.udtf(KeptBefore, returnType=f"{place}, _kept long")
        starts = before(ends.asTable().partitionBy("sensor_id").orderBy(BUCKET))
        started = placed.join(starts.hint("shuffle_hash"), part)
    thinned = started.sortWithinPartitions(*part, *order).mapInArrow(lambda it: _thinned(it, limit), LEVEL_READINGS)
    return thinned.select("sensor_id", "seq", "ts", "vc", "pt")


def resample(readings: DataFrame, step_ms: int, max_age_ms: int) -> DataFrame:
    """Each sensor's latest known level at every multiple of ``step_ms``, while it is at most ``max_age_ms`` old.

    Only the last reading before each grid point counts, so a task orders one row per sensor and step at most.
    """
    known = readings.where(F.col("vc").isNotNull()).withColumn("at_ms", -window_start_ms(-F.col("ts"), step_ms))
    latest = known.groupBy("sensor_id", "at_ms").agg(F.max(F.struct("ts", "seq", "vc")).alias("r"))
    following = F.lead("at_ms").over(Window.partitionBy("sensor_id").orderBy("at_ms"))
    last = F.least(following - step_ms, window_start_ms(F.col("r.ts") + max_age_ms, step_ms))
    spans = latest.withColumn("last", last).where(F.col("last") >= F.col("at_ms"))
    points = spans.select("sensor_id", F.explode(F.sequence("at_ms", "last", F.lit(step_ms).cast("long"))).alias("at_ms"), "r")
    return points.select("sensor_id", "at_ms", "r.vc", (F.col("at_ms") - F.col("r.ts")).alias("age_ms"))


def steepest_rises(readings: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    """How far each sensor's level rose at most within each window, and between which times (the earliest of equal ones).

    Readings of one time are merged first, so a task orders at most one row for each millisecond of a window.
    """
    window = ["sensor_id", "hour_start"]
    times = readings.groupBy("sensor_id", "ts").agg(F.min("vc").alias("low"), F.max("vc").alias("high"))
    times = times.withColumn("hour_start", window_start_ms(F.col("ts"), size_ms))
    earlier = Window.partitionBy(*window).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    pairs = times.withColumn("from", F.min(F.struct("low", "ts")).over(earlier))
    rise = F.struct((F.col("high") - F.col("from.low")).alias("rise"), (-F.col("ts")).alias("to"), F.col("from.ts").alias("from"))
    best = pairs.groupBy(*window).agg(F.max(F.when(F.col("high") > F.col("from.low"), rise)).alias("r"))
    return best.select(*window, F.coalesce("r.rise", F.lit(0)).alias("rise"), F.col("r.from").alias("from_ts"), (-F.col("r.to")).alias("to_ts"))


ship_by_value(__name__)
