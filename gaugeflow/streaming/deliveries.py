"""Event-time jobs on a feed that arrives in numbered deliveries.

The watermark moves after each delivery, to the largest event time so far less the allowed disorder and 1 ms.
A micro-batch takes any number of whole deliveries, all in one go: what the watermark was at each of them is
looked up, so the results don't depend on how many arrive together.  What is still open at the end of a
micro-batch is kept as tables (see :mod:`gaugeflow.streaming.running`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import sliding_starts_ms, window_start_ms
from gaugeflow.operators.scan import BucketLayout
from gaugeflow.operators.windows import joined_spans, session_cells
from gaugeflow.session import folder_names, saved
from gaugeflow.streaming.running import Before, start_steps

# Stands for the largest event time before the first delivery; leaves room for arithmetic.
NOTHING_YET = -(2**62)


@dataclass(frozen=True)
class Deliveries:
    """The deliveries of a micro-batch in order, and the largest event time of the feed after each."""

    numbers: tuple[int, ...]
    newest: tuple[int, ...]
    newest_before: int

    @classmethod
    def of(cls, batch: DataFrame, feed: DataFrame | None) -> Deliveries:
        """Measure a micro-batch; ``feed`` is what :meth:`state` gave after the one before."""
        last, newest = feed.first() if feed is not None else (-1, NOTHING_YET)
        numbers, after, start = [], [], newest
        # One row for each delivery, whatever its size.
        for number, highest in sorted(batch.groupBy("batch_no").agg(F.max("ts")).collect()):
            newest = max(newest, highest)
            numbers.append(number)
            after.append(newest)
        return cls(tuple(numbers) or (last,), tuple(after) or (newest,), start)

    def state(self, batch: DataFrame) -> DataFrame:
        return batch.sparkSession.createDataFrame([(self.numbers[-1], self.newest[-1])], "batch_no long, newest long")

    def place(self) -> Column:
        """Which of the deliveries a row came with, from 0."""
        return BucketLayout(self.numbers).bucket(F.col("batch_no"))

    def met(self, delay_ms: int) -> Column:
        """The watermark that a row met when it arrived."""
        before = (self.newest_before, *self.newest[:-1])
        return F.get(F.array(*[F.lit(t - delay_ms - 1).cast("long") for t in before]), self.place().cast("int"))

    def reached(self, due: Column, delay_ms: int) -> Column:
        """The first delivery, from 0, after which the watermark is at ``due`` or later; their number if none is."""
        marks = (2 * NOTHING_YET, *[t - delay_ms - 1 for t in self.newest])
        return BucketLayout(marks).bucket(due - 1)


def start_ranked_windows(readings: DataFrame, size_ms: int, slide_ms: int, folder: str, trigger: dict | None = None, delay_ms: int = 0):
    """Count levels in sliding windows; the counts of closed windows go to ``folder/closed``, each window once.

    ``folder/open`` keeps the counts of open ones.  A row that arrives after one of its windows has closed counts
    in the others only.
    """

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        deliveries = Deliveries.of(batch, before("feed"))
        last_instant = F.col("window_start") + (size_ms - 1)
        levels = batch.where(F.col("vc").isNotNull()).select("vc", "ts", deliveries.met(delay_ms).alias("met"))
        rows = levels.select("vc", "met", F.explode(sliding_starts_ms(F.col("ts"), size_ms, slide_ms)).alias("window_start"))
        counts = rows.where(F.col("met") < last_instant).groupBy("window_start", "vc").agg(F.count(F.lit(1)).alias("cnt"))
        earlier = before("open")
        if earlier is not None:
            counts = counts.unionByName(earlier).groupBy("window_start", "vc").agg(F.sum("cnt").alias("cnt"))
        closed = last_instant <= deliveries.newest[-1] - delay_ms - 1
        return {"feed": deliveries.state(batch), "open": counts.where(~closed), "closed": counts.where(closed)}

    return start_steps(readings, step, folder, trigger)


def start_timers(readings: DataFrame, wait_ms: int, folder: str, trigger: dict | None = None, key: str = "sensor_id"):
    """Call back for each key ``wait_ms`` of event time after each reading; callbacks go to ``folder/fired``.

    A key has one timer for each due time; ``folder/waiting`` keeps those that the watermark has not reached.
    """

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        deliveries = Deliveries.of(batch, before("feed"))
        due = F.col("ts") + F.lit(wait_ms)
        # A timer that is overdue when it is set fires after its own delivery.
        timers = batch.select(key, due.alias("due"), F.greatest(deliveries.place(), deliveries.reached(due, 0)).alias("after"))
        earlier = before("waiting")
        if earlier is not None:
            timers = timers.unionByName(earlier.withColumn("after", deliveries.reached(F.col("due"), 0)))
        timers = timers.distinct()
        place = F.col("after").cast("int")
        numbers, marks = F.array(*map(F.lit, deliveries.numbers)), F.array(*[F.lit(t - 1) for t in deliveries.newest])
        fired = timers.where(F.col("after") < len(deliveries.numbers))
        return {
            "feed": deliveries.state(batch),
            "waiting": timers.where(F.col("after") == len(deliveries.numbers)).select(key, "due"),
            "fired": fired.select(key, "due", F.get(numbers, place).cast("long").alias("batch_no"), F.get(marks, place).cast("long").alias("watermark")),
        }

    return start_steps(readings, step, folder, trigger)


def start_lateness_windows(
    readings: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int, folder: str, trigger: dict | None = None, key: str = "sensor_id"
):
    """Windows that fire when the watermark passes them, and again for each row within the allowed lateness.

    Firings go to ``folder/main`` and later rows to ``folder/late``.  ``folder/windows`` keeps the totals of windows
    until their allowed lateness has passed.
    """
    window = [key, "window_start"]
    last_instant = F.col("window_start") + (size_ms - 1)

    def merged(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*window).agg(*[F.sum(c).alias(c) for c in ("cnt", "sum_vc", "firings")])

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        deliveries = Deliveries.of(batch, before("feed"))
        now = deliveries.newest[-1] - delay_ms - 1
        start = window_start_ms(F.col("ts"), size_ms).alias("window_start")
        one = F.lit(1).cast("long")
        rows = batch.select(key, start, "batch_no", "seq", F.col("vc").cast("long").alias("sum_vc"), one.alias("cnt"), deliveries.met(delay_ms).alias("met"))
        in_time = F.col("met") < last_instant
        late = F.col("met") >= last_instant + lateness_ms

        totals = merged(rows.where(in_time).withColumn("firings", F.lit(0).cast("long")))
        earlier = before("windows")
        if earlier is not None:
            totals = merged(totals.unionByName(earlier))
        passed = last_instant <= now
        first = totals.where(passed & (F.col("firings") == 0))
        # From here on, windows that the watermark has passed count as fired.
        totals = totals.withColumn("firings", F.when(passed, F.greatest("firings", F.lit(1))).otherwise(F.col("firings")))

        # Rows of one key and window that came after it fired: few, and in order of arrival.
        again = rows.where(~in_time & ~late).withColumn("firings", one)
        arrival = Window.partitionBy(*window).orderBy("batch_no", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        so_far = again.select(*window, *[F.sum(c).over(arrival).alias(f"_{c}") for c in ("cnt", "sum_vc", "firings")])
        refired = so_far.join(totals, window, "left").select(
            *window,
            (F.coalesce("firings", F.lit(0)) + F.col("_firings") - 1).alias("firing"),
            (F.coalesce("cnt", F.lit(0)) + F.col("_cnt")).alias("cnt"),
            F.coalesce(F.col("sum_vc") + F.col("_sum_vc"), "sum_vc", "_sum_vc").alias("sum_vc"),
        )
        firings = first.select(*window, F.col("firings").alias("firing"), "cnt", "sum_vc").unionByName(refired)
        kept = merged(totals.unionByName(again.select(totals.columns))).where(last_instant + lateness_ms > now)
        return {"feed": deliveries.state(batch), "windows": kept, "main": firings, "late": rows.where(late).select(*window, "seq")}

    return start_steps(readings, step, folder, trigger)


@dataclass(frozen=True)
class Delivery:
    """One delivery, and the largest event time of the feed before it (None for the first) and after it."""

    number: int
    met: int | None
    newest: int


def start_by_delivery(readings: DataFrame, step: Callable[[DataFrame, Before, Delivery], dict[str, DataFrame]], folder: str, trigger: dict | None = None):
    """Run ``step(rows, before, delivery)`` on one delivery after the other, for jobs whose state a later delivery reshapes.

    Tables go to ``folder/<name>/batch=<delivery>``, and ``before`` gives them as the delivery before left them.  A
    delivery that comes again replaces its own tables.  Each must arrive whole.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = [int(name.removeprefix("batch=")) for name in folder_names(spark, f"{folder}/feed") if name.startswith("batch=")]
        # One row for each delivery, whatever its size.
        deliveries = sorted(batch.groupBy("batch_no").agg(F.max("ts")).collect())
        last = max((n for n in done if n < deliveries[0][0]), default=None) if deliveries else None
        met = None if last is None else spark.read.schema("newest long").parquet(f"{folder}/feed/batch={last}").first()[0]
        for number, highest in deliveries:

            def before(name: str, last: int | None = last) -> DataFrame | None:
                return None if last is None else spark.read.parquet(f"{folder}/{name}/batch={last}")

            newest = highest if met is None else max(met, highest)
            tables = step(batch.where(F.col("batch_no") == number), before, Delivery(number, met, newest))
            # The feed's own table comes last: with it, the delivery is done.
            for name, table in (tables | {"feed": spark.range(1).select(F.lit(newest).cast("long").alias("newest"))}).items():
                table.write.mode("overwrite").parquet(f"{folder}/{name}/batch={number}")
            last, met = number, newest

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_sessions(readings: DataFrame, gap_ms: int, delay_ms: int, folder: str, trigger: dict | None = None, key: str = "sensor_id"):
    """Sessions that grow and merge while late rows arrive; each goes to ``folder/closed`` once the watermark passes its end.

    ``folder/open`` keeps one row for each open session.  New rows that join none and whose own session would already
    be closed go to ``folder/late``.
    """
    end = F.col("last") + gap_ms
    totals = [F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("long")).alias("sum_vc")]

    def step(rows: DataFrame, before: Before, delivery: Delivery) -> dict[str, DataFrame]:
        watermark = NOTHING_YET if delivery.met is None else delivery.met - delay_ms - 1
        spans = session_cells(rows, gap_ms, totals, key)
        earlier = before("open")
        closed = None
        if earlier is not None:
            closed = earlier.where(end - 1 <= watermark)
            spans = spans.unionByName(earlier.where(end - 1 > watermark), allowMissingColumns=True)
        placed = saved(joined_spans(spans, gap_ms, key), "sessions")
        sessions = placed.groupBy(key, F.col("session_start").alias("start")).agg(F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ("cnt", "sum_vc")])
        late = sessions.where(end - 1 <= watermark).select(key, F.col("start").alias("session_start"))
        late_cells = placed.join(late, [key, "session_start"], "left_semi").select(key, "cell")
        late_rows = rows.withColumn("cell", F.floor(F.col("ts") / gap_ms)).join(late_cells, [key, "cell"], "left_semi").select(key, "seq", "ts", "vc")
        still_open = sessions.where(end - 1 > watermark)
        return {"closed": still_open.limit(0) if closed is None else closed, "open": still_open, "late": late_rows}

    return start_by_delivery(readings, step, folder, trigger)


def start_silence_alarms(readings: DataFrame, wait_ms: int, folder: str, trigger: dict | None = None, key: str = "sensor_id"):
    """Alarm for every key without a newer reading for ``wait_ms`` of event time; alarms go to ``folder/fired``.

    A newer reading withdraws the key's waiting timer and sets the next one.  ``folder/sensors`` keeps each key's
    newest event time and whether its timer is waiting.
    """

    def step(rows: DataFrame, before: Before, delivery: Delivery) -> dict[str, DataFrame]:
        sensors = rows.groupBy(key).agg(F.max("ts").alias("new"))
        earlier = before("sensors")
        if earlier is None:
            sensors = sensors.select(key, F.col("new").alias("last_ts"), F.lit(True).alias("waiting"))
        else:
            raised = F.coalesce(F.col("new") > F.col("last_ts"), F.col("last_ts").isNull())
            waiting = F.when(raised, True).otherwise(F.col("waiting"))
            sensors = sensors.join(earlier, key, "full").select(key, F.greatest("new", "last_ts").alias("last_ts"), waiting.alias("waiting"))
        watermark, due = delivery.newest - 1, F.col("last_ts") + wait_ms
        fires = F.col("waiting") & (due <= watermark)
        number, mark = F.lit(delivery.number).cast("long").alias("batch_no"), F.lit(watermark).cast("long").alias("watermark")
        fired = sensors.where(fires).select(key, "last_ts", due.alias("due"), number, mark)
        return {"fired": fired, "sensors": sensors.withColumn("waiting", F.col("waiting") & ~fires)}

    return start_by_delivery(readings, step, folder, trigger)
