"""Window assigners and window computations on batch tables.

Event-time windows work on a millisecond ``ts`` with integer arithmetic;
processing-time windows use Spark's ``window`` on the ``pt`` timestamp.  All
aggregates are partial-then-final, so a hot key is combined map-side.
Sessions and count windows need arrival order and use the bucketed scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import sliding_starts_ms, window_start_ms
from gaugeflow.operators.scan import DEFAULT_ROWS_PER_BUCKET, count_rows, dealt, highest, measure_layout, running, total
from gaugeflow.operators.running import positions


def count_and_sum(value: str = "vc") -> list[Column]:
    return [F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value)).cast("long").alias("sum_vc")]


def tumbling_event(df: DataFrame, size_ms: int, aggs: list[Column], key: str | None = "sensor_id") -> DataFrame:
    """Aggregate per key and ``[floor(ts/size)*size, +size)`` window; empty windows give nothing."""
    start = window_start_ms(F.col("ts"), size_ms)
    keys = [key] if key else []
    grouped = df.withColumn("window_start", start).groupBy(*keys, "window_start").agg(*aggs)
    return grouped.select(*keys, "window_start", (F.col("window_start") + size_ms).alias("window_end"), *[c for c in grouped.columns if c not in (*keys, "window_start")])


def sliding_event(df: DataFrame, size_ms: int, slide_ms: int, aggs: list[Column], key: str | None = "sensor_id") -> DataFrame:
    """Aggregate per key and every ``[k*slide, k*slide + size)`` window containing the row."""
    keys = [key] if key else []
    exploded = df.withColumn("window_start", F.explode(sliding_starts_ms(F.col("ts"), size_ms, slide_ms)))
    grouped = exploded.groupBy(*keys, "window_start").agg(*aggs)
    return grouped.select(*keys, "window_start", (F.col("window_start") + size_ms).alias("window_end"), *[c for c in grouped.columns if c not in (*keys, "window_start")])


def processing_window(df: DataFrame, size: str, aggs: list[Column], slide: str | None = None, key: str = "sensor_id", time_col: str = "pt") -> DataFrame:
    """Aggregate per key and processing-time window aligned to the epoch (tumbling, or sliding with ``slide``)."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = df.groupBy(key, w.alias("w")).agg(*aggs)
    rest = [c for c in grouped.columns if c not in (key, "w")]
    return grouped.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def ordered_values(value: Column, order: list[Column]) -> Column:
    """All values of a group, sorted by ``order`` (an aggregate)."""
    keyed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v"))
    return F.transform(F.sort_array(F.collect_list(keyed)), lambda s: s["_v"])


def session_starts(
    df: DataFrame,
    key: str,
    start_col: str,
    end_expr: Column,
    tie_col: str,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``session_start``: rows sorted by ``start_col`` merge while they overlap or touch.

    A row opens a new session when its start is later than the largest end of
    all earlier rows of the key; the session's start is that row's start.
    Both passes are bucketed scans, so a busy key is spread over many tasks.
    """
    order = [F.col(start_col).asc(), F.col(tie_col).asc()]
    layout = measure_layout(df, start_col, rows_per_bucket)
    first = running(df.withColumn("_end", end_expr), [key], order, start_col, {"_reach": highest(F.col("_end"), inclusive=False)}, layout=layout)
    opens = F.col("_reach").isNull() | (F.col(start_col) > F.col("_reach"))
    flagged = first.withColumn("_open", F.when(opens, F.col(start_col)))
    # Exact ties (replayed copies) may be ordered differently by the two passes,
    # so the row that opened the session is put first among its ties.
    second_order = [*order, F.col("_open").desc_nulls_last()]
    second = running(flagged, [key], second_order, start_col, {"session_start": highest(F.col("_open"))}, layout=layout)
    return second.drop("_reach", "_open")


def event_sessions(df: DataFrame, gap_ms: int, key: str = "sensor_id", tie_col: str = "seq", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``session_start`` for sessions on ``ts`` separated by more than ``gap_ms`` (exactly ``gap_ms`` stays)."""
    return session_starts(df, key, "ts", F.col("ts") + F.lit(gap_ms), tie_col, rows_per_bucket).drop("_end")


def session_event(df: DataFrame, gap_ms: int, aggs: list[Column], key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Aggregate per key and event-time session; ``session_end`` is the last ts plus the gap."""
    sessions = event_sessions(df, gap_ms, key, rows_per_bucket=rows_per_bucket)
    grouped = sessions.groupBy(key, "session_start").agg((F.max("ts") + F.lit(gap_ms)).alias("session_end"), *aggs)
    return grouped


def session_dynamic(
    df: DataFrame,
    gap_seconds: Column,
    key: str = "sensor_id",
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> tuple[DataFrame, DataFrame]:
    """Processing-time sessions where each row spans ``[pt, pt + gap)``; spans that overlap or touch merge.

    Returns ``(sessions, rejects)``: rows whose gap is null or not positive
    take part in no session and are returned as rejects.
    """
    gap = gap_seconds.cast("long")
    valid = df.withColumn("_gap", gap)
    rejects = valid.where(F.col("_gap").isNull() | (F.col("_gap") <= 0)).drop("_gap")
    good = valid.where(F.col("_gap") > 0)
    end = F.col("pt") + F.make_dt_interval(secs=F.col("_gap"))
    sessions = session_starts(good, key, "pt", end, "seq", rows_per_bucket)
    grouped = sessions.groupBy(key, "session_start").agg(F.max("_end").alias("session_end"), F.count(F.lit(1)).alias("cnt"))
    return grouped, rejects


def count_tumbling(df: DataFrame, size: int, key: str | None = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every ``size`` consecutive rows of a key in arrival order; an unfinished tail gives nothing."""
    keys = [key] if key else []
    placed = positions(df, key, rows_per_bucket=rows_per_bucket).withColumn("w", F.floor((F.col("n") - 1) / size).cast("long"))
    grouped = placed.groupBy(*keys, "w").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min_by("seq", "n").alias("first_seq"),
        F.max_by("seq", "n").alias("last_seq"),
        F.sum("vc").cast("long").alias("sum_vc"),
    )
    return grouped.where(F.col("_cnt") == size).drop("_cnt")


def count_sliding(df: DataFrame, size: int, slide: int, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A window at every ``slide``-th row of a key holding its last ``size`` rows (shorter at first)."""
    layout = measure_layout(df, "pt", rows_per_bucket)
    return sliding_counts(positions(df, key, layout=layout), size, slide, key, rows=layout.rows)


POSITIONS_TOGETHER = 100_000


def sliding_counts(placed: DataFrame, size: int, slide: int, key: str = "sensor_id", closing: Column | None = None, rows: int = 0) -> DataFrame:
    """Count windows over rows that have their position ``n``; only rows where ``closing`` holds end a window.

    A key's positions are cut into ranges, and the last rows before a range are copied to it, so every window lies in
    one range.  ``rows`` is about how many rows there are; a large table gets more tasks.  Columns: key, ``n`` (the
    window's last position), ``cnt``, ``sum_vc`` and the first row's ``first_seq``, ``first_ts``, ``first_vc``.
    """
    n, length = F.col("n"), max(POSITIONS_TOGETHER, size)
    own, last = F.floor(n / length), F.floor((n + size - 1) / length)
    closes = (n % slide == 0) if closing is None else (n % slide == 0) & closing
    copied = placed.select(key, "n", "seq", "ts", "vc", closes.alias("_closes"), F.explode(F.sequence(own, last)).alias("_range"))
    window = Window.partitionBy(key, "_range").orderBy("n").rangeBetween(1 - size, Window.currentRow)
    found = dealt(copied, rows, key, "_range").select(
        key,
        "n",
        F.count(F.lit(1)).over(window).alias("cnt"),
        F.sum("vc").over(window).cast("long").alias("sum_vc"),
        *[F.first(c).over(window).alias(f"first_{c}") for c in ("seq", "ts", "vc")],
        (F.col("_closes") & (F.col("_range") == own)).alias("_closes"),
    )
    return found.where("_closes").drop("_closes")


def global_trigger(
    df: DataFrame,
    fire: Column,
    keep_last: int | None = None,
    key: str = "sensor_id",
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """An endless per-key window that emits whenever ``fire`` holds for the arriving row.

    Without eviction each firing reports the count and level sum of every row
    so far; with ``keep_last`` only the last N rows stay in the window.  Rows
    are copied to the next N positions and joined to firing rows on (key,
    position), so no ordered frame crosses task boundaries.
    """
    order = [F.col("pt").asc(), F.col("seq").asc()]
    scanned = running(df, [key], order, "pt", {"n": count_rows(), "_all_sum": total(F.col("vc").cast("long"))}, rows_per_bucket)
    firing = scanned.where(fire)
    if keep_last is None:
        return firing.select(key, "n", "seq", "vc", F.col("n").alias("cnt"), F.col("_all_sum").alias("sum_vc"))
    members = scanned.select(key, F.col("n").alias("_member_n"), F.col("vc").alias("_member_vc")).withColumn(
        "_target", F.explode(F.sequence(F.col("_member_n"), F.col("_member_n") + F.lit(keep_last - 1)))
    )
    joined = firing.select(key, "n", "seq", "vc").join(
        members, (firing[key] == members[key]) & (firing["n"] == members["_target"]), "inner"
    ).drop(members[key])
    return joined.groupBy(key, "n", "seq", "vc").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("_member_vc").cast("long").alias("sum_vc")
    )


def session_cells(df: DataFrame, gap_ms: int, aggs: list[Column], key: str = "sensor_id") -> DataFrame:
    """Rows summed up per key and cell of event time; rows of one ``cell`` lie so near that they share a session."""
    cell = F.floor(F.col("ts") / gap_ms).alias("cell")
    return df.groupBy(key, cell).agg(F.min("ts").alias("start"), F.max("ts").alias("last"), *aggs)


def joined_spans(spans: DataFrame, gap_ms: int, key: str = "sensor_id") -> DataFrame:
    """Add ``session_start`` to spans from ``start`` to ``last``, which share a session where steps are at most the gap.

    A key's spans are ordered in one task, so rows should be summed up to cells or sessions before.
    """
    in_order = Window.partitionBy(key).orderBy("start", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) + gap_ms
    begins = F.when(reach.isNull() | (F.col("start") > reach), F.col("start"))
    return spans.withColumn("_begins", begins).withColumn("session_start", F.max("_begins").over(in_order)).drop("_begins")


SKETCH_SIZE = 2_000


def level_summaries(df: DataFrame, gap_ms: int, key: str = "sensor_id") -> DataFrame:
    """Partial summaries of level sessions: ``start``, ``last``, ``cnt`` levels and a quantile ``sketch`` for each key and cell."""
    sketch = F.kll_sketch_agg_bigint(F.col("vc").cast("long"), SKETCH_SIZE).alias("sketch")
    return session_cells(df, gap_ms, [F.count("vc").alias("cnt"), sketch], key).drop("cell")


def merged_summaries(summaries: DataFrame, gap_ms: int, key: str = "sensor_id") -> DataFrame:
    """Join partial summaries, of whatever origin and in any order, where their sessions meet."""
    merged = [F.max("last").alias("last"), F.sum("cnt").alias("cnt"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")]
    return joined_spans(summaries, gap_ms, key).groupBy(key, F.col("session_start").alias("start")).agg(*merged)


def level_quantile(share: float) -> Column:
    """A level of the summary at about this share of its levels (within 0.2 % of them); null without levels."""
    return F.when(F.col("cnt") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(share))).cast("int")
