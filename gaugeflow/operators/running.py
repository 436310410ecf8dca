"""Per-key running aggregates in arrival order (one output row per input row).

Rows are ordered per key by arrival time ``pt`` and then ``seq``; replayed
copies share a ``seq`` and are identical, so either copy may come first.  All
functions here use :func:`gaugeflow.operators.scan.running`, so a hot key is
split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.scan import DEFAULT_ROWS_PER_BUCKET, BucketLayout, Running, count_rows, highest, lowest, running, total


def arrival_order(time_col: str = "pt", tie_col: str = "seq") -> list[Column]:
    return [F.col(time_col).asc(), F.col(tie_col).asc()]


def _scan(df, key, specs, rows_per_bucket, time_col="pt", tie_col="seq"):
    return running(df, [key], arrival_order(time_col, tie_col), time_col, specs, rows_per_bucket)


def running_sum(df: DataFrame, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running sum of ``vc`` per key, carrying the seq and ts of the key's first row."""
    first = F.struct(F.unix_micros("pt"), F.col("seq"), F.col("ts"))
    scanned = _scan(
        df,
        key,
        {"n": count_rows(), "_sum": total(F.col("vc")), "_first": lowest(first)},
        rows_per_bucket,
    )
    return scanned.select(
        key,
        "n",
        F.col("_first.seq").alias("first_seq"),
        F.col("_first.ts").alias("first_ts"),
        F.coalesce("_sum", F.lit(0)).cast("long").alias("sum_vc"),
    )


def running_total(df: DataFrame, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The key and the 64-bit total of its levels so far (0 while all are null)."""
    scanned = _scan(df, key, {"n": count_rows(), "_sum": total(F.col("vc").cast("long"))}, rows_per_bucket)
    return scanned.select(key, "n", F.coalesce("_sum", F.lit(0)).cast("long").alias("total"))


def running_avg(df: DataFrame, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The key and the mean of its non-null levels so far, from a (sum, count) accumulator."""
    scanned = _scan(
        df,
        key,
        {"n": count_rows(), "_sum": total(F.col("vc").cast("long")), "_cnt": total(F.when(F.col("vc").isNotNull(), 1))},
        rows_per_bucket,
    )
    avg = F.when(F.col("_cnt") > 0, F.col("_sum").cast("double") / F.col("_cnt"))
    return scanned.select(key, "n", avg.alias("avg_vc"))


def running_min_max(df: DataFrame, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Smallest and largest level so far, with the ts of the key's first row."""
    first = F.struct(F.unix_micros("pt"), F.col("seq"), F.col("ts"))
    scanned = _scan(
        df,
        key,
        {"n": count_rows(), "_first": lowest(first), "min_vc": lowest(F.col("vc")), "max_vc": highest(F.col("vc"))},
        rows_per_bucket,
    )
    return scanned.select(key, "n", F.col("_first.ts").alias("first_ts"), "min_vc", "max_vc")


def min_max_specs() -> dict[str, Running]:
    """Scans for the rows with the lowest and highest level so far; ties go to the earliest row."""
    pt, has_vc = F.unix_micros("pt"), F.col("vc").isNotNull()
    low = F.when(has_vc, F.struct(F.col("vc").alias("vc"), pt.alias("p"), F.col("seq").alias("s"), F.col("ts").alias("ts")))
    high = F.when(has_vc, F.struct(F.col("vc").alias("vc"), (-pt).alias("p"), (-F.col("seq")).alias("s"), F.col("ts").alias("ts")))
    return {"lo": lowest(low), "hi": highest(high)}


def min_max_rows() -> list[Column]:
    """What :func:`min_max_specs` found, as columns."""
    return [
        F.col("lo.s").alias("min_seq"),
        F.col("lo.ts").alias("min_ts"),
        F.col("lo.vc").alias("min_vc"),
        (-F.col("hi.s")).alias("max_seq"),
        F.col("hi.ts").alias("max_ts"),
        F.col("hi.vc").alias("max_vc"),
    ]


def running_min_max_by(df: DataFrame, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The whole rows holding the minimum and maximum level so far; ties go to the earliest row."""
    return _scan(df, key, {"n": count_rows()} | min_max_specs(), rows_per_bucket).select(key, "n", *min_max_rows())


def running_reduce(df: DataFrame, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Left fold per key: the first row passes through, later rows add their level and keep the first ts.

    A null level adds nothing; the level stays null while every level so far is null.
    """
    first = F.struct(F.unix_micros("pt"), F.col("seq"), F.col("ts"))
    scanned = _scan(df, key, {"n": count_rows(), "_first": lowest(first), "_sum": total(F.col("vc").cast("long"))}, rows_per_bucket)
    return scanned.select(key, "n", F.col("_first.ts").alias("ts"), F.col("_sum").cast("long").alias("vc"))


def jump_alert(df: DataFrame, key: str = "sensor_id", jump: int = 10, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows whose level differs by more than ``jump`` from the key's previous non-null level (0 at first)."""
    has_vc = F.col("vc").isNotNull()
    latest = F.when(has_vc, F.struct(F.unix_micros("pt").alias("p"), F.col("seq").alias("s"), F.col("vc").alias("vc")))
    scanned = _scan(df, key, {"n": count_rows(), "_prev": highest(latest, inclusive=False)}, rows_per_bucket)
    prev = F.coalesce(F.col("_prev.vc"), F.lit(0))
    return scanned.where(has_vc & (F.abs(F.col("vc") - prev) > jump)).select(key, "n", "seq", "vc", prev.alias("prev_vc"))


def jump_alert_ttl(
    df: DataFrame,
    key: str = "sensor_id",
    jump: int = 10,
    store_below: int = 30,
    ttl_seconds: int = 10,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Jump alert against a baseline kept only for levels under ``store_below`` and expiring after a TTL.

    The baseline is the latest earlier row with a level under ``store_below``;
    it is valid while the current row's ``pt`` is less than ``ttl_seconds``
    after it, otherwise it reads as 0.  Reading does not renew it.
    """
    pt = F.unix_micros("pt")
    stored = F.when(F.col("vc") < store_below, F.struct(pt.alias("p"), F.col("seq").alias("s"), F.col("vc").alias("vc")))
    scanned = _scan(df, key, {"n": count_rows(), "_base": highest(stored, inclusive=False)}, rows_per_bucket)
    alive = (pt - F.col("_base.p")) < F.lit(ttl_seconds * 1_000_000)
    baseline = F.coalesce(F.when(alive, F.col("_base.vc")), F.lit(0))
    return scanned.where(F.col("vc").isNotNull() & (F.abs(F.col("vc") - baseline) > jump)).select(
        key, "n", "seq", "vc", baseline.alias("baseline")
    )


def shard_running_count(df: DataFrame, shards: int = 4, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows seen so far by each shard, the shard being ``seq mod shards``."""
    sharded = df.withColumn("shard", F.pmod(F.col("seq"), F.lit(shards)).cast("int"))
    scanned = _scan(sharded, "shard", {"cnt": count_rows()}, rows_per_bucket)
    return scanned.select("shard", "cnt", "seq")


def positions(
    df: DataFrame,
    key: str | None,
    time_col: str = "pt",
    tie_col: str = "seq",
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
    layout: BucketLayout | None = None,
) -> DataFrame:
    """Add ``n``, the 1-based position of each row in its key (or in the whole table) in arrival order."""
    keys = [key] if key else []
    return running(df, keys, arrival_order(time_col, tie_col), time_col, {"n": count_rows()}, rows_per_bucket, layout)
