"""Two-stream joins: over all history, per tumbling/sliding/session window, and by time interval.

Every join is an equi-join on the key plus a window id or time bucket, so
Spark hashes both sides on that pair and no hot key ends up pairing every
row with every other row of the key.  Null keys never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import sliding_starts_ms, window_start_ms
from gaugeflow.operators.scan import DEFAULT_ROWS_PER_BUCKET
from gaugeflow.operators.windows import event_sessions

PAIR_COLUMNS = ["deptno", "empno", "emp_ts", "dname", "dept_ts"]
ROWS_PER_SHARE = 100_000


def _shares(rows: DataFrame, key: str, name: str, rows_per_share: int) -> DataFrame:
    """Into how many shares the rows of each frequent key are dealt.

    A key is frequent when it has more rows than an average task, so there are fewer such keys than tasks.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(rows_per_share, -(-rows.count() // tasks))
    return rows.groupBy(key).count().where(F.col("count") > share).select(key, F.ceil(F.col("count") / share).alias(name))


def dealt_join(left: DataFrame, right: DataFrame, key: str, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """An inner join in which no task gets all rows of a frequent key.

    Each side's rows of such a key are dealt into shares, and every share of one side meets every share of the other
    in a task of its own.  Read both sides from files, so that a repeated task deals its rows as before.
    """
    shares = _shares(left, key, "_lefts", rows_per_share).join(_shares(right, key, "_rights", rows_per_share), key, "full")
    lefts, rights = F.coalesce("_lefts", F.lit(1)), F.coalesce("_rights", F.lit(1))

    def dealt(rows: DataFrame, own: str, count: Column, other: str, copies: Column) -> DataFrame:
        placed = rows.join(F.broadcast(shares), key, "left").withColumn(own, F.floor(F.rand(17) * count))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), copies.cast("long") - 1))).drop("_lefts", "_rights")

    pairs = dealt(left, "_l", lefts, "_r", rights).join(dealt(right, "_r", rights, "_l", lefts), [key, "_l", "_r"])
    return pairs.drop("_l", "_r")


def _sides(emp: DataFrame, dept: DataFrame) -> tuple[DataFrame, DataFrame]:
    e = emp.where(F.col("deptno").isNotNull()).select("empno", "ename", "deptno", F.col("ts").alias("emp_ts"))
    d = dept.where(F.col("deptno").isNotNull()).select("deptno", "dname", F.col("ts").alias("dept_ts"))
    return e, d


def join_inner_history(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Every pair of rows with equal ``deptno``, whatever their times (bag semantics)."""
    e, d = _sides(emp, dept)
    return e.join(d, "deptno", "inner").select("empno", "ename", "deptno", "emp_ts", "dname", "dept_ts")


def join_tumbling_window(emp: DataFrame, dept: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Pairs with equal ``deptno`` in the same ``[floor(ts/size)*size, +size)`` window."""
    e, d = _sides(emp, dept)
    e = e.withColumn("window_start", window_start_ms(F.col("emp_ts"), size_ms))
    d = d.withColumn("window_start", window_start_ms(F.col("dept_ts"), size_ms))
    joined = e.join(d, ["deptno", "window_start"], "inner")
    return joined.select("window_start", (F.col("window_start") + size_ms).alias("window_end"), *PAIR_COLUMNS)


def join_sliding_window(emp: DataFrame, dept: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Pairs with equal ``deptno``, once per sliding window that holds both times."""
    e, d = _sides(emp, dept)
    e = e.withColumn("window_start", F.explode(sliding_starts_ms(F.col("emp_ts"), size_ms, slide_ms)))
    d = d.withColumn("window_start", F.explode(sliding_starts_ms(F.col("dept_ts"), size_ms, slide_ms)))
    joined = e.join(d, ["deptno", "window_start"], "inner")
    return joined.select("window_start", (F.col("window_start") + size_ms).alias("window_end"), *PAIR_COLUMNS)


def join_session_window(emp: DataFrame, dept: DataFrame, gap_ms: int = 10_000, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Pairs of the same department in the same activity session, sessions formed over both inputs.

    Both inputs are tagged and unioned, sessions are assigned with the
    bucketed scan, and the two sides are then joined on (deptno, session).
    """
    e, d = _sides(emp, dept)
    tagged = (
        e.select("deptno", F.col("emp_ts").alias("ts"), F.lit(0).alias("_side"), "empno", "ename", F.lit(None).cast("string").alias("dname"))
        .unionByName(
            d.select("deptno", F.col("dept_ts").alias("ts"), F.lit(1).alias("_side"),
                     F.lit(None).cast("long").alias("empno"), F.lit(None).cast("string").alias("ename"), "dname")
        )
    )
    # Rows with equal times always share a session, so their order does not matter.
    sessions = event_sessions(tagged, gap_ms, key="deptno", tie_col="_side", rows_per_bucket=rows_per_bucket)
    ends = sessions.groupBy("deptno", "session_start").agg((F.max("ts") + F.lit(gap_ms)).alias("session_end"))
    left = sessions.where(F.col("_side") == 0).select("deptno", "session_start", "empno", F.col("ts").alias("emp_ts"))
    right = sessions.where(F.col("_side") == 1).select("deptno", "session_start", "dname", F.col("ts").alias("dept_ts"))
    pairs = left.join(right, ["deptno", "session_start"], "inner").join(ends, ["deptno", "session_start"], "inner")
    return pairs.select("session_start", "session_end", *PAIR_COLUMNS)


def join_interval(emp: DataFrame, dept: DataFrame, lower_ms: int = -5_000, upper_ms: int = 5_000) -> DataFrame:
    """Pairs with equal ``deptno`` and ``emp.ts + lower <= dept.ts <= emp.ts + upper`` (bounds inclusive).

    Department rows sit in time buckets of the interval's width; each employee
    row is copied to the buckets its interval overlaps, so every pair is found
    exactly once by an equi-join on (deptno, bucket) and a range filter.
    """
    width = max(1, upper_ms - lower_ms)
    e = emp.where(F.col("deptno").isNotNull())
    d = dept.where(F.col("deptno").isNotNull())
    lo_b = F.floor((F.col("ts") + F.lit(lower_ms)) / width)
    hi_b = F.floor((F.col("ts") + F.lit(upper_ms)) / width)
    eb = e.select(F.struct("empno", "ename", "deptno", "ts").alias("emp"), F.col("deptno").alias("_k"), F.col("ts").alias("_t"),
                  F.explode(F.sequence(lo_b, hi_b)).alias("_b"))
    db = d.select(F.struct("deptno", "dname", "ts").alias("dept"), F.col("deptno").alias("_k"), F.col("ts").alias("_u"),
                  F.floor(F.col("ts") / width).alias("_b"))
    joined = eb.join(db, ["_k", "_b"], "inner").where(
        (F.col("_u") >= F.col("_t") + F.lit(lower_ms)) & (F.col("_u") <= F.col("_t") + F.lit(upper_ms))
    )
    return joined.select("emp", "dept")
