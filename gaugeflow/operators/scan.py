"""Running aggregates in arrival order that stay parallel under hot keys.

A stream operator sees each key's rows one at a time.  On a table the same
result is a prefix aggregate over the key's rows in arrival order.  A plain
``Window.partitionBy(key).orderBy(...)`` would put a whole key in one task,
and a key-less prefix (a global watermark) would put the whole table in one
task.  Instead the rows are cut into time buckets sized from the data:

1. ``bucket = floor((t - t_min) / width)`` with ``width`` chosen so a bucket
   holds about ``rows_per_bucket`` rows.  Buckets follow the order column, so
   every row of an earlier bucket precedes every row of a later one.  Only
   keys with more rows than an average bucket are cut; all others stay whole.
2. The rows are hash-partitioned once on ``(key, bucket)``, and each
   ``(key, bucket)`` of a cut key is reduced to one partial row.
3. A window over that small table carries the partials of all *earlier*
   buckets of the key forward.
4. The carried values are joined back on ``(key, bucket)`` (the rows are
   already partitioned that way, so only the small side moves) and finished
   with a window partitioned by ``(key, bucket)``.

No group larger than a bucket ever sits in one task, whatever the key skew.
Only associative aggregates can be carried: count, sum, min and max (on any
orderable type, so ``min(struct(order..., value))`` gives "first" and
``max(struct(order..., value))`` gives "latest").
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
CUT = "_cut"
DEFAULT_ROWS_PER_BUCKET = None
ROWS_PER_BUCKET_KEY = "gaugeflow.scan.rowsPerBucket"
FALLBACK_ROWS_PER_BUCKET = 2_000_000
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Running:
    """One prefix aggregate: ``kind`` is count, sum, min or max."""

    kind: str
    expr: Column | None = None
    inclusive: bool = True


def count_rows(inclusive: bool = True) -> Running:
    """Running row count (the 1-based position when inclusive)."""
    return Running("count", None, inclusive)


def total(expr: Column, inclusive: bool = True) -> Running:
    """Running sum of ``expr``; null while every value is null."""
    return Running("sum", expr, inclusive)


def lowest(expr: Column, inclusive: bool = True) -> Running:
    """Running minimum of ``expr`` (any orderable type; a struct gives the earliest row)."""
    return Running("min", expr, inclusive)


def highest(expr: Column, inclusive: bool = True) -> Running:
    """Running maximum of ``expr`` (any orderable type; a struct gives the latest row)."""
    return Running("max", expr, inclusive)


def _as_long(col: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(col)
    if dtype == "date":
        return F.unix_date(col).cast("long")
    return col.cast("long")


def bucket_rows(df: DataFrame, rows_per_bucket: int | None) -> int:
    """Target rows per bucket: the argument, else the session's ``gaugeflow.scan.rowsPerBucket``."""
    if rows_per_bucket:
        return int(rows_per_bucket)
    configured = df.sparkSession.conf.get(ROWS_PER_BUCKET_KEY, None)
    return int(configured) if configured else FALLBACK_ROWS_PER_BUCKET


CELLS = 64


@dataclass(frozen=True)
class BucketLayout:
    """Buckets over a time column measured as a long.

    ``bounds`` cut the time into cells of about equal numbers of rows, and each cell is cut into ``per_cell``
    buckets of equal width.  Rows before the first bound share its bucket, so stray times far from the rest
    cost nothing.  ``rows`` is how many rows were measured.
    """

    bounds: tuple[int, ...]
    per_cell: int = 1
    rows: int = 0

    def bucket(self, x: Column) -> Column:
        """The bucket of each time; never decreasing."""

        def cell(first: int, last: int) -> Column:
            if first < last:
                middle = (first + last + 1) // 2
                return F.when(x < F.lit(self.bounds[middle]), cell(first, middle - 1)).otherwise(cell(middle, last))
            if self.per_cell == 1 or first + 1 == len(self.bounds):
                return F.lit(first * self.per_cell).cast("long")
            width = -(-(self.bounds[first + 1] - self.bounds[first]) // self.per_cell)
            within = F.floor((x - F.lit(self.bounds[first])) / F.lit(width))
            return F.lit(first * self.per_cell) + F.greatest(within, F.lit(0)).cast("long")

        return cell(0, len(self.bounds) - 1)


def time_as_long(df: DataFrame, time_col: str) -> Column:
    """The order column as a long: microseconds for timestamps, the value itself for numbers."""
    return _as_long(F.col(time_col), dict(df.dtypes)[time_col])


def measure_layout(df: DataFrame, time_col: str, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> BucketLayout:
    """Choose a bucket layout from the number of rows and, where one bucket can't hold them, up to 64 quantiles of their times."""
    times = df.select(time_as_long(df, time_col).alias("x"))
    rows, target = times.agg(F.count("x")).first()[0], bucket_rows(df, rows_per_bucket)
    if rows <= target:
        return BucketLayout((0,), rows=rows)
    cells = min(CELLS, math.ceil(rows / target))
    shares = [i / cells for i in range(cells)]
    bounds = times.agg(F.percentile_approx("x", shares, 10_000)).first()[0]
    return BucketLayout(tuple(sorted(set(bounds))), max(1, math.ceil(rows / cells / target)), rows)


def dealt(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Place rows with equal ``columns`` in one task, over so many tasks that a large table's tasks don't grow with it.

    Spark may merge the tasks of a table that fits one, but not those of a larger table.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= 1:
        return df.repartition(*columns)
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *columns)


def add_time_buckets(
    df: DataFrame, time_col: str, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET, layout: BucketLayout | None = None
) -> DataFrame:
    """Add ``_bucket``, a non-decreasing function of ``time_col``, sized from the data.

    Pass ``layout`` when it is already known (for example from an earlier
    pass over the same rows) to skip measuring.
    """
    layout = layout or measure_layout(df, time_col, rows_per_bucket)
    x = time_as_long(df, time_col)
    return df.withColumn(BUCKET, F.when(x.isNull(), F.lit(-1)).otherwise(layout.bucket(x)).cast("long"))


def cut_frequent(df: DataFrame, keys: list[str], time_col: str, layout: BucketLayout) -> tuple[DataFrame, DataFrame]:
    """Add ``_bucket`` and ``_cut``; also gives the frequent keys, which have more rows than an average bucket or half a task.

    Only the rows of frequent keys are cut into time buckets.  Any other key keeps its rows together in bucket 0, so
    the number of groups doesn't grow with keys times buckets.
    """
    share = min(layout.rows // (len(layout.bounds) * layout.per_cell), ROWS_PER_TASK // 2)
    frequent = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share).select(*keys)
    marked = df.join(F.broadcast(frequent.withColumn(CUT, F.lit(True))), keys, "left").withColumn(CUT, F.coalesce(CUT, F.lit(False)))
    bucketed = add_time_buckets(marked, time_col, layout=layout)
    return bucketed.withColumn(BUCKET, F.when(F.col(CUT), F.col(BUCKET)).otherwise(0)), frequent


def bucket_partials(bucketed: DataFrame, keys: list[str], specs: dict[str, Running], rows: int) -> DataFrame:
    """One row per key and bucket with its part of every aggregate, as ``_p_<name>``.

    Numbers are combined before they are shuffled.  Spark has to sort rows to combine structs or texts, so these are
    dealt to tasks of bounded size first.
    """
    values = bucketed.select(*[s.expr for s in specs.values() if s.expr is not None]).schema
    if any(isinstance(value.dataType, T.StructType | T.StringType) for value in values):
        bucketed = dealt(bucketed, rows, *keys, BUCKET)
    return bucketed.groupBy(*keys, BUCKET).agg(*[partial_value(s).alias(f"_p_{name}") for name, s in specs.items()])


def key_totals(df: DataFrame, keys: list[str], time_col: str, specs: dict[str, Running], layout: BucketLayout) -> DataFrame:
    """Each key's aggregates over all its rows, as ``_<name>``."""
    partial = bucket_partials(cut_frequent(df, keys, time_col, layout)[0], keys, specs, layout.rows)
    return partial.groupBy(*keys).agg(*[carried_value(s, F.col(f"_p_{name}")).alias(f"_{name}") for name, s in specs.items()])


def partial_value(spec: Running) -> Column:
    if spec.kind == "count":
        return F.count(F.lit(1))
    if spec.kind == "sum":
        return F.sum(spec.expr)
    if spec.kind == "min":
        return F.min(spec.expr)
    if spec.kind == "max":
        return F.max(spec.expr)
    raise ValueError(f"unknown running aggregate {spec.kind!r}")


def carried_value(spec: Running, partial: Column) -> Column:
    if spec.kind in ("count", "sum"):
        return F.sum(partial)
    if spec.kind == "min":
        return F.min(partial)
    return F.max(partial)


def combined_value(spec: Running, carried: Column, local: Column) -> Column:
    if spec.kind == "count":
        return F.coalesce(carried, F.lit(0)) + local
    if spec.kind == "sum":
        return F.when(carried.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if spec.kind == "min":
        return F.least(carried, local)
    return F.greatest(carried, local)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    time_col: str,
    specs: dict[str, Running],
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
    layout: BucketLayout | None = None,
) -> DataFrame:
    """Add one column per spec: the aggregate over the key's rows up to each row.

    ``order`` must sort rows by ``time_col`` first (ties broken by the rest);
    ``keys`` must not be null (filter null keys out first).  An inclusive spec
    covers the row itself, an exclusive one only the rows before it.  With no
    keys the prefix runs over the whole table, still in parallel.
    """
    columns = df.columns
    layout = layout or measure_layout(df, time_col, rows_per_bucket)
    if keys:
        bucketed, _ = cut_frequent(df.dropna(subset=keys), keys, time_col, layout)
        partial = bucket_partials(bucketed.where(CUT), keys, specs, layout.rows)
    else:
        bucketed = add_time_buckets(df, time_col, layout=layout)
        partial = bucket_partials(bucketed, keys, specs, layout.rows)
    # One exchange places every (key, bucket) in one task for the final window.
    placed = dealt(bucketed, layout.rows, *keys, BUCKET)

    across = Window.partitionBy(*keys) if keys else Window.partitionBy()
    across = across.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = partial.select(
        *keys,
        BUCKET,
        *[carried_value(s, F.col(f"_p_{name}")).over(across).alias(f"_c_{name}") for name, s in specs.items()],
    )

    # Build the hash table on the small carried side: the rows keep their
    # (key, bucket) placement and are never broadcast, whatever their size.
    # Keys that are not cut have nothing to carry.
    joined = placed.join(carried.hint("shuffle_hash"), on=[*keys, BUCKET], how="left")
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    frames = {
        True: within.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        False: within.rowsBetween(Window.unboundedPreceding, -1),
    }
    out = []
    for name, s in specs.items():
        local = (F.count(F.lit(1)) if s.kind == "count" else partial_value(s)).over(frames[s.inclusive])
        out.append(combined_value(s, F.col(f"_c_{name}"), local).alias(name))
    return joined.select(*[F.col(c) for c in columns], *out)
