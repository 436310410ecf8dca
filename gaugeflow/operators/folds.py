"""Running results whose state is not a single number: top-k lists and value histograms.

Rows are cut into the same time buckets as the scan, and each bucket starts from what the earlier ones
carry over, so no task holds a whole key.  Each rank of a top-k list is a running maximum of its own.
Histograms are cumulative counts in numpy, since each row returns a whole map; a bucket's seed reaches its task once,
just before its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.functions.batches import key_runs
from gaugeflow.operators.scan import BUCKET, CUT, DEFAULT_ROWS_PER_BUCKET, add_time_buckets, cut_frequent, dealt, measure_layout


def _running_ranks(df: DataFrame, k: int, order: WindowSpec) -> DataFrame:
    """Add ``_top1`` to ``_topk``: the highest levels up to each row, those in ``_seed1`` to ``_seedk`` included.

    Of a row's level and the highest before it, the lower one is left over for the next rank, which is the
    highest of what was left over so far.
    """
    upto, before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow), order.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_left", F.col("vc"))
    for rank in range(1, k + 1):
        seed = F.col(f"_seed{rank}")
        previous = F.greatest(seed, F.max("_left").over(before))
        left = F.when(F.col("_left").isNotNull() & previous.isNotNull(), F.least("_left", previous))
        df = df.withColumns({f"_top{rank}": F.greatest(seed, F.max("_left").over(upto)), "_left": left})
    return df.drop("_left")


def running_top_k(df: DataFrame, k: int = 3, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """After each row, the key's ``k`` largest non-null levels so far, largest first, duplicates kept."""
    ranks = range(1, k + 1)
    layout = measure_layout(df, "pt", rows_per_bucket)
    rows = add_time_buckets(df.select(key, "seq", "vc", "pt"), "pt", layout=layout)
    # Equal levels are counted first, so that only k of them are put in a list.
    counted = rows.groupBy(key, BUCKET, "vc").agg(F.count(F.lit(1)).alias("cnt"))
    rank = F.row_number().over(Window.partitionBy(key, BUCKET).orderBy(F.col("vc").desc_nulls_last()))
    copies = F.when((F.col("rank") <= k) & F.col("vc").isNotNull(), F.array_repeat("vc", F.least("cnt", F.lit(k)).cast("int")))
    top = F.slice(F.sort_array(F.flatten(F.collect_list(copies)), asc=False), 1, k)
    per_bucket = counted.withColumn("rank", rank).groupBy(key, BUCKET).agg(F.sum("cnt").alias("rows"), top.alias("top"))
    # Each bucket starts from the number of rows and the highest levels of all earlier ones.
    buckets = Window.partitionBy(key).orderBy(BUCKET)
    before = F.coalesce(F.sum("rows").over(buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = per_bucket.select(key, BUCKET, before.alias("before"), F.lag("top").over(buckets).alias("top"))
    levels = earlier.select(key, BUCKET, "before", F.posexplode_outer("top").alias("pos", "vc"), *[F.lit(None).cast("int").alias(f"_seed{r}") for r in ranks])
    carried = _running_ranks(levels, k, Window.partitionBy(key).orderBy(BUCKET, "pos"))
    seeds = carried.groupBy(key, BUCKET, "before").agg(*[F.max(f"_top{r}").alias(f"_seed{r}") for r in ranks])

    arrival = Window.partitionBy(key, BUCKET).orderBy("pt", "seq")
    placed = dealt(rows, layout.rows, key, BUCKET).join(seeds.hint("shuffle_hash"), [key, BUCKET])
    ranked = _running_ranks(placed, k, arrival)
    top = F.array_compact(F.array(*[f"_top{r}" for r in ranks]))
    return ranked.select(key, (F.col("before") + F.row_number().over(arrival)).alias("n"), top.alias("top"))


HISTOGRAM_ROWS = 4096
HISTOGRAM_ENTRIES = 1 << 19


def running_histogram(df: DataFrame, key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """After each row, the key's map from level to the number of rows with that level so far."""
    return add_histograms(df.select(key, "seq", "vc", "pt"), ["pt", "seq"], key, rows_per_bucket).select(key, F.col("_place").alias("n"), "hist")


def add_histograms(
    df: DataFrame, order: list[str], key: str = "sensor_id", rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET, earlier: DataFrame | None = None
) -> DataFrame:
    """Add ``hist``, the key's map from level to count up to each row, and ``_place``, the row's position in its key.

    ``order`` must agree with the time ``pt``.  ``earlier`` may give counts ``(key, vc, cnt)`` to start from.  Tasks
    pass rows on one batch at a time.  The counts that a group starts from are rows of their own before its rows, as
    Spark is slow to hand maps to Python.
    """
    columns, layout = df.columns, measure_layout(df, "pt", rows_per_bucket)
    rows, frequent = cut_frequent(df, [key], "pt", layout)
    counted = rows.where(CUT).groupBy(key, BUCKET, "vc").agg(F.count(F.lit(1)).alias("cnt"))
    sizes = counted.groupBy(key, BUCKET).agg(F.sum("cnt").alias("rows"))
    known = counted.where(F.col("vc").isNotNull())
    if earlier is not None:
        first = earlier.join(F.broadcast(frequent), key, "left_semi").select(key, F.lit(BEFORE_ALL).alias(BUCKET), "vc", "cnt")
        known = known.unionByName(first)
        sizes = sizes.unionByName(first.select(key, BUCKET, F.lit(0).cast("long").alias("rows")).distinct())
    levels = known.groupBy(key, BUCKET).agg(F.map_from_entries(F.collect_list(F.struct("vc", "cnt"))).alias("counts"))
    per_bucket = sizes.join(levels, [key, BUCKET], "left")

    def seed(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET)
        carried: dict[int, int] = {}
        before = 0
        seeds, offsets = [], []
        for count, counts_here in zip(pdf["rows"], pdf["counts"]):
            seeds.append(dict(carried))
            offsets.append(before)
            for v, c in dict(counts_here or {}).items():
                carried[int(v)] = carried.get(int(v), 0) + int(c)
            before += int(count)
        return pd.DataFrame({key: pdf[key].values, BUCKET: pdf[BUCKET].values, "_place": offsets, "hist": seeds})

    added = "_place long, hist map<int,bigint>"
    seeds = per_bucket.groupBy(key).applyInPandas(seed, f"{key} string, {BUCKET} long, {added}").where(F.col(BUCKET) > BEFORE_ALL)
    seeds = seeds.select(key, BUCKET, "_place", F.explode_outer("hist").alias("vc", "_count"))
    if earlier is not None:
        nothing = F.lit(0).cast("long")
        whole = earlier.join(F.broadcast(frequent), key, "left_anti")
        seeds = seeds.unionByName(whole.select(key, nothing.alias(BUCKET), nothing.alias("_place"), "vc", F.col("cnt").alias("_count")))
    seeded = rows.select(*columns, BUCKET).withColumn("_row", F.lit(True)).unionByName(seeds.withColumn("_row", F.lit(False)), allowMissingColumns=True)
    placed = dealt(seeded, layout.rows, key, BUCKET).sortWithinPartitions(key, BUCKET, "_row", *order)
    schema = ", ".join([*(f"{name} {kind}" for name, kind in df.dtypes), added])
    return placed.mapInArrow(lambda batches: _histograms(batches, key, columns), schema)


BEFORE_ALL = -2


def _histograms(batches: Iterator[pa.RecordBatch], key: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The histogram after each row, from cumulative counts of the levels; a group may begin with counts to start from."""
    levels, counts, place = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for begins, part in key_runs(batches, key, BUCKET):
        if begins:
            levels, counts, place = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        if seeds := part.num_rows - part["_row"].true_count:
            seed, part = part.slice(0, seeds), part.slice(seeds)
            place, seed = seed["_place"][0].as_py(), seed.filter(seed["vc"].is_valid())
            levels, counts = np.append(levels, seed["vc"].to_numpy()), np.append(counts, seed["_count"].to_numpy())
            order = np.argsort(levels)
            levels, counts = levels[order], counts[order]
        known = part["vc"].is_valid().to_numpy(zero_copy_only=False)
        vc = part["vc"].fill_null(0).to_numpy().astype(np.int64)
        both = np.union1d(levels, vc[known])
        if len(both) > len(levels):
            grown = np.zeros(len(both), np.int64)
            grown[np.searchsorted(both, levels)] = counts
            levels, counts = both, grown
        column, first = np.searchsorted(levels, vc), 0
        while first < len(vc):
            stop = min(len(vc), first + max(1, min(HISTOGRAM_ROWS, HISTOGRAM_ENTRIES // max(1, len(levels)))))
            table = np.zeros((stop - first, len(levels)), np.int64)
            found = np.flatnonzero(known[first:stop])
            table[found, column[first:stop][found]] = 1
            if len(levels):
                table[0] += counts
                np.cumsum(table, axis=0, out=table)
                counts = table[-1].copy()
            some = table > 0
            ends = np.concatenate(([0], np.cumsum(np.count_nonzero(some, axis=1))))
            keys = np.broadcast_to(levels.astype(np.int32), table.shape)
            entries = (keys.ravel(), table.ravel()) if some.all() else (keys[some], table[some])
            hist = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), *map(pa.array, entries))
            places = pa.array(place + 1 + np.arange(stop - first))
            yield pa.RecordBatch.from_arrays([*(part[c].slice(first, stop - first) for c in columns), places, hist], [*columns, "_place", "hist"])
            place, first = place + stop - first, stop


def final_histogram(df: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Rows per key and non-null level over the whole input."""
    return df.where(F.col("vc").isNotNull()).groupBy(key, "vc").agg(F.count(F.lit(1)).alias("cnt"))


def highest_levels(hist: Column, k: int) -> Column:
    """The ``k`` highest levels of a histogram, largest first, each as often as it was counted."""
    levels = F.slice(F.sort_array(F.map_keys(hist), asc=False), 1, k)
    return F.slice(F.flatten(F.transform(levels, lambda level: F.array_repeat(level, F.least(hist[level], F.lit(k)).cast("int")))), 1, k)
