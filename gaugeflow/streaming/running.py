"""Streams whose state is kept as tables, written anew after every batch.

Rows of one batch go through the bucketed scan, which spreads a frequent key over many tasks, and what the
batches before left is added.  A replayed batch reads the same state and writes the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.operators.folds import add_histograms, final_histogram, highest_levels
from gaugeflow.operators.running import arrival_order, min_max_rows, min_max_specs, positions
from gaugeflow.operators.scan import Running, carried_value, combined_value, count_rows, key_totals, measure_layout, running
from gaugeflow.operators.windows import sliding_counts
from gaugeflow.session import folder_names

# Gives the table of a name as the batch before left it; None in the first batch.
Before = Callable[[str], DataFrame | None]


def start_steps(rows: DataFrame, step: Callable[[DataFrame, Before], dict[str, DataFrame]], folder: str, trigger: dict | None = None):
    """Run ``step(batch, before)`` on every batch and write each table it returns to ``folder/<name>/batch=<id>``.

    ``folder/checkpoint`` keeps the position in the source, so a stream started again with the folder goes on
    where it stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        def before(name: str) -> DataFrame | None:
            return batch.sparkSession.read.parquet(f"{folder}/{name}/batch={batch_id - 1}") if batch_id else None

        for name, table in step(batch, before).items():
            table.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def newest_state(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A state table as the last batch left it; empty before the first one."""
    batches = [int(name.removeprefix("batch=")) for name in folder_names(spark, folder) if name.startswith("batch=")]
    return spark.read.schema(schema).parquet(f"{folder}/batch={max(batches)}") if batches else spark.createDataFrame([], schema)


def running_from(
    batch: DataFrame, key: str, order: list[Column], time_col: str, specs: dict[str, Running], before: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """The aggregates ``specs`` after every row of a batch, and each key's totals after it, both including ``before``."""
    layout = measure_layout(batch, time_col)
    done = running(batch, [key], order, time_col, specs, layout=layout)
    totals = key_totals(batch, [key], time_col, specs, layout)
    if before is not None:
        both = {name: combined_value(s, F.col(f"_{name}"), F.col(name)) for name, s in specs.items()}
        done = done.join(before, key, "left").withColumns(both).select(done.columns)
        totals = totals.unionByName(before).groupBy(key).agg(*[carried_value(s, F.col(f"_{name}")).alias(f"_{name}") for name, s in specs.items()])
    return done, totals


def start_running(
    rows: DataFrame, key: str, order: list[Column], time_col: str, specs: dict[str, Running], folder: str, trigger: dict | None = None
):
    """After every row, the aggregates ``specs`` over the rows with its key so far, itself included.

    Rows with their results go to ``folder/rows`` and each key's totals to ``folder/totals``.  Later batches must
    hold later rows; within a batch ``order`` decides.
    """

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        done, totals = running_from(batch, key, order, time_col, specs, before("totals"))
        return {"totals": totals, "rows": done}

    return start_steps(rows, step, folder, trigger)


def start_count_windows(readings: DataFrame, size: int, slide: int, folder: str, trigger: dict | None = None, key: str = "sensor_id"):
    """At every ``slide``-th reading of a key, its last ``size`` readings, written to ``folder/windows``.

    ``folder/open`` keeps each key's last readings, which windows of later batches need.
    """

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        layout = measure_layout(batch, "pt")
        rows = positions(batch, key, layout=layout).select(key, "n", "seq", "ts", "vc").withColumn("_new", F.lit(True))
        earlier = before("open")
        if earlier is not None:
            counts = earlier.groupBy(key).agg(F.max("n").alias("_earlier"))
            rows = rows.join(counts, key, "left").withColumn("n", F.col("n") + F.coalesce("_earlier", F.lit(0))).drop("_earlier")
            rows = rows.unionByName(earlier.withColumn("_new", F.lit(False)))
        latest = F.row_number().over(Window.partitionBy(key).orderBy(F.col("n").desc()))
        still_open = rows.withColumn("_back", latest).where(F.col("_back") <= max(1, size - 1))
        return {"open": still_open.drop("_back", "_new"), "windows": sliding_counts(rows, size, slide, key, F.col("_new"), layout.rows)}

    return start_steps(readings, step, folder, trigger)


def start_running_ranks(readings: DataFrame, k: int, folder: str, trigger: dict | None = None, key: str = "sensor_id"):
    """After every reading, its key's ``k`` highest levels, level histogram, and rows of lowest and highest level so far.

    Results go to ``folder/rows``; ``folder/totals`` and ``folder/levels`` keep what later batches start from.
    """

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        specs = {"n": count_rows()} | min_max_specs()
        done, totals = running_from(batch, key, arrival_order(), "pt", specs, before("totals"))
        levels, earlier = final_histogram(batch, key), before("levels")
        found = add_histograms(done.select(key, "n", "pt", "vc", *min_max_rows()), ["n"], key, earlier=earlier)
        if earlier is not None:
            levels = levels.unionByName(earlier).groupBy(key, "vc").agg(F.sum("cnt").alias("cnt"))
        ranked = found.select(key, "n", highest_levels(F.col("hist"), k).alias("top"), "hist", *[c for c in found.columns if c.startswith(("min_", "max_"))])
        return {"totals": totals, "levels": levels, "rows": ranked}

    return start_steps(readings, step, folder, trigger)
