"""Helpers of the distributed operators: sorted groups inside tasks, connected components, links within clusters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.session import saved


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, cut: int | None = None) -> Iterator[pa.Table]:
    """Regroup batches sorted by a 64-bit key into tables that hold whole groups only.

    With ``cut``, a group that has reached so many rows is handed out as it is and begins anew.
    """
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        border = int(np.searchsorted(keys, keys[-1]))
        if held and (border or held_key != keys[0] or (cut and sum(b.num_rows for b in held) >= cut)):
            yield pa.Table.from_batches([*held, batch.slice(0, border)])
            held = []
        elif border:
            yield pa.Table.from_batches([batch.slice(0, border)])
        held.append(batch.slice(border))
        held_key = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by the pairs (a, b): the smallest node each one can reach."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph given as pairs ``(a, b)`` of longs: rows ``(node, root)``.

    ``root`` is the component's smallest node; roots themselves and nodes without edges have no row.
    Each round points neighbours at the smallest node nearby, first larger then smaller ones, so the
    number of rounds grows with the logarithm of the longest path and no node's neighbours are collected.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(low.toDF("u", "v"))
        pairs = saved(small.where("u <> v").distinct(), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return pairs.toDF("node", "root")
        before = now


def in_blocks(df: DataFrame, key: str, size: str, block_rows: int, name: str) -> DataFrame:
    """Deal each group out in pairs of blocks of about ``block_rows`` rows, one task key for each pair."""
    df = df.withColumn("_blocks", F.ceil(F.col(size) / block_rows).cast("int"))
    df = df.withColumn("block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    df = df.withColumn("_with", F.explode(F.when(F.col("_blocks") > 1, F.sequence(F.lit(0), F.col("_blocks") - 1)).otherwise(F.array(F.lit(0)))))
    df = df.withColumn("two_blocks", F.col("block") != F.col("_with"))
    pair = F.xxhash64(F.col(key), F.least("block", "_with"), F.greatest("block", "_with"))
    return df.withColumn(name, F.when(F.col("_blocks") > 1, pair).otherwise(F.xxhash64(key))).drop("_blocks", "_with")


def clustered(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``nodes`` that the pairs ``(a, b)`` touch, with the ``root`` and the ``size`` of their component."""
    near = components(edges)
    near = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "id")
    return near.join(near.groupBy("root").agg(F.count("*").alias("size")), "root").join(nodes, "id")


def _count_links(batches: Iterator[pa.RecordBatch], linked: Callable[[pa.Table], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For sorted pairs of blocks: each row's links to the other block, and the smallest row it is joined to."""
    for rows in whole_groups(batches, "task"):
        task = rows["task"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1])))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start, stop in zip(starts, np.append(starts[1:], len(task)), strict=True):
            group = rows.slice(start, stop - start)
            if group.num_rows < 2:
                continue
            ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
            pairs = linked(group)
            np.fill_diagonal(pairs, False)
            if group["two_blocks"][0].as_py():
                pairs &= block[:, None] != block[None, :]
            a, b = np.nonzero(pairs)
            by_id = np.argsort(ids)
            place = np.argsort(by_id)
            out.append((ids, pairs @ copies, ids[by_id[roots(len(ids), place[a], place[b])[place]]]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)], ["id", "links", "root"])


def linked_classes(clusters: DataFrame, member: DataFrame, compared: list[str], block_rows: int, linked: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare all pairs within each cluster; rows ``(id, class_id, n_links)`` for every row of ``member``.

    ``clusters`` has ``(id, root, size, copies)`` and the columns to compare; ``linked`` says which pairs of
    a table of rows are linked.  ``member`` has ``(id, first_id, copies)``: rows that are equal share a first_id,
    which stands for them in the clusters.  Tasks return counts and a spanning forest, never all pairs.
    """
    verified = saved(
        in_blocks(clusters, "root", "size", block_rows, "task")
        .select("task", "id", "block", "two_blocks", "copies", *compared)
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(lambda it: _count_links(it, linked), "id long, links long, root long"),
        "links",
    )
    reached = components(verified.select(F.col("id").alias("a"), F.col("root").alias("b"))).toDF("first_id", "root")
    links = verified.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links")).join(reached, "first_id", "left")
    return member.select("id", "first_id", "copies").join(links, "first_id", "left").select(
        "id", F.coalesce("root", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
