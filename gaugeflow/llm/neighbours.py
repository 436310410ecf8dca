"""Near-duplicate embeddings by nearest-neighbour descent.

A rough neighbour graph starts from two random partitions of the space: vectors on the same side of a few
random planes are compared.  Then each round compares the neighbours of every vector with one another and
keeps what improves their lists, until few entries change.  A list that is full of links may miss some, so
lists are enlarged to the whole cluster that the links join: all pairs within a cluster are compared in double
precision, in blocks.  An audit compares a sample of vectors with all rows; while it finds too many links
missing, lists grow and partitions are added, and in the end all pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.shared import clustered, in_blocks, linked_classes, roots, whole_groups
from gaugeflow.session import saved

PLANES = 40
LEAF_ROWS = 64
GROUP_ROWS = 512
# Partners that a vector learns of from one neighbour in a round; its other neighbours name others.
NAMED = 2
EDGES = "a long, b long, similarity float, link boolean"


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1, as bytes of doubles; null for those that link with nothing."""
    for batch in batches:
        units = []
        for vector in batch.column(1):
            values = np.array(vector.values.to_numpy(zero_copy_only=False), np.float64) if vector.is_valid else np.empty(0)
            # The largest component is scaled to 1 first, so that squares neither overflow nor vanish.
            top = np.abs(values).max(initial=0.0)
            if np.isfinite(top) and top > 0:
                values = values / top
                units.append((values / np.sqrt(values @ values)).tobytes())
            else:
                units.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary()), batch.column(2)], ["id", "unit", "space"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _leaves(batches: Iterator[pa.RecordBatch], partitions: range) -> Iterator[pa.RecordBatch]:
    """Copy every vector into one leaf of each random partition; without planes, the first partition is enough."""
    for batch in batches:
        space, planes = batch.column("space").to_numpy(), batch.column("planes").to_numpy()
        sizes = pc.binary_length(batch.column("unit")).to_numpy() // 8
        for size in np.unique(sizes):
            of_size = np.flatnonzero(sizes == size)
            every = _matrix(batch.column("unit").take(pa.array(of_size))).astype(np.float32)
            for t in partitions:
                new = (planes[of_size] > 0) | (t == 0)
                rows, units = of_size[new], every[new]
                sides = units @ np.random.default_rng((t, size)).standard_normal((size, PLANES)).astype(np.float32) > 0
                code = (sides * (1 << np.arange(PLANES)) * (np.arange(PLANES) < planes[rows, None])).sum(axis=1)
                columns = [space[rows], np.full(len(rows), t), code]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c.astype(np.int64)) for c in columns), batch.column("id").take(pa.array(rows)), pa.array([u.tobytes() for u in units], pa.binary())],
                    ["space", "part", "code", "id", "unit"],
                )


def _best_in_groups(batches: Iterator[pa.RecordBatch], named: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each task; for each row its best ``named`` partners if they improve its list, and the links found.

    Between two blocks of a large group only links are looked for.
    """
    for rows in whole_groups(batches, "task"):
        task, ids, worst, block, two_blocks = (rows[c].to_numpy() for c in ("task", "id", "worst", "block", "two_blocks"))
        starts = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1])))
        data = rows["unit"].combine_chunks()
        found: list[tuple[np.ndarray, ...]] = []
        for start, stop in zip(starts, np.append(starts[1:], len(task)), strict=True):
            if stop - start < 2:
                continue
            units = np.frombuffer(b"".join(data[start:stop].to_pylist()), np.float32).reshape(stop - start, -1)
            own, side = ids[start:stop], block[start:stop]
            alike = units @ units.T
            np.fill_diagonal(alike, -2)
            links = alike >= threshold
            if two_blocks[start]:
                links &= side[:, None] < side[None, :]
            else:
                count = min(named, stop - start - 1)
                best = np.argpartition(-alike, count - 1, axis=1)[:, :count]
                similarity = np.take_along_axis(alike, best, 1)
                better = similarity > worst[start:stop, None]
                a, at = np.nonzero(better)
                b = best[a, at]
                found.append((own[a], own[b], similarity[a, at], similarity[a, at] >= threshold))
            linked = np.nonzero(links)
            if len(linked[0]):
                root = roots(len(own), *linked)
                other = np.flatnonzero(root != np.arange(len(own)))
                found.append((own[other], own[root[other]], alike[other, root[other]], np.ones(len(other), bool)))
        if found:
            a, b, similarity, link = (np.concatenate(c) for c in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(similarity.astype(np.float32)), pa.array(link)], ["a", "b", "similarity", "link"])


def _compare(groups: DataFrame, members: DataFrame, named: int, threshold: float) -> DataFrame:
    """Compare all pairs within each group; ``members`` has the same groups, and need not have the vectors."""
    # Few groups are large, so their sizes are joined without moving the vectors.
    large = saved(members.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > GROUP_ROWS), "large_groups")
    dealt = in_blocks(groups.join(large, "group", "left").fillna(1, ["size"]), "group", "size", GROUP_ROWS, "task")
    tasks = dealt.select("task", "id", "block", "two_blocks", "worst", "unit").repartition("task").sortWithinPartitions("task")
    # The comparison in single precision errs by less than a millionth; the later one in double decides.
    return tasks.mapInArrow(lambda it: _best_in_groups(it, named, threshold - 1e-5), EDGES)


def _best_lists(edges: DataFrame, neighbours: int) -> DataFrame:
    """The best ``neighbours`` partners of each vector; an entry is ``fresh`` unless it was in a list before."""
    ranked = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    distinct = edges.groupBy("a", "b").agg(F.max("similarity").alias("similarity"), F.min("fresh").alias("fresh"))
    return distinct.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= neighbours).drop("_rank")


def _refine(lists: DataFrame, units: DataFrame, neighbours: int, threshold: float, settled: float) -> tuple[DataFrame, list[DataFrame]]:
    """Compare neighbours of neighbours until at most a share ``settled`` of the list entries is new in a round.

    Returns the lists and the links found on the way.
    """
    links = []
    while True:
        entries, fresh = lists.agg(F.count("*"), F.count_if("fresh")).first()
        if fresh <= settled * entries:
            return lists, links
        worst = lists.groupBy(F.col("a").alias("id")).agg(F.when(F.count("*") >= neighbours, F.min("similarity")).otherwise(-1.0).cast("float").alias("worst"))
        both = lists.select(F.col("a").alias("group"), F.col("b").alias("id"), "fresh").unionByName(lists.select(F.col("b").alias("group"), F.col("a").alias("id"), "fresh"))
        around = both.groupBy("group", "id").agg(F.max("fresh").alias("fresh"))
        # Where no neighbour is new, all pairs have been compared before.
        around = saved(around.join(around.where("fresh").select("group").distinct(), "group", "left_semi").select("group", "id"), "around")
        vectors = around.join(units.join(worst, "id", "left").fillna(-1.0, ["worst"]), "id")
        found = saved(_compare(vectors, around, NAMED, threshold), "found")
        links.append(found.where("link").select("a", "b"))
        known = lists.withColumn("fresh", F.lit(False))
        lists = saved(_best_lists(known.unionByName(found.select("a", "b", "similarity", F.lit(True).alias("fresh"))), neighbours), "lists")


def _true_links(batches: Iterator[pa.RecordBatch], sample: dict[int, tuple[np.ndarray, ...]], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spaces, copies = batch.column("space").to_numpy(), batch.column("copies").to_numpy()
        for space in set(spaces.tolist()) & sample.keys():
            rows = np.flatnonzero(spaces == space)
            ids, own, units = sample[space]
            linked = _matrix(batch.column("unit").take(pa.array(rows))) @ units.T >= threshold
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(own), pa.array(copies[rows] @ linked)], ["id", "own", "links"])


def audited_recall(vectors: DataFrame, classes: DataFrame, threshold: float, sample_rows: int, few: int = 6) -> float:
    """Share of the links of a sampled vector, found by comparing it with all rows, that ``classes`` has too.

    The share is averaged over vectors, once over those with up to ``few`` links and once over those with more,
    and the lower average counts: so large clusters don't hide what isolated pairs lack.  Equal vectors are no links here.
    """
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()
    by_space = {s: [r for r in chosen if r.space == s] for s in {r.space for r in chosen}}
    sample = {s: (np.array([r.id for r in rows]), np.array([r.copies for r in rows]), np.stack([np.frombuffer(r.unit) for r in rows])) for s, rows in by_space.items()}
    found = vectors.select("space", "unit", "copies").mapInArrow(lambda it: _true_links(it, sample, threshold), "id long, own long, links long")
    # A vector meets itself and its copies too.
    true = found.groupBy("id", "own").agg((F.sum("links") - F.col("own")).alias("true")).where(F.col("true") > 0)
    share = F.least(F.lit(1.0), (F.col("n_links") - F.col("own") + 1) / F.col("true"))
    averages = true.join(classes.dropDuplicates(["id"]), "id").groupBy(F.col("true") <= few).agg(F.avg(share).alias("recall")).collect()
    return min((r.recall for r in averages), default=1.0)


def embedding_classes(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    neighbours: int = 20,
    partitions: int = 2,
    settled: float = 0.2,
    least_recall: float = 0.98,
    sample_rows: int = 1000,
    most_audits: int = 5,
) -> DataFrame:
    """Near-duplicate classes of embeddings: rows ``(id_col, class_id, n_links)``, one for each input row.

    Vectors with equal labels are linked when their cosine is at least ``threshold``.  ``n_links`` counts direct
    links and ``class_id`` is the smallest id that links reach.  Vectors that are null, empty or zero, hold a null
    or a non-finite component, or have a null label or id link with nothing, and neither do vectors of different
    lengths.  Rows that repeat an id must repeat its vector; each counts as a copy.

    Every pair that is reported was compared in full.  Lists of ``neighbours`` partners start from ``partitions``
    random partitions and are refined until at most a share ``settled`` of their entries changes in a round.  While
    the audit of ``sample_rows`` vectors finds less than ``least_recall`` of their links, lists become twice as long
    and twice as many partitions are added.  After ``most_audits`` such audits all pairs of equal label are compared,
    which takes quadratic time.
    """
    source = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col, F.size(vector_col))).alias("space"),
    )
    rows = saved(source.mapInArrow(_units, "id long, unit binary, space long"), "units")
    usable = rows.where("id IS NOT NULL AND unit IS NOT NULL AND space IS NOT NULL").withColumn("same", F.sha2("unit", 256))
    equal = usable.groupBy("space", "same").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    member = saved(usable.join(equal, ["space", "same"]).select("id", "first_id", "copies", "space", F.when(F.col("id") == F.col("first_id"), F.col("unit")).alias("unit")), "members")
    first = member.where("id = first_id").dropDuplicates(["id"])
    planes = first.groupBy("space").agg(F.least(F.greatest(F.ceil(F.log2(F.count("*") / LEAF_ROWS)), F.lit(0)), F.lit(PLANES)).cast("long").alias("planes"))
    placed = first.join(planes, "space").select("id", "space", "planes", "unit")

    single, lists, links = first.select("id", "unit").mapInArrow(_to_single, "id long, unit binary"), None, []
    for audits in range(most_audits + 1):
        all_pairs = audits == most_audits
        if all_pairs:
            # Without planes, a single leaf holds everything.
            placed, audits = placed.withColumn("planes", F.lit(0).cast("long")), 0
        new = range(partitions * (2**audits - 1), partitions * (2 ** (audits + 1) - 1))
        leaves = placed.mapInArrow(lambda it, new=new: _leaves(it, new), "space long, part long, code long, id long, unit binary")
        groups = leaves.select(F.xxhash64("space", "part", "code").alias("group"), "id", F.lit(-1.0).cast("float").alias("worst"), "unit")
        length = neighbours * 2**audits
        start = saved(_compare(groups, groups, length, threshold), "start")
        links.append(start.where("link").select("a", "b"))
        if not all_pairs:
            entries = start.select("a", "b", "similarity", F.lit(True).alias("fresh"))
            lists = saved(_best_lists(entries if lists is None else entries.unionByName(lists), length), "lists")
            lists, found = _refine(lists, single, length, threshold, settled)
            links += found
        clusters = clustered(reduce(DataFrame.unionByName, links).distinct(), first.select("id", "copies", "unit"))
        classes = saved(linked_classes(clusters, member, ["unit"], 1024, lambda group: _matrix(group["unit"]) @ _matrix(group["unit"]).T >= threshold), "classes")
        if all_pairs or audited_recall(first, classes, threshold, sample_rows) >= least_recall:
            break
    alone = rows.where("id IS NULL OR unit IS NULL OR space IS NULL").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return classes.unionByName(alone).withColumnRenamed("id", id_col)


def _to_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [np.frombuffer(u, np.float64).astype(np.float32).tobytes() for u in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["id", "unit"])
