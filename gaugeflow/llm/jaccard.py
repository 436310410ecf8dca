"""Join of texts whose word shingles overlap, with Bayesian pruning of MinHash candidates.

1. Texts with the same set of shingles form one class; only classes are compared.
2. Classes that agree on a band of MinHash values meet in a bucket.  There their values are compared
   16 at a time, and a pair is dropped as soon as the probability that it reaches the threshold, given
   the matches so far, falls below a tolerance.  What is left joins classes into clusters.
3. Within each cluster all pairs are verified on their whole shingle sets.

Buckets and clusters of any size are cut into blocks, and a task gets two blocks at a time.  Tasks
return link counts and a spanning forest, never all pairs, so output stays in proportion to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm import arrays
from gaugeflow.llm.shared import clustered, in_blocks, linked_classes, roots, whole_groups
from gaugeflow.session import saved

BAND_ROWS = 4
STEP = 16
COLUMN_BLOCK = 4096


def least_matches(threshold: float, tolerance: float, seen: int) -> int:
    """Fewest matches among ``seen`` MinHash values at which a pair stays a candidate.

    With every similarity equally likely beforehand, the chance that the similarity reaches the
    threshold after m matches is that of at most m successes in seen + 1 trials at the threshold.
    """
    total = 0.0
    for m in range(seen + 1):
        total += comb(seen + 1, m) * threshold**m * (1 - threshold) ** (seen + 1 - m)
        if total >= tolerance:
            return m
    return seen


def surviving_pairs(values: np.ndarray, group: np.ndarray, needed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that no step of the incremental comparison drops."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for apart in range(1, len(group)):
        left = np.flatnonzero(group[:-apart] == group[apart:])
        if not len(left):
            break
        matches = np.zeros(len(left), np.int64)
        for seen, least in needed.items():
            part = slice(seen - STEP, seen)
            matches += (values[left, part] == values[left + apart, part]).sum(axis=1)
            left, matches = left[matches >= least], matches[matches >= least]
            if not len(left):
                break
        if len(left):
            found.append((left, left + apart))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _signatures(batches: Iterator[pa.RecordBatch], words: int, hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in arrays.small_slices(batch.column(1)):
            shingles, ends = arrays.distinct_per_text(*arrays.ngram_hashes(*arrays.word_hashes(texts), words))
            sizes = np.diff(ends)
            sums = np.concatenate(([0], np.cumsum(shingles, dtype=np.uint64)))
            other = np.concatenate(([0], np.cumsum(arrays.mix(shingles ^ np.uint64(arrays.BASE)), dtype=np.uint64)))
            values = (arrays.minhash(shingles, ends, hashes) & 0xFFFF).astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)),
                    pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)),
                    pa.array((other[ends[1:]] - other[ends[:-1]]).view(np.int64)),
                    pa.array(sizes),
                    pa.array([row.tobytes() for row in values], pa.binary()),
                ],
                ["id", "set_a", "set_b", "shingles", "minhash"],
            )


def _candidate_stars(batches: Iterator[pa.RecordBatch], needed: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """For sorted buckets: each class with the smallest one that the pruned comparison joins it to."""
    for rows in whole_groups(batches, "bucket"):
        bucket, ids = rows["bucket"].to_numpy(), rows["id"].to_numpy()
        values = np.frombuffer(b"".join(rows["minhash"].to_pylist()), "<u2").reshape(len(ids), -1)
        starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        sizes = np.diff(np.append(starts, len(ids)))
        large = np.repeat(sizes > 32, sizes)
        parts = [np.flatnonzero(~large), *(np.arange(s, s + n) for s, n in zip(starts, sizes, strict=True) if n > 32)]
        for part in parts:
            a, b = surviving_pairs(values[part], bucket[part], needed)
            own = ids[part]
            root = roots(len(part), a, b)
            joined = root != np.arange(len(part))
            yield pa.RecordBatch.from_arrays([pa.array(own[joined]), pa.array(own[root[joined]])], ["a", "b"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the common parts of all pairs of sorted sets."""
    n = len(sets)
    members = np.repeat(np.arange(n), [len(s) for s in sets])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((n, n), np.float64)
    common[np.arange(n), np.arange(n)] = np.bincount(members[seen[column] == 1], minlength=n)
    shared = np.cumsum(seen > 1) - 1
    keep = seen[column] > 1
    members, column = members[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    members, column = members[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BLOCK):
        a, b = np.searchsorted(column, (first, first + COLUMN_BLOCK))
        present = np.zeros((n, min(COLUMN_BLOCK, int(column[b - 1]) - first + 1)), np.float32)
        present[members[a:b], column[a:b] - first] = 1
        common += present @ present.T
    return common


def _linked(rows: pa.Table, words: int, threshold: float) -> np.ndarray:
    """Which pairs of the texts have a Jaccard similarity of at least the threshold."""
    sets: list[np.ndarray] = []
    for _, texts in arrays.small_slices(rows["text"]):
        shingles, ends = arrays.distinct_per_text(*arrays.ngram_hashes(*arrays.word_hashes(texts), words))
        sets += np.split(shingles, ends[1:-1])
    sizes = np.array([len(s) for s in sets], np.float64)
    common = overlaps(sets)
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def jaccard_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    hashes: int = 80,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Near-duplicate classes: rows ``(id_col, class_id, n_links)``, one for each input row.

    Two texts are linked when the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``threshold``.  ``n_links`` counts a text's direct links, equal texts included, and ``class_id`` is the
    smallest id it can reach through links.  A text of fewer words is one shingle.  Null, empty and wordless
    texts link with nothing.  Rows with a null id are returned with a null class and no links.  Rows that
    repeat an id must repeat its text; each counts as a copy.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = saved(
        source.mapInArrow(lambda it: _signatures(it, words, hashes), "id long, set_a long, set_b long, shingles long, minhash binary"),
        "signatures",
    )
    usable = rows.where("shingles > 0 AND id IS NOT NULL")
    classes = usable.groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    member = usable.select("id", "set_a", "set_b", "minhash").join(classes, ["set_a", "set_b"])
    member = saved(member.select("id", "first_id", "copies", F.when(F.col("id") == F.col("first_id"), F.col("minhash")).alias("minhash")), "members")
    first = member.where("id = first_id").select("id", "copies", "minhash").dropDuplicates(["id"])

    width = 2 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.lit(k), F.expr(f"substring(minhash, {k * width + 1}, {width})")) for k in range(hashes // BAND_ROWS)])
    banded = first.select("id", F.explode(keys).alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = banded.join(crowded, "band").join(first.select("id", "minhash"), "id")
    needed = {n: least_matches(threshold, tolerance, n) for n in range(STEP, hashes + 1, STEP)}
    stars = (
        in_blocks(met, "band", "size", 1024, "bucket")
        .select("bucket", "id", "minhash")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda it: _candidate_stars(it, needed), "a long, b long")
    )
    clusters = clustered(saved(stars.distinct(), "candidates"), first.select("id", "copies"))
    texts = source.join(clusters, "id").dropDuplicates(["id"])
    found = linked_classes(texts, member, ["text"], 512, lambda group: _linked(group, words, threshold)).withColumnRenamed("id", id_col)
    alone = rows.where("shingles = 0 OR id IS NULL").select(F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(alone)
