"""Remove long passages that occur more than once, anywhere in a corpus.

Every window of ``length`` bytes is represented by an anchor: the 32-byte string within it with the least hash.
Equal windows have equal anchors at the same place, so only anchors that occur again are followed up.  The
text around them is compared by sorted suffixes: prefix sums of a polynomial hash give the hash of any part, a
binary search over lengths finds how far two suffixes agree, and a merge sort with this comparison puts
suffixes with long common beginnings side by side.  Common lengths are verified on the bytes themselves.
A window is repeated if another place agrees with it both before and after the anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm import arrays
from gaugeflow.llm.shared import whole_groups
from gaugeflow.session import saved

GRAM = 32
PLACE_BITS = 20
CHUNK = 1 << 19
BATCH_ROWS = 20_000


def window_anchors(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: (anchor hash, hash of all their text, first window, bytes before the anchor, windows)."""
    span = length - GRAM + 1
    for at in range(0, len(data) - length + 1, CHUNK):
        part = data[at : at + CHUNK + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * arrays.powers(arrays.BASE, len(part)), out=sums[1:])
        scale = arrays.powers(arrays.BASE_INVERSE, len(part) + 1)
        grams = arrays.mix((sums[GRAM:] - sums[:-GRAM]) * scale[: len(part) - GRAM + 1])
        # The place in the low bits makes the leftmost of equal hashes the least.
        packed = np.full(-(-len(grams) // span) * span, 2**64 - 1, np.uint64)
        packed[: len(grams)] = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
        table = packed.reshape(-1, span)
        ahead = np.minimum.accumulate(table, axis=1).ravel()
        behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - length + 1
        anchor = (np.minimum(behind[:windows], ahead[span - 1 : span - 1 + windows]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        count = np.diff(np.append(first, windows))
        end = first + count - 1 + length
        text = arrays.mix((sums[end] - sums[first]) * scale[first] + (count * 256 + anchor[first] - first).astype(np.uint64))
        yield grams[anchor[first]].view(np.int64), text.view(np.int64), first + at, anchor[first] - first, count


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[np.ndarray, ...]] = []
        ids = batch.column(0).to_numpy()
        for first, texts in arrays.small_slices(batch.column(1)):
            data, ends = arrays.utf8(texts)
            for row, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True), first):
                rows += [(np.full(len(found[0]), ids[row]), *found) for found in window_anchors(data[a:b], length)]
        if rows:
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "anchor", "around", "first", "before", "windows"])


class Suffixes:
    """Rows of bytes, one suffix each, that are compared by their hashes."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray) -> None:
        self.rows, self.lengths = rows, lengths
        self.sums = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
        np.cumsum((rows.astype(np.uint64) + np.uint64(1)) * arrays.powers(arrays.BASE, rows.shape[1]), axis=1, out=self.sums[:, 1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of each pair, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.lengths[a], self.lengths[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.sums[a, middle] == self.sums[b, middle]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b, or is equal where that counts."""
        at = self.common(a, b)
        ends_a, ends_b = at == self.lengths[a], at == self.lengths[b]
        last = self.rows.shape[1] - 1
        smaller = self.rows[a, np.minimum(at, last)] < self.rows[b, np.minimum(at, last)]
        return np.where(ends_a & ends_b, or_equal, np.where(ends_a, True, np.where(ends_b, False, smaller)))

    def sort(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge sort within each group of adjacent rows: the order, and each row's common length with the one before it."""
        n = len(group)
        start = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        size = np.diff(np.append(start, n))
        base, total = np.repeat(start, size), np.repeat(size, size)
        order, place = np.arange(n), np.arange(n) - base
        width = 1
        while width < size.max(initial=0):
            run = place // width
            low = np.minimum((run ^ 1) * width, total)
            high = np.minimum(low + width, total)
            begin = low.copy()
            # Rows of the right run go after equal ones of the left run.
            while len(todo := np.flatnonzero(low < high)):
                middle = (low[todo] + high[todo]) // 2
                other = order[base[todo] + middle]
                less = self.before(other, order[todo], run[todo] % 2 == 1)
                low[todo], high[todo] = np.where(less, middle + 1, low[todo]), np.where(less, high[todo], middle)
            target = base + run // 2 * 2 * width + (place - run * width) + (low - begin)
            merged = np.empty_like(order)
            merged[target] = order
            order, width = merged, 2 * width
        common = np.zeros(n, np.int64)
        common[1:] = self.common(order[:-1], order[1:])
        common[start] = 0
        self._verify(order, common)
        return order, common

    def _verify(self, order: np.ndarray, common: np.ndarray) -> None:
        for at in range(1, len(order), BATCH_ROWS):
            rows = slice(at, at + BATCH_ROWS)
            differ = self.rows[order[rows]] != self.rows[order[at - 1 : at - 1 + len(order[rows])]]
            if (differ & (np.arange(differ.shape[1]) < common[rows, None])).any():
                raise ValueError("two different texts have one hash")


def repeated_windows(group: np.ndarray, texts: list[bytes], before: np.ndarray, windows: np.ndarray, several: np.ndarray, length: int) -> np.ndarray:
    """For rows that share an anchor per group, which of their windows occur in another row too (rows, windows)."""
    span = length - GRAM + 1
    n = len(texts)
    after, back = np.zeros((n, length), np.uint8), np.zeros((n, span), np.uint8)
    sizes = np.zeros(n, np.int64)
    for row, (text, at) in enumerate(zip(texts, before, strict=True)):
        data = np.frombuffer(text, np.uint8)
        sizes[row] = min(length, len(data) - at)
        after[row, : sizes[row]] = data[at : at + length]
        back[row, :at] = data[:at][::-1]
    ranks, commons = [], []
    for suffixes in (Suffixes(after, sizes), Suffixes(back, before)):
        order, common = suffixes.sort(group)
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        ranks.append(rank)
        commons.append(common)
    found = np.zeros((n, span), bool)
    # A window with so many bytes before the anchor needs the others after it.
    for left in range(int(before.max(initial=0)) + 1):
        window = before - left
        rows = np.flatnonzero((window >= 0) & (window < windows))
        same_after = np.cumsum((commons[0] < length - left))[ranks[0][rows]]
        same_before = np.cumsum(commons[1] < left)[ranks[1][rows]] if left else group_numbers(group)[rows]
        _, which, count = np.unique(same_after * (n + 1) + same_before, return_inverse=True, return_counts=True)
        found[rows, window[rows]] = count[which] > 1
    found[several] = True
    return found


def group_numbers(group: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate(([1], group[1:] != group[:-1])))


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, "anchor"):
        anchor = rows["anchor"].to_numpy()
        at = 0
        while at < len(anchor):
            # About BATCH_ROWS rows at a time, in whole groups.
            stop = min(at + BATCH_ROWS, len(anchor))
            stop = int(np.searchsorted(anchor, anchor[stop - 1], side="right"))
            part = rows.slice(at, stop - at)
            before, windows, several = (part[c].to_numpy() for c in ("before", "windows", "several"))
            found = repeated_windows(anchor[at:stop], part["text"].to_pylist(), before, windows, several, length)
            masks = [np.packbits(f).tobytes() for f in found]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[at:stop]), part["around"].combine_chunks(), pa.array(masks, pa.binary())], ["anchor", "around", "mask"])
            at = stop


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text around each anchor that occurs with different surroundings."""
    schema = pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("before", pa.int64()), ("windows", pa.int64()), ("text", pa.binary())])
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            out = []
            for text, found in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                data = (text.as_py() or "").encode()
                for a in found:
                    if a["mixed"]:
                        own = data[a["first"] : a["first"] + a["windows"] - 1 + length]
                        out.append({"anchor": a["anchor"], "around": a["around"], "before": a["before"], "windows": a["windows"], "text": own})
            yield pa.RecordBatch.from_pylist(out, schema)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans_of, kept_of = [], []
        for text, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            data = (text.as_py() or "").encode()
            cover = np.zeros(len(data) + 1, np.int32)
            starts, stops = [], []
            for a in found or ():
                first, windows, mask = a["first"], a["windows"], a["mask"]
                bits = None if mask is None else int.from_bytes(mask) >> 8 * len(mask) - windows
                if bits is None or bits == (1 << windows) - 1:
                    starts.append(first)
                    stops.append(first + windows - 1 + length)
                elif bits:
                    edges = np.diff(np.unpackbits(np.frombuffer(mask, np.uint8))[:windows].astype(np.int8), prepend=0, append=0)
                    starts += (first + np.flatnonzero(edges == 1)).tolist()
                    stops += (first + np.flatnonzero(edges == -1) - 1 + length).tolist()
            np.add.at(cover, np.array(starts, np.int64), 1)
            np.add.at(cover, np.array(stops, np.int64), -1)
            gone = np.cumsum(cover[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
            spans_of.append([{"start": int(a), "stop": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            kept_of.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
        spans = pa.array(spans_of, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column(0), spans, pa.array(kept_of, pa.binary())], ["id", "spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Rows ``(id_col, spans, kept)``: the byte ranges removed from each text, and the UTF-8 bytes that remain.

    A byte is removed if a string of ``length`` bytes that covers it starts at another place as well, in the same
    text or in another.  Strings are judged on the input.  Null and empty texts have no spans and keep nothing.
    Rows that repeat an id must repeat its text, and each counts as a place.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).withColumn("doc", F.coalesce("id", F.xxhash64("text")))
    numbers = "anchor long, around long, first long, before long, windows long"
    runs = saved(source.select("doc", "text").mapInArrow(lambda it: _anchors(it, length), f"doc long, {numbers}"), "anchors")
    again = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b")).where("n > 1")
    again = saved(runs.join(again.select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "anchor").dropDuplicates(["doc", "first"]), "repeated")
    listed = again.groupBy("doc").agg(F.collect_list(F.struct("anchor", "around", "first", "before", "windows", "mixed")).alias("found"))
    texts = saved(source.join(listed, "doc", "left"), "texts")

    around = texts.where("exists(found, a -> a.mixed)").select("text", "found").mapInArrow(
        lambda it: _surroundings(it, length), "anchor long, around long, before long, windows long, text binary"
    )
    classes = around.groupBy("anchor", "around", "before", "windows").agg(F.first("text").alias("text"), (F.count("*") > 1).alias("several"))
    masks = classes.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda it: _compared(it, length), "anchor long, around long, mask binary")
    judged = again.join(saved(masks, "masks"), ["anchor", "around"], "left").groupBy("doc").agg(F.collect_list(F.struct("first", "windows", "mask")).alias("judged"))
    cut = texts.where("found IS NOT NULL").select("id", "doc", "text").join(judged, "doc").select("id", "text", "judged")
    span = "spans array<struct<start:long,stop:long>>"
    changed = cut.mapInArrow(lambda it: _cut(it, length), f"id long, {span}, kept binary")
    same = texts.where("found IS NULL").select("id", F.expr("CAST(array() AS array<struct<start:bigint,stop:bigint>>)").alias("spans"), F.col("text").cast("binary").alias("kept"))
    return changed.unionByName(same).withColumnRenamed("id", id_col)
