"""Remove passages of many words that occur earlier in a corpus.

Every window of ``length`` words is represented by its anchor: the five words within it with the least hash.  Equal
windows have equal anchors at the same place, so only anchors that occur again are followed up.  Windows next to each
other that share an anchor make up a run.  Of runs with the same words, all but the first are repeats as a whole.
First runs that share an anchor but not all words are dealt out by anchor to shards.  Each shard indexes their words
in order of place, and reads them against the index: a window that the index has at an earlier place is a repeat.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm import arrays
from gaugeflow.llm.fmindex import FMIndex
from gaugeflow.llm.shared import whole_groups
from gaugeflow.session import saved

GRAM = 5
SHARD_RUNS = 20_000
#: Anchors with more different surroundings are dealt out window by window.
SPREAD_RUNS = 20_000
LONGEST = 36

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def place_of(first: np.ndarray, text: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A run's first window, 26 bits of its text's checksum, and its number of windows, as one number in that order."""
    return first.astype(np.int64) << 32 | text.astype(np.int64) << 6 | windows


def checksum(text: bytes) -> int:
    return zlib.crc32(text) >> 6


def words_of(texts: pa.Array) -> arrays.Words:
    return arrays.Words(texts, NOT_SPACE, lower=False)


def hashes_of(words: arrays.Words) -> np.ndarray:
    """A hash of every word, never zero."""
    return np.maximum(words.hashes(words.begin, words.stop), np.uint64(1))


def runs_of(hashes: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text, anchor's hash, hash of all their words, first window, windows)."""
    n, span = len(hashes), length - GRAM + 1
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    windows = np.flatnonzero(np.arange(n) + length <= ends[1:][text])
    if not len(windows):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    powers = arrays.powers(arrays.BASE, n + GRAM)
    grams = np.zeros(n - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams += hashes[k : k + len(grams)] * powers[k + 1]
    grams = arrays.mix(grams)
    # The position in the low half makes the leftmost of equal hashes the least.
    low = np.uint64(32)
    least = np.full(-(-len(grams) // span) * span + span, 2**64 - 1, np.uint64)
    least[: len(grams)] = grams >> low << low | np.arange(len(grams), dtype=np.uint64)
    table = least.reshape(-1, span)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[windows], ahead[windows + span - 1]) & np.uint64(2**32 - 1)).astype(np.int64)
    text = text[windows]
    start = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
    count = np.diff(np.append(start, len(windows)))
    first, anchor, text = windows[start], anchor[start], text[start]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n])))
    around = (sums[first + count - 1 + length] - sums[first]) * arrays.powers(arrays.BASE_INVERSE, n)[first]
    around = arrays.mix(around + (count * LONGEST + anchor - first).astype(np.uint64))
    return text, grams[anchor].view(np.int64), around.view(np.int64), first - ends[text], count


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for at, texts in arrays.small_slices(batch.column(1)):
            words = words_of(texts)
            text, anchor, around, first, count = runs_of(hashes_of(words), words.ends, length)
            checks = np.array([checksum(t.as_buffer() or b"") for t in texts.cast(pa.large_binary())], np.int64)
            columns = [ids[at : at + len(texts)][text], anchor, around, place_of(first, checks[text], count)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "anchor", "around", "place"])


def _wanted(found: list[dict], text: bytes) -> list[dict]:
    """The runs that lie in this text, and not in another one with the same id."""
    check = checksum(text)
    return [f for f in found if f["place"] >> 6 & (1 << 26) - 1 == check]


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The words of runs; of runs around a frequent anchor, a hash of each window instead."""
    schema = pa.schema([("key", pa.int64()), ("doc", pa.int64()), ("place", pa.int64()), ("words", pa.binary())])
    for batch in batches:
        found_of = batch.column(2)
        for at, texts in arrays.small_slices(batch.column(1)):
            words = words_of(texts)
            hashes, out = hashes_of(words), []
            for row, text in enumerate(texts):
                doc, data = batch.column(0)[at + row].as_py(), text.as_py().encode()
                for f in _wanted(found_of[at + row].as_py(), data):
                    place, first, count = f["place"], words.ends[row] + (f["place"] >> 32), f["place"] & 63
                    if not f["spread"]:
                        out.append((f["anchor"], doc, place, hashes[first : first + count - 1 + length].tobytes()))
                        continue
                    for n in range(count):
                        own = hashes[first + n : first + n + length]
                        key = arrays.mix((own * arrays.powers(arrays.BASE, length)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]
                        out.append((int(key), doc, (place >> 6 << 6 | 1) + (n << 32), None))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)


def earlier_windows(words: list[np.ndarray], length: int) -> list[int]:
    """For runs in order of place: which of their windows occur earlier, as bits."""
    sizes = np.array([len(w) for w in words])
    text = np.zeros(int(sizes.sum()) + len(words), np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(words)), sizes)] = np.concatenate(words)
    first = FMIndex(text, length).first_places(text, np.append(starts, len(text)))
    earlier = (first >= 0) & (first < np.arange(len(text)))
    at = np.flatnonzero(earlier)
    masks = np.zeros(len(words), np.int64)
    row = np.searchsorted(starts, at, side="right") - 1
    np.bitwise_or.at(masks, row, np.int64(1) << (at - starts[row]))
    return masks


def _earlier(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, "key"):
        keys, at = rows["key"].to_numpy(), 0
        while at < len(keys):
            stop = int(np.searchsorted(keys, keys[min(at + SHARD_RUNS, len(keys)) - 1], side="right"))
            part = rows.slice(at, stop - at)
            masks = earlier_windows([np.frombuffer(w, np.int64) for w in part["words"].to_pylist()], length)
            yield pa.RecordBatch.from_arrays([part["doc"].combine_chunks(), part["place"].combine_chunks(), pa.array(masks)], ["doc", "place", "mask"])
            at = stop


def _kept(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in arrays.small_slices(batch.column(1)):
            words = words_of(texts)
            cover = np.zeros(len(words.begin) + 1, np.int32)
            for row in np.flatnonzero(batch.column(2).slice(at, len(texts)).is_valid().to_numpy(zero_copy_only=False)):
                for f in _wanted(batch.column(2)[at + row].as_py(), texts[row].as_py().encode()):
                    first, mask = words.ends[row] + (f["place"] >> 32), f["mask"]
                    for n in range(f["place"] & 63) if mask >= 0 else (0,):
                        if mask < 0 or mask >> n & 1:
                            cover[first + n] += 1
                            cover[first + n + length + ((f["place"] & 63) - 1 if mask < 0 else 0)] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            removed = np.concatenate(([0], np.cumsum(gone)))[words.ends]
            kept, data = joined(words, ~gone, texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), pa.array(np.diff(words.ends)), pa.array(np.diff(removed)), pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(kept), pa.py_buffer(data)])],
                ["id", "n_words", "n_removed", "kept"],
            )


def joined(words: arrays.Words, keep: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words to keep of each text, joined by one space: offsets of the texts, and all bytes."""
    data = arrays.utf8(texts)[0].copy()
    text = np.repeat(np.arange(len(texts)), np.diff(words.ends))[keep]
    begin, stop = words.begin[keep], words.stop[keep].copy()
    # The byte after a word becomes the space, unless it is the text's last one.
    follows = np.flatnonzero(text[1:] == text[:-1])
    data[stop[follows]] = 0x20
    stop[follows] += 1
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begin] += 1
    np.subtract.at(edges, stop, 1)
    sizes = np.bincount(text, stop - begin, len(texts)).astype(np.int64)
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]


def without_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20, spread_runs: int = SPREAD_RUNS) -> DataFrame:
    """Rows ``(id_col, n_words, n_removed, kept)``: each text without the passages that occur earlier.

    Words are parted by ASCII white space.  A word is removed if a window of ``length`` words that covers it also
    starts earlier: in a text with a smaller id, or further ahead in the same one.  Windows are judged on the input.
    The words kept are joined by one space.  Null texts have no words.  Rows that are equal in id and text count as
    one text and have equal results; texts that share an id without being equal count as parts of one text whose order
    is open.  A text without an id is placed by a number made from it.  Other columns are ignored.

    ``length`` must lie between 5 and 20, so that a run's windows fit its mask.
    """
    if not GRAM <= length <= 20:
        raise ValueError(f"length must be {GRAM} to 20")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).withColumn("doc", F.coalesce("id", F.xxhash64("text")))
    runs = saved(source.select("doc", "text").mapInArrow(lambda it: _runs(it, length), "doc long, anchor long, around long, place long"), "runs")
    again = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("mixed")).where("n > 1").drop("n")
    again = saved(runs.join(again, "anchor"), "repeated")

    own = F.struct("doc", "place")
    classes = saved(again.groupBy("anchor", "around", "mixed").agg(F.min(own).alias("first")), "classes")
    copies = again.join(classes.select("anchor", "around", "first"), ["anchor", "around"]).where(own > F.col("first")).select("doc", "place", F.lit(-1).cast("long").alias("mask"))

    mixed = classes.where("mixed").select("anchor", "first.doc", "first.place")
    frequent = mixed.groupBy("anchor").count().where(F.col("count") > spread_runs).select("anchor", F.lit(True).alias("frequent"))
    listed = mixed.join(frequent, "anchor", "left").groupBy("doc").agg(F.collect_list(F.struct("anchor", "place", F.col("frequent").isNotNull().alias("spread"))).alias("found"))
    segments = source.select("doc", "text").join(listed, "doc").mapInArrow(lambda it: _segments(it, length), "key long, doc long, place long, words binary")
    segments = saved(segments, "segments")
    shards = segments.where("words IS NOT NULL").distinct().repartition("key").sortWithinPartitions("key", "doc", "place")
    earlier = shards.mapInArrow(lambda it: _earlier(it, length), "doc long, place long, mask long").where("mask <> 0")
    windows = segments.where("words IS NULL").select("key", "doc", "place")
    repeats = windows.join(windows.groupBy("key").agg(F.min(own).alias("first")), "key").where(own > F.col("first")).select("doc", "place", F.lit(-1).cast("long").alias("mask"))

    removed = copies.unionByName(earlier).unionByName(repeats).groupBy("doc").agg(F.collect_list(F.struct("place", "mask")).alias("removed"))
    out = source.join(removed, "doc", "left").select("id", "text", "removed").mapInArrow(lambda it: _kept(it, length), "id long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", id_col)
