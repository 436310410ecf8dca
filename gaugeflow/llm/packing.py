"""Pack token sequences of fixed length with documents, by patterns fitted to the histogram of lengths.

Tokenised documents are cut into pieces of at most one sequence.  Only the number of pieces of each length
reaches the driver.  There patterns of up to three lengths that fill a sequence are enumerated, non-negative
least squares says how often to repeat each, the counts are rounded down, and best fit places what is left,
longest first.  The plan names ranks within each length, and every piece finds its place by its own rank.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import saved


BINS = 128
CACHED_WORDS = 300_000
ROWS_PER_RANKING = 200_000
# These characters split words in Python but not for the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordIds(dict):
    """Token ids of white-space delimited words as little-endian 32-bit integers, remembered per worker.

    The tokenizer drops white space and never joins across it, so a text's ids are those of its words.  When
    ``CACHED_WORDS`` are known they become the older ones, of which only those that occur again are kept.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._new(word)
        if len(word) < 64:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _new(self, word: str) -> bytes:
        stem, mark = (word[:-1], word[-1]) if word[-1] in ".,;:!?" else (word, "")
        lower = stem.lower()
        # The tokenizer ignores case and parts a mark from letters; only these two capitals depend on their context.
        if lower != word and stem.isalpha() and "Σ" not in stem and "İ" not in stem:
            return self[lower] + (self[mark] if mark else b"")
        return self.whole(word)

    def encode(self, text: str) -> bytes:
        return self.whole(text) if SEPARATORS.search(text) else b"".join(map(self.__getitem__, text.split()))


_loaded: dict[str, WordIds] = {}


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    words = _loaded.setdefault(tokenizer, None) or WordIds(tokenizer)
    _loaded[tokenizer] = words
    pa.default_memory_pool().release_unused()
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        rows, piece, start, length, crc = [], [], [], [], []
        for row, text in enumerate(batch.column(1)):
            ids = memoryview(words.encode(text.as_py() or "") + end)
            for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append(row)
                piece.append(n)
                start.append(at // 4)
                length.append(len(part) // 4)
                crc.append(zlib.crc32(part))
        columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            negative = active & (trial <= 0)
            if not negative.any():
                x = trial
                break
            ratio = np.min(x[negative] / np.maximum(x[negative] - trial[negative], 1e-300))
            x += ratio * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def patterns() -> np.ndarray:
    """Columns: how many pieces of each length bin make up each way to fill a sequence with two or three pieces."""
    ways = [(a, b, BINS - a - b) for a in range(1, BINS) for b in range(a, BINS) if BINS - a - b == 0 or BINS - a - b >= b]
    out = np.zeros((BINS + 1, len(ways)))
    for column, way in enumerate(ways):
        for part in way:
            out[part, column] += part > 0
    return out


class Plan:
    """Groups of equally filled sequences, by free space: ``[parts, count]`` with parts ``(length, times)``."""

    def __init__(self, histogram: dict[int, int], capacity: int) -> None:
        self.left, self.capacity = dict(histogram), capacity
        self.open: dict[int, list[list]] = defaultdict(list)
        self._fill_patterns()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length, self.left[length])

    def _fill_patterns(self) -> None:
        width = self.capacity // BINS
        if not width:
            return
        target = np.zeros(BINS + 1)
        for length, count in self.left.items():
            target[-(-length // width)] += count
        target[BINS] = 0
        if not target.any():
            return
        ways = patterns()
        ways = ways[:, ~(ways[target == 0] > 0).any(axis=0)]
        repeats = nonnegative_least_squares(ways, target) if ways.size else ()
        for way, times in zip(ways.T, repeats, strict=True):
            self._repeat([b for b in np.flatnonzero(way)[::-1] for _ in range(int(way[b]))], int(times), width)

    def _repeat(self, bins: list[int], times: int, width: int) -> None:
        """Fill up to ``times`` sequences with one piece from each bin, as long as that leaves no space."""
        while times > 0:
            chosen: list[int] = []
            for i, b in enumerate(bins):
                space = self.capacity - sum(chosen)
                longest = space if i == len(bins) - 1 else min(space, b * width)
                fitting = (n for n in range(longest, (b - 1) * width, -1) if self.left.get(n, 0) > chosen.count(n))
                chosen.append(next(fitting, 0))
            if not all(chosen) or sum(chosen) < self.capacity:
                return
            count = min(times, *(self.left[n] // chosen.count(n) for n in chosen))
            for n in chosen:
                self.left[n] -= count
            times -= count
            self._add([(n, 1) for n in chosen], count)

    def _add(self, parts: list[tuple[int, int]], count: int) -> None:
        if count:
            self.open[self.capacity - sum(n * times for n, times in parts)].append([parts, count])

    def _best_fit(self, length: int, count: int) -> None:
        while count:
            space = min((s for s, groups in self.open.items() if s >= length and groups), default=None)
            parts, room = self.open[space].pop() if space is not None else ([], count)
            times = min((self.capacity if space is None else space) // length, count)
            used = min(room, count // times)
            self._add([*parts, (length, times)], used)
            if space is not None:
                self._add(parts, room - used)
            count -= used * times

    def places(self) -> dict[int, np.ndarray]:
        """For each length, rows (first rank, pieces in a sequence, first sequence, offset) sorted by rank."""
        out: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        rank: dict[int, int] = defaultdict(int)
        sequence = 0
        for groups in self.open.values():
            for parts, count in groups:
                offset = 0
                for length, times in parts:
                    out[length].append((rank[length], times, sequence, offset))
                    rank[length] += count * times
                    offset += length * times
                sequence += count
        return {length: np.array(rows, np.int64) for length, rows in out.items()}


def _place(places: dict[int, np.ndarray], before: dict[tuple[int, int], int]) -> Callable[..., Column]:
    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, salt: pa.Array, number: pa.Array) -> pa.Array:
        lengths, salts, ranks = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (length, salt, number))
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        keys, group = np.unique(np.column_stack([lengths, salts]), axis=0, return_inverse=True)
        order = np.argsort(group.reshape(-1), kind="stable")
        for (n, s), rows in zip(keys.tolist(), np.split(order, np.cumsum(np.bincount(group.reshape(-1)))[:-1]), strict=True):
            rank = ranks[rows] - 1 + before[n, s]
            found = places[n][np.searchsorted(places[n][:, 0], rank, side="right") - 1]
            within = rank - found[:, 0]
            sequence[rows] = found[:, 2] + within // found[:, 1]
            offset[rows] = found[:, 3] + within % found[:, 1] * n
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place all documents in sequences of ``capacity`` tokens; one row for each piece.

    Rows are ``(id_col, piece, start, length, ids_crc32, sequence_id, offset)``.  A document is its token ids
    (the ``tokenizer`` file, no special tokens added) followed by ``end_id``; null and empty texts are that one
    id.  Only documents longer than a sequence are cut.  Repeated rows and null ids are packed like any other.
    The tokenizer must drop white space and never join across it.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    pieces = saved(
        source.mapInArrow(lambda it: _pieces(it, tokenizer, capacity, end_id), f"id {id_type}, piece int, start long, length long, ids_crc32 long"),
        "pieces",
    )
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    # Only frequent lengths are salted, so the driver gets one row for each length and each ROWS_PER_RANKING pieces.
    salted = [F.lit(n) for length, count in histogram.items() if count > ROWS_PER_RANKING for n in (length, -(-count // ROWS_PER_RANKING))]
    salts = F.coalesce(F.create_map(*salted)[F.col("length")], F.lit(1)) if salted else F.lit(1)
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), salts).cast("int"))
    before: dict[tuple[int, int], int] = {}
    total: dict[int, int] = defaultdict(int)
    for r in pieces.groupBy("length", "salt").count().collect():
        before[r.length, r.salt] = total[r.length]
        total[r.length] += r["count"]
    place = _place(Plan(histogram, capacity).places(), before)
    ranked = pieces.selectExpr("*", "row_number() OVER (PARTITION BY length, salt ORDER BY id, piece) AS number")
    return ranked.withColumn("_place", place("length", "salt", "number")).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"
    )
