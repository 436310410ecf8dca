"""Search for benchmark items inside long documents by MinHash containment.

Items are partitioned by their number of word shingles.  For a partition of items with up to s shingles,
documents are cut into stretches of s/2 shingles, and each stretch gives its least value under a few dozen
hash functions.  An item's own least value comes up among them with a chance of 0.4 or more for each
function if the document contains at least 0.8 of the item, however long the document is.  Documents that
share a value with an item are then checked on their whole shingle sets.  Items too short for a shingle are
compared whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm import arrays

HASHES = 24


class ItemIndex:
    """Shingle sets and MinHash values of one block of items."""

    def __init__(self, ids: list[int], texts: list[str | None], words: int, threshold: float) -> None:
        self.words, self.threshold = words, threshold
        hashes, borders = arrays.word_hashes(pa.array(texts, pa.large_string()))
        shingles, ends = arrays.distinct_per_text(*arrays.ngram_hashes(hashes, borders, words, short=False))
        self.ids = np.array(ids, np.int64)
        # Items of fewer words, by their number of words: hashes of the whole items in order, and the items.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        whole, whole_ends = arrays.ngram_hashes(hashes, borders, words)
        for count in range(1, words):
            own = np.flatnonzero(np.diff(borders) == count)
            if len(own):
                order = np.argsort(whole[whole_ends[own]])
                self.short[count] = whole[whole_ends[own]][order], own[order]
        self.sets = np.split(shingles, ends[1:-1])
        sizes = np.diff(ends)
        least = arrays.minhash(shingles, ends, HASHES)
        self.partitions = []
        for power in range(1, int(sizes.max(initial=0)).bit_length() + 1):
            own = np.flatnonzero((sizes > 0) & (np.maximum(np.ceil(np.log2(np.maximum(sizes, 2))), 1) == power))
            if len(own):
                order = np.argsort(least[own], axis=0)
                flags = np.zeros((HASHES, 1 << 16), bool)
                for k in range(HASHES):
                    flags[k, least[own, k] & 0xFFFF] = True
                self.partitions.append((1 << (power - 1), own[order], np.take_along_axis(least[own], order, 0), flags))

    def candidates(self, shingles: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) numbers that share a least value."""
        found: set[tuple[int, int]] = set()
        factors = np.random.default_rng(1).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        counts = np.diff(ends)
        for k, factor in enumerate(factors):
            least, per_text, width = (shingles * factor) >> np.uint64(32), counts, 1
            for stretch, items, values, flags in self.partitions:
                step = stretch // width
                stretches = -(-per_text // step)
                text = np.repeat(np.arange(len(counts)), stretches)
                place = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
                begins = (np.cumsum(per_text) - per_text)[text] + place * step
                least = np.minimum.reduceat(least, begins) if len(begins) else least[:0]
                per_text, width = stretches, stretch
                hits = np.flatnonzero(flags[k, least & np.uint64(0xFFFF)])
                column = values[:, k]
                low, high = np.searchsorted(column, least[hits].astype(np.uint32)), np.searchsorted(column, least[hits].astype(np.uint32), "right")
                for h in np.flatnonzero(high > low):
                    found.update((int(text[hits[h]]), int(i)) for i in items[low[h] : high[h], k])
        return found

    def short_items(self, hashes: np.ndarray, borders: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) numbers where all words of a short item stand in a row."""
        found: set[tuple[int, int]] = set()
        for count, (values, items) in self.short.items():
            runs, ends = arrays.ngram_hashes(hashes, borders, count, short=False)
            low, high = np.searchsorted(values, runs), np.searchsorted(values, runs, "right")
            hits = np.flatnonzero(high > low)
            for text, a, b in set(zip(*(c.tolist() for c in (np.searchsorted(ends, hits, "right") - 1, low[hits], high[hits])), strict=True)):
                found.update((text, int(i)) for i in items[a:b])
        return found

    def search(self, texts: pa.Array, short: bool = True) -> list[list[dict]]:
        """For each text the items it contains, with the share of their shingles found in it."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not self.partitions and not (short and self.short):
            return out
        for first, part in arrays.small_slices(texts):
            hashes, borders = arrays.word_hashes(part)
            for text, item in sorted(self.short_items(hashes, borders)) if short else ():
                out[first + text].append({"item_id": int(self.ids[item]), "containment": 1.0})
            shingles, ends = arrays.ngram_hashes(hashes, borders, self.words, short=False)
            sets: dict[int, np.ndarray] = {}
            for text, item in sorted(self.candidates(shingles, ends)):
                if text not in sets:
                    sets = {text: np.unique(shingles[ends[text] : ends[text + 1]])}
                own, of = self.sets[item], sets[text]
                share = float(np.mean(of[np.minimum(np.searchsorted(of, own), len(of) - 1)] == own))
                if share >= self.threshold:
                    out[first + text].append({"item_id": int(self.ids[item]), "containment": share})
        return out


def item_indexes(items: DataFrame, id_col: str, text_col: str, words: int, threshold: float, block_items: int) -> Iterator[ItemIndex]:
    """Indexes of all items, in blocks of about ``block_items``, so that what each task holds stays bounded."""
    usable = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = -(-usable.count() // block_items)
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([r.id for r in rows], [r.text for r in rows], words, threshold)


def items_within(index: ItemIndex, short: bool = True) -> Callable[[str], Column]:
    """A column function: the items of one block that a text contains, ``short`` ones too or not."""

    @F.arrow_udf("array<struct<item_id:long,containment:double>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(index.search(texts, short), pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return search


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    block_items: int = 100_000,
) -> DataFrame:
    """Rows ``(id_col, item_id, containment)``: items of which a document holds at least ``threshold`` of the shingles.

    An item of fewer than ``words`` words is found where all of them stand in a row.  Items that are null or without
    words are never found, and nothing is found in such documents.  Items with equal texts are found each; repeated rows of an item count once.  Each document row
    gives its own rows, also with a null id.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    found = None
    for index in item_indexes(items, item_id_col, item_text_col, words, threshold, block_items):
        part = source.select(F.col(id_col), F.explode(items_within(index)("_text")).alias("found")).select(id_col, "found.*")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = source.select(id_col, F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("containment")).where("false")
    return found


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", words: int = 5, threshold: float = 0.8, block_items: int = 100_000) -> DataFrame:
    """The documents, all columns as they are, that contain none of the items (see ``contained_items``).

    Items of fewer than ``words`` words drop nothing: clean documents hold such phrases by chance.
    """
    for index in item_indexes(items, "item_id", "text", words, threshold, block_items):
        docs = docs.where(F.size(items_within(index, short=False)(text_col)) == 0)
    return docs
