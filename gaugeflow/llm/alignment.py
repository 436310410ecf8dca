"""Align the tokens of two tokenizers over the same text, and count which tokens go together.

Byte offsets at which tokens of both end cut a text into groups.  A group's tokens are linked where their bytes
overlap.

A long text is cut into chunks that many tasks read.  A chunk is a fragment: the text before its first border is
open, the tokens between its first and last border are closed, and the text after the last is open again.  Two
neighbours compose by closing the open text between them; that is associative, so a tree of tasks puts a text of any
length together.  A border is a space between two letters, where neither tokenizer joins.

Most words occur again and again, so each worker remembers the tokens of the words it has met.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.arrays import small_slices
from gaugeflow.session import saved

CHUNK = 1 << 16
FAN_IN = 16
REMEMBERED = 250_000
LEARNED_AT_ONCE = 5_000
SLICE_TOKENS = 1 << 18
PAIRS_TO_SEND = 8_000_000
BROKEN = -1

#: Words with the white space before them; both tokenizers start anew at each of them.
UNITS = re.compile(r"[^\S\n]?[^\W\d_]+(?=[\s.,;:!?]|\Z)|\n(?=\S)|\s*\S+|\s+")
BORDER = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
#: Numbers that aren't decimal digits, and separators: Python and the tokenizers class them differently.  Carriage
#: returns: pieces join them to what stands before them.  Texts that hold any of these are encoded whole.
NUMBERS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isnumeric() and not c.isdecimal() and not c.isalpha())
UNUSUAL = re.compile(f"[\r\x1c-\x1f{NUMBERS}]")
#: A quick first look: characters beyond 16 bits make the search above slow.
PERHAPS_UNUSUAL = re.compile("[\r\x1c-\x1f" + "".join(c for c in NUMBERS if c < "\U00010000") + "\U00010000-\U0010ffff]")


def byte_level_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Tokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer with a leading space (B), with the tokens of known words."""

    def __init__(self, a_path: str, b_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        to_byte = byte_level_alphabet()
        words = {i: w for w, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [bytes(map(to_byte.__getitem__, words.get(i, ""))) for i in range(max(words) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # Words can be encoded one by one only if no piece reaches across their ends.
        across = re.compile(r"\S\s|\n|[^\W\d_][.,;:!?]")
        self.joins = any(across.search(UNUSUAL.sub("", p.replace("▁", " "))) for i, p in enumerate(pieces) if not self.b.is_byte(i))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = (array("i"), array("i")), (array("q", [0]), array("q", [0]))

    def units(self, text: str) -> list[str]:
        whole = self.joins or (PERHAPS_UNUSUAL.search(text) and UNUSUAL.search(text))
        return [text] if text and whole else UNITS.findall(text)

    def _learn(self, units: list[str]) -> None:
        found_a = [e.ids for e in self.a.encode_batch_fast(units, add_special_tokens=False)]
        # B puts a space in front of what it encodes.  Where a word has none, a line break keeps it apart.
        spaced = [u[0] == " " for u in units]
        found_b = self.b.encode([u[1:] if s else "\n" + u for u, s in zip(units, spaced, strict=True)], num_threads=1)
        for unit, s, a, b in zip(units, spaced, found_a, found_b, strict=True):
            b = (b or [self.b.piece_to_id("▁")]) if s else b[2:]
            data = unit.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
                a, b = [BROKEN], [BROKEN]
            self.known[unit] = len(self.known)
            for ids, ends, new in zip(self.ids, self.ends, (a, b), strict=True):
                ids.extend(new)
                ends.append(len(ids))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B: the token ids of all texts in a row, and the offsets of the texts in them."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [self.units(t) for t in texts]
        units = list(chain.from_iterable(split))
        new = list(set(units).difference(self.known))
        for at in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[at : at + LEARNED_AT_ONCE])
        which = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        rows = np.concatenate(([0], np.cumsum([len(s) for s in split], dtype=np.int64)))
        out = []
        for ids, ends in zip(self.ids, self.ends, strict=True):
            ends = np.array(ends)
            begin, size = ends[which], ends[which + 1] - ends[which]
            stop = np.concatenate(([0], np.cumsum(size)))
            out.append((np.array(ids, np.int32)[np.repeat(begin - stop[:-1], size) + np.arange(stop[-1])], stop[rows]))
        return out


_loaded: dict[tuple[str, str], Tokenizers] = {}


def tokenizers(paths: tuple[str, str]) -> Tokenizers:
    """The tokenizers of these files, loaded once per worker."""
    if paths not in _loaded:
        _loaded[paths] = Tokenizers(*paths)
    return _loaded[paths]


class Fragment(NamedTuple):
    """Part of a text: open text, closed tokens, open text.  Without a border all of it is open, and ``a`` is None."""

    head: str
    a: list[int] | None = None
    b: list[int] | None = None
    tail: str = ""


def closed(text: str, both: Tokenizers) -> tuple[list[int], list[int]]:
    (a, _), (b, _) = both.encode([text])
    return a.tolist(), b.tolist()


def fragment(text: str, both: Tokenizers) -> Fragment:
    """A chunk as a fragment."""
    borders = [m.start() for m in BORDER.finditer(text)]
    if not borders:
        return Fragment(text)
    return Fragment(text[: borders[0]], *closed(text[borders[0] : borders[-1]], both), text[borders[-1] :])


def compose(left: Fragment, right: Fragment, both: Tokenizers) -> Fragment:
    """Two neighbours as one fragment."""
    if left.a is None:
        return right._replace(head=left.head + right.head)
    if right.a is None:
        return left._replace(tail=left.tail + right.head)
    a, b = closed(left.tail + right.head, both)
    return Fragment(left.head, left.a + a + right.a, left.b + b + right.b, right.tail)


def finish(whole: Fragment, both: Tokenizers) -> tuple[list[int], list[int]]:
    """The tokens of a whole text, whose ends are borders too."""
    start, end = closed(whole.head, both), closed(whole.tail, both)
    return start[0] + (whole.a or []) + end[0], start[1] + (whole.b or []) + end[1]


def _whole(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    both = tokenizers(paths)
    for batch in batches:
        for first, texts in small_slices(batch.column(1)):
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)) for ids, ends in both.encode([t and " " + t for t in texts.to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *lists], ["id", "a", "b"])


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for id_, row, text in zip(*batch.columns, strict=True):
            text = " " + text.as_py()
            parts = [text[at : at + size] for at in range(0, len(text), size)]
            for at in range(0, len(parts), 100):
                some = parts[at : at + 100]
                numbers = pa.array(range(at, at + len(some)), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([id_.as_py()] * len(some), batch.column(0).type), pa.array([row.as_py()] * len(some), pa.int64()), numbers, pa.array(some)], ["id", "row", "part", "text"])


FRAGMENTS = "id long, row long, part long, head string, a array<int>, b array<int>, tail string"


def _fragments(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    both = tokenizers(paths)
    for batch in batches:
        for row in range(batch.num_rows):
            f = fragment(batch.column(3)[row].as_py(), both)
            yield pa.RecordBatch.from_arrays([*(c.slice(row, 1) for c in batch.columns[:3]), *_columns(f)], ["id", "row", "part", "head", "a", "b", "tail"])


def _columns(f: Fragment) -> list[pa.Array]:
    kinds = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string())
    return [pa.array([value], kind) for value, kind in zip(f, kinds, strict=True)]


def _composed(group: pa.Table, paths: tuple[str, str]) -> pa.Table:
    both = tokenizers(paths)
    group = group.sort_by("part")
    whole = reduce(lambda x, y: compose(x, y, both), (Fragment(r["head"], r["a"], r["b"], r["tail"]) for r in group.select(["head", "a", "b", "tail"]).to_pylist()))
    first = [group[c].combine_chunks().slice(0, 1) for c in ("id", "row")]
    return pa.Table.from_arrays([*first, pa.array([group["part"][0].as_py() // FAN_IN], pa.int64()), *_columns(whole)], names=["id", "row", "part", "head", "a", "b", "tail"])


def _finished(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    both = tokenizers(paths)
    for batch in batches:
        for row, f in enumerate(batch.select(["head", "a", "b", "tail"]).to_pylist()):
            a, b = finish(Fragment(**f), both)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), pa.array([a], pa.list_(pa.int32())), pa.array([b], pa.list_(pa.int32()))], ["id", "a", "b"])


def token_pairs(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Rows ``(id_col, a, b)``: the token ids that both tokenizers give each text, one row per row of ``docs``.

    Null and empty texts have no tokens.  Neither have texts that a tokenizer doesn't give back byte by byte.  Texts
    of more than ``chunk`` characters are dealt out in chunks and put together again.
    """
    paths = (a_path, b_path)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    tokens = "id long, a array<int>, b array<int>"
    aligned = texts.where(F.length("text") <= chunk).mapInArrow(lambda it: _whole(it, paths), tokens)
    long = texts.where(F.length("text") > chunk).select("id", F.monotonically_increasing_id().alias("row"), "text")
    parts = long.mapInArrow(lambda it: _chunks(it, chunk), "id long, row long, part long, text string").repartition("row", "part")
    parts = saved(parts.mapInArrow(lambda it: _fragments(it, paths), FRAGMENTS), "fragments")
    last = parts.agg(F.max("part")).first()[0]
    while last:
        parts = saved(parts.groupBy("row", F.expr(f"part div {FAN_IN}")).applyInArrow(lambda group: _composed(group, paths), FRAGMENTS), "fragments")
        last //= FAN_IN
    aligned = aligned.unionByName(parts.mapInArrow(lambda it: _finished(it, paths), tokens))
    none = F.expr("CAST(array() AS array<int>)")
    broken = F.array_contains("a", BROKEN)
    return aligned.select(F.col("id").alias(id_col), *(F.when(broken, none).otherwise(F.col(c)).alias(c) for c in ("a", "b")))


class Links:
    """The links and groups of many texts at once, from the byte lengths of their tokens."""

    def __init__(self, a: pa.ListArray, b: pa.ListArray, a_size: np.ndarray, b_size: np.ndarray) -> None:
        self.ids = [np.asarray(x.flatten()) for x in (a, b)]
        self.rows = [np.asarray(x.offsets) - x.offsets[0].as_py() for x in (a, b)]
        ends = [np.cumsum(size[ids]) for ids, size in zip(self.ids, (a_size, b_size), strict=True)]
        stops = np.zeros((2, (int(ends[0][-1]) if len(ends[0]) else 0) + 1), bool)
        for row, end in zip(stops, ends, strict=True):
            row[end] = True
        # Between two neighbouring ends lie bytes of one token of A and one of B: a link.
        at = np.flatnonzero(stops[0] | stops[1])
        last = stops[0][at] & stops[1][at]
        self.a, self.b = (np.cumsum(s[at]) - s[at] for s in stops)
        self.group = np.cumsum(last) - last
        # Token counts by text lead to link and group counts by text, as texts end with a group.
        closes = np.flatnonzero(last)
        text_end = np.concatenate(([0], np.searchsorted(self.a, self.rows[0][1:], side="left")))
        self.links = text_end
        self.groups = np.searchsorted(closes, text_end, side="left")

    def codes(self) -> np.ndarray:
        """Each link's pair of ids as one number."""
        return self.ids[0][self.a].astype(np.int64) << 32 | self.ids[1][self.b]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of about SLICE_TOKENS tokens of A."""
    ends = np.asarray(batch["a"].offsets)
    first = 0
    while first < batch.num_rows:
        stop = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_TOKENS, side="right")) - 1)
        yield batch.slice(first, stop - first)
        first = stop


def _sizes(paths: tuple[str, str]) -> tuple[np.ndarray, np.ndarray]:
    both = tokenizers(paths)
    both.forget()  # words are not encoded here; their memory is needed for the links
    pa.default_memory_pool().release_unused()
    return tuple(np.array([len(t) for t in table], np.int64) for table in (both.a_bytes, both.b_bytes))


def _count_pairs(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    sizes = _sizes(paths)
    for batch in batches:
        for part in _slices(batch):
            pair, n = np.unique(Links(part["a"], part["b"], *sizes).codes(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n, pa.int64())], ["pair", "n"])


def pair_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Rows ``(pair, n, best)``: how many links hold a pair of ids, and whether no pair with the same id of B has more.

    ``pair`` is A's id times 2**32 plus B's id.
    """
    counted = aligned.select("a", "b").mapInArrow(lambda it: _count_pairs(it, (a_path, b_path)), "pair long, n long")
    counted = counted.groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.expr("pair & 4294967295"))))


def _written(links: Links, names: tuple[list[bytes], ...]) -> Iterator[bytes]:
    """Each text's groups: ids of A, a bar, ids of B; semicolons between groups."""
    group_a, group_b = (np.zeros(len(ids), np.int64) for ids in links.ids)
    group_a[links.a], group_b[links.b] = links.group, links.group
    n_a, n_b = np.bincount(group_a), np.bincount(group_b)
    out = np.zeros(len(group_a) + len(group_b), np.int64)
    # Each id has three forms, by what follows it: a comma, a bar or a semicolon.
    for ids, group, before, shift, end in (
        (links.ids[0], group_a, np.cumsum(n_b) - n_b, 0, 1),
        (links.ids[1], group_b, np.cumsum(n_a), len(names[0]), 2),
    ):
        final = np.append(group[1:] != group[:-1], True)[: len(group)]
        out[np.arange(len(ids)) + before[group]] = shift + 3 * ids.astype(np.int64) + final * end
    table = names[0] + names[1]
    ends = links.rows[0] + links.rows[1]
    for first, stop in zip(ends[:-1], ends[1:], strict=True):
        yield b"".join(map(table.__getitem__, out[first:stop].tolist()))[:-1]


def _summaries(batches: Iterator[pa.RecordBatch], paths: tuple[str, str], counts) -> Iterator[pa.RecordBatch]:
    sizes = _sizes(paths)
    names = tuple([b"%d%c" % (i, c) for i in range(len(size)) for c in b",|;"] for size in sizes)
    pairs, n, best = counts.value if counts else (None, None, None)
    for batch in batches:
        for part in _slices(batch):
            links = Links(part["a"], part["b"], *sizes)
            columns = [np.diff(links.rows[0]), np.diff(links.rows[1]), np.diff(links.groups), np.diff(links.links)]
            if counts:
                found, which = np.unique(links.codes(), return_inverse=True)
                at = np.searchsorted(pairs, found)
                for value in (best[at].astype(np.int64), n[at]):
                    total = np.concatenate(([0], np.cumsum(value[which])))
                    columns.append(total[links.links[1:]] - total[links.links[:-1]])
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in _written(links, names)]
            names_out = ["row", "id", "n_a", "n_b", "n_groups", "n_links", *(["n_best", "count_sum"] if counts else []), "groups_sha256"]
            yield pa.RecordBatch.from_arrays([part["row"], part["id"], *(pa.array(c, pa.int64()) for c in columns), pa.array(digests, pa.string())], names_out)


def _text_pairs(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    sizes = _sizes(paths)
    for batch in batches:
        for part in _slices(batch):
            links = Links(part["a"], part["b"], *sizes)
            rows = np.asarray(part["row"])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(rows, np.diff(links.links))), pa.array(links.codes())], ["row", "pair"])


def alignment_summary(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, pairs_to_send: int = PAIRS_TO_SEND) -> DataFrame:
    """How the tokens of two tokenizers align in each text, one row per row of ``docs``.

    Columns: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` links whose pair of ids is the most
    frequent one of its B id in all texts (ties included), ``count_sum`` of the links' pair counts, and
    ``groups_sha256`` of the groups as text.  Texts without tokens have zeros and an empty digest.  Other columns of
    ``docs`` are ignored; null and repeated ids keep their rows.

    Up to ``pairs_to_send`` different pairs are sent to all tasks; more are joined to the links.
    """
    paths = (a_path, b_path)
    aligned = saved(token_pairs(docs, a_path, b_path, id_col, text_col, chunk).withColumnRenamed(id_col, "id").withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = saved(pair_counts(aligned, a_path, b_path), "pairs")
    numbers = "row long, id long, n_a long, n_b long, n_groups long, n_links long"
    if counts.count() <= pairs_to_send:
        table = counts.sort("pair").toArrow()
        sent = docs.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))
        out = saved(aligned.mapInArrow(lambda it: _summaries(it, paths, sent), f"{numbers}, n_best long, count_sum long, groups_sha256 string"), "summaries")
    else:
        linked = aligned.mapInArrow(lambda it: _text_pairs(it, paths), "row long, pair long").groupBy("row", "pair").agg(F.count("*").alias("times"))
        sums = linked.join(counts, "pair").groupBy("row").agg(F.sum(F.col("best").cast("long") * F.col("times")).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
        out = aligned.mapInArrow(lambda it: _summaries(it, paths, None), f"{numbers}, groups_sha256 string").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    return out.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
