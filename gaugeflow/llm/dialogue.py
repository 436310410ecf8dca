"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn, then turns of user and assistant by turns, or nothing.  Rows may be
kept, given another role or deleted, and empty rows inserted.  The cheapest edits are found by dynamic programming
over four states: what the last row was.

A long conversation is cut into chunks that run side by side.  Every chunk runs backwards from a guessed vector of
costs, one per state.  Where its right neighbour turns out to have found another vector, it runs again, until vectors
differ by constants only: then every decision stands, as only differences matter.  Most vectors agree after a few
rows, so few passes are needed; only rows without any usable role carry a guess on from chunk to chunk.  Then each
chunk walks forwards from all states, the walks are joined from chunk to chunk, and those that fit are the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.session import saved

CHUNK_ROWS = 4096
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
NEVER = 1 << 40

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a row with a role's initial, where it may follow.
ALLOWED = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: The only row that can be inserted, or made by a new role, in each state.
MISSING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Rows to insert at the end, by the last state.
CLOSING = {START: [], SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT], ASSISTANT: []}
END = [INSERT * len(CLOSING[s]) for s in range(4)]
#: What can happen at a row: up to two rows inserted before it, then the row's own edit.  Ties go to the first.
EDITS = sorted("I" * n + own for n, own in product(range(3), "DKR"))
#: A row's code: its role's place in this string, plus 4 if it is cut short, or 8 if it must go.
INITIALS = "sua-"


def insertions(state: int, n: int) -> list[int]:
    """The states after each of n inserted rows."""
    out = []
    for _ in range(n):
        state = MISSING[state]
        out.append(state)
    return out


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """By code, edit and state: the cost, and the state that follows."""
    cost, after = np.full((16, len(EDITS), 4), NEVER, np.int64), np.zeros((16, len(EDITS), 4), np.int64)
    for code, (e, edit), state in product(range(16), enumerate(EDITS), range(4)):
        n = len(edit) - 1
        now = [state, *insertions(state, n)][-1]
        kept = ALLOWED.get((INITIALS[code & 3], now))
        own = {"D": (DELETE, now), "K": (KEEP, kept), "R": (REROLE, MISSING[now])}[edit[-1]]
        if edit[-1] != "D" and code & 8 or own[1] is None:
            continue
        cost[code, e, state] = INSERT * n + own[0] + (TRUNCATED if edit[-1] != "D" and code & 4 else 0)
        after[code, e, state] = own[1]
    return cost, after


COST, AFTER = _steps()


class Chunks:
    """The codes of many chunks, one hexadecimal digit a row."""

    def __init__(self, codes: pa.Array) -> None:
        digits = np.frombuffer("".join(codes.to_pylist()).encode(), np.uint8).astype(np.int64)
        self.codes = np.where(digits > 57, digits - 87, digits - 48)
        self.size = np.array([len(c) for c in codes.to_pylist()], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.by_size = np.argsort(-self.size, kind="stable")
        # How many chunks have at least 1, 2, ... rows.
        self.active = np.searchsorted(np.sort(-self.size), -np.arange(1, self.size.max(initial=0) + 1), side="right")

    def backwards(self, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's costs at its left end, and the best edit of every row in every state."""
        now, best = right[self.by_size], np.zeros((len(self.codes), 4), np.int8)
        for step, m in enumerate(self.active, 1):
            chunk = self.by_size[:m]
            row = self.start[chunk] + self.size[chunk] - step
            code = self.codes[row]
            total = COST[code] + now[np.arange(m)[:, None, None], AFTER[code]]
            best[row] = total.argmin(axis=1)
            now[:m] = total.min(axis=1)
        left = np.empty_like(now)
        left[self.by_size] = now
        return left, best

    def forwards(self, best: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state in which each chunk ends, and each row's edit and the state before it, as edit * 4 + state."""
        now, walked = state[self.by_size], np.zeros(len(self.codes), np.int64)
        for step, m in enumerate(self.active):
            row = self.start[self.by_size[:m]] + step
            edit = best[row, now[:m]].astype(np.int64)
            walked[row] = edit * 4 + now[:m]
            now[:m] = AFTER[self.codes[row], edit, now[:m]]
        end = np.empty_like(now)
        end[self.by_size] = now
        return end, walked


def _vectors(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64).reshape(-1, 4)


def _left_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stale = np.flatnonzero(batch["stale"].to_numpy(zero_copy_only=False))
        left = _vectors(batch["left"])
        left[stale] = Chunks(batch["codes"].take(pa.array(stale))).backwards(_vectors(batch["right"])[stale])[0]
        left -= left.min(axis=1, initial=NEVER, keepdims=True)
        columns = {c: batch[c] for c in ("conv", "chunk", "codes", "right")} | {"left": pa.array(left.tolist(), pa.list_(pa.int64()))}
        yield pa.RecordBatch.from_pydict(columns)


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where a chunk ends from each state that it may begin in."""
    for batch in batches:
        chunks = Chunks(batch["codes"])
        best = chunks.backwards(_vectors(batch["right"]))[1]
        ends = np.stack([chunks.forwards(best, np.full(batch.num_rows, s))[0] for s in range(4)], axis=1)
        yield pa.RecordBatch.from_pydict({"conv": batch["conv"], "chunk": batch["chunk"], "ends": pa.array(ends.tolist(), pa.list_(pa.int64()))})


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each chunk begins; chunks of a conversation come in order."""
    last, state = None, START
    for batch in batches:
        out = []
        for conv, ends in zip(batch["conv"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            state = state if conv == last else START
            out.append(state)
            last, state = conv, ends[state]
        yield pa.RecordBatch.from_pydict({"conv": batch["conv"], "chunk": batch["chunk"], "entry": pa.array(out, pa.int64())})


def _walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = Chunks(batch["codes"])
        best = chunks.backwards(_vectors(batch["right"]))[1]
        _, walked = chunks.forwards(best, batch["entry"].to_numpy())
        places = np.repeat(batch["first"].to_numpy() - chunks.start, chunks.size) + np.arange(len(walked))
        yield pa.RecordBatch.from_pydict({"place": pa.array(places), "walked": pa.array(walked)})


def _edits(chunks: DataFrame) -> DataFrame:
    """Rows ``(place, walked)`` for chunks ``(conv, chunk, first, codes)``."""
    end = F.array(*(F.lit(c).cast("long") for c in END))
    schema = "conv long, chunk long, codes string, right array<long>, left array<long>"
    in_order = Window.partitionBy("conv").orderBy("chunk")
    several = F.count("*").over(Window.partitionBy("conv")) > 1
    chunks = saved(chunks.withColumn("several", several), "chunks")
    table = chunks.where("several").select("conv", "chunk", "codes", end.alias("right"), end.alias("left"), F.lit(True).alias("stale"))
    table = saved(table.mapInArrow(_left_costs, schema), "costs")
    while True:
        found = table.withColumn("found", F.coalesce(F.lead("left").over(in_order), end))
        found = found.select("conv", "chunk", "codes", F.col("found").alias("right"), "left", (F.col("found") != F.col("right")).alias("stale"))
        if found.where("stale").isEmpty():
            break
        table = saved(found.mapInArrow(_left_costs, schema), "costs")
    ends = table.mapInArrow(_exits, "conv long, chunk long, ends array<long>")
    entries = ends.repartition("conv").sortWithinPartitions("conv", "chunk").mapInArrow(_entries, "conv long, chunk long, entry long")
    long = chunks.where("several").join(table.select("conv", "chunk", "right"), ["conv", "chunk"]).join(entries, ["conv", "chunk"])
    columns = ("first", "codes", "right", "entry")
    short = chunks.where("NOT several").select("first", "codes", end.alias("right"), F.lit(START).cast("long").alias("entry"))
    return short.unionByName(long.select(*columns)).mapInArrow(_walked, "place long, walked long")


REPORT = "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    """What a conversation's rows add up to, taken in one by one."""

    def __init__(self, conv: int) -> None:
        self.conv, self.turns, self.first_turn, self.last_turn = conv, 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.state, self.initial = START, None
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def write(self, role: str, text: str = "") -> None:
        self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
        self.lines += 1

    def insert(self, states: list[int]) -> None:
        for self.state in states:
            self.write(ROLES[self.state])
        self.cost += INSERT * len(states)

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edit: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turns, self.last_turn = self.turns + 1, turn
        if fault:
            self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.audit.append(edit)
        self.insert(insertions(self.state, len(edit) - 1))
        if edit[-1] == "D":
            self.cost += DELETE
            return
        self.cost += TRUNCATED * (fault == "truncated") + REROLE * (edit[-1] == "R")
        self.state = MISSING[self.state] if edit[-1] == "R" else ALLOWED[role[:1], self.state]
        self.write(ROLES[self.state] if edit[-1] == "R" else role, text)

    def row(self) -> dict:
        closing = CLOSING[self.state]
        self.audit.append("I" * len(closing))
        self.insert(closing)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"conv": self.conv, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in REPORT.split(", ")])
    now: _Report | None = None
    for batch in batches:
        out = []
        for conv, *row, walked in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "role", "text", "fault", "walked")), strict=True):
            if now is None or now.conv != conv:
                out += [now.row()] if now else []
                now = _Report(conv)
            now.add(*row, EDITS[walked // 4])
        yield pa.RecordBatch.from_pylist(out, schema)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], schema)


def edited_turns(turns: DataFrame, conv_col: str = "conv_id", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every row of conversations ``(conv_col, turn, role, text)`` with its first fault and its cheapest edit.

    Rows are ordered by turn, null first, then by role and text.  Null roles and texts count as one space.  Returns
    ``(conv, place, turn, role, text, fault, walked)``: ``place`` puts all rows in order, ``fault`` is blank,
    duplicate (role and text occurred before), truncated (no closing mark) or null, and ``EDITS[walked div 4]`` says
    what happens: K keeps the row, R gives it the role that is due, D deletes it, and each I before that inserts an
    empty row.  A role that starts with neither s, u nor a can't be kept.  Rows need a conversation; others are left out.
    """
    space = F.lit(" ")
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    order = ["conv", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = rows.groupBy("conv", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("same")).agg(F.min("place").alias("place"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("known").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    known = firsts.select("place", F.lit(True).alias("known"))
    judged = saved(rows.join(known, "place", "left").withColumn("fault", fault).drop("known"), "judged")
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS[:3]), F.substring("role", 1, 1)), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    code = initial + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    coded = judged.select("conv", "place", F.expr(f"place div {chunk_rows}").alias("chunk"), F.lower(F.hex(code)).alias("code"))
    chunks = coded.groupBy("conv", "chunk").agg(F.min("place").alias("first"), F.array_join(F.expr("transform(array_sort(collect_list(struct(place, code))), x -> x.code)"), "").alias("codes"))
    return judged.join(_edits(chunks), "place")


def conversation_reports(turns: DataFrame, conv_col: str = "conv_id", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row for each conversation: its faults, what repairing it costs, the edits, and a digest of the result.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the neighbours whose roles don't
    follow each other, ``audit`` has the initials of all edits in order, and ``repaired_sha256`` is of the repaired
    rows as lines ``role:text``.  The digest makes one task read all rows of a conversation, one after the other.
    """
    edited = edited_turns(turns, conv_col, chunk_rows).drop("chunk")
    reports = edited.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(_reports, REPORT)
    return reports.withColumnRenamed("conv", conv_col)
