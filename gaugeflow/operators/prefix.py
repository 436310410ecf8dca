"""Running folds with a rule of the caller's own.

A rule is a function that puts two neighbouring parts of a series together.  It must be associative, but need not be
commutative: each part stands for its readings in their order.  Then parts can be folded side by side: a frequent key
is cut into time buckets, each bucket is folded to one part, and every bucket starts from the parts before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.scan import BUCKET, DEFAULT_ROWS_PER_BUCKET, add_time_buckets

Parts = dict[str, np.ndarray]
Rule = Callable[[Parts, Parts], Parts]


def _fold_groups(parts: Parts, place: np.ndarray, rule: Rule) -> Parts:
    """Fold each group up to every row; ``place`` counts a group's rows from 0.  Each pass doubles what a row covers."""
    reach = 1
    while len(rows := np.flatnonzero(place >= reach)):
        joined = rule({c: v[rows - reach] for c, v in parts.items()}, {c: v[rows] for c, v in parts.items()})
        for c, v in joined.items():
            parts[c][rows] = v
        reach *= 2
    return parts


def _folded(batches: Iterator[pa.RecordBatch], keys: list[str], names: list[str], rule: Rule) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted batches with every part folded from its group's first row on, and which rows begin a group."""
    last_key, last = None, {}
    for batch in batches:
        if not batch.num_rows:
            continue
        begins = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch[key]
            begins[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        first_key = [batch[key][0].as_py() for key in keys]
        goes_on = first_key == last_key
        begins[0] = not goes_on
        starts = np.flatnonzero(np.concatenate(([True], begins[1:])))
        place = np.arange(batch.num_rows) - np.repeat(starts, np.diff(np.append(starts, batch.num_rows)))
        parts = _fold_groups({c: batch[c].to_numpy(zero_copy_only=False).copy() for c in names}, place, rule)
        if goes_on:
            stop = starts[1] if len(starts) > 1 else batch.num_rows
            joined = rule({c: np.repeat(last[c], stop) for c in names}, {c: parts[c][:stop] for c in names})
            for c in names:
                parts[c][:stop] = joined[c]
        last_key, last = [batch[key][-1].as_py() for key in keys], {c: parts[c][-1:] for c in names}
        for c in names:
            batch = batch.set_column(batch.schema.get_field_index(c), c, pa.array(parts[c], batch.schema.field(c).type))
        yield batch, begins


def _totals(batches: Iterator[pa.RecordBatch], keys: list[str], names: list[str], rule: Rule) -> Iterator[pa.RecordBatch]:
    """The last row of every group."""
    held = None
    for batch, begins in _folded(batches, keys, names, rule):
        if begins[0] and held is not None:
            yield held
        yield batch.filter(pa.array(np.append(begins[1:], False)))
        held = batch.slice(batch.num_rows - 1)
    if held is not None:
        yield held


def _earlier(batches: Iterator[pa.RecordBatch], key: str, names: list[str], rule: Rule) -> Iterator[pa.RecordBatch]:
    """For every group but a key's first, the fold of those before it, under the group's own bucket."""
    held = None
    for batch, begins in _folded(batches, [key], names, rule):
        both = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        before, after = both.slice(0, both.num_rows - 1), both.slice(1)
        follows = pa.array(~(begins[1:] if held is None else begins))
        yield before.set_column(before.schema.get_field_index(BUCKET), BUCKET, after[BUCKET]).filter(follows)
        held = batch.slice(batch.num_rows - 1)


def running_fold(
    df: DataFrame,
    parts: dict[str, Column],
    rule: Rule,
    key: str = "sensor_id",
    time_col: str = "pt",
    tie_col: str = "seq",
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add the columns ``parts``, folded over the key's rows in arrival order up to each row, itself included.

    ``parts`` gives each row's own part as numbers without nulls (NaN may stand for a missing one).  ``rule`` takes
    two sets of such columns, earlier parts and the later ones next to them, and returns the joined parts.  It gets
    numpy arrays of many independent pairs.  Keys must not be null.
    """
    names, order = list(parts), [time_col, tie_col]
    rows = add_time_buckets(df.withColumns(parts), time_col, rows_per_bucket)
    slim = rows.select(key, BUCKET, *order, *names)

    def schema(*columns: str) -> str:
        kinds = dict(rows.dtypes)
        return ", ".join(f"{c} {kinds[c]}" for c in columns)

    group = [key, BUCKET]
    totals = slim.repartition(*group).sortWithinPartitions(*group, *order).select(*group, *names)
    totals = totals.mapInArrow(lambda it: _totals(it, group, names, rule), schema(*group, *names))
    seeds = totals.repartition(key).sortWithinPartitions(*group).mapInArrow(lambda it: _earlier(it, key, names, rule), schema(*group, *names))
    # A bucket's seed comes before its rows, and is folded like one of them.
    seeded = rows.withColumn("_row", F.lit(True)).unionByName(seeds.withColumn("_row", F.lit(False)), allowMissingColumns=True)
    placed = seeded.repartition(*group).sortWithinPartitions(*group, "_row", *order)
    folded = placed.mapInArrow(lambda it: (batch for batch, _ in _folded(it, group, names, rule)), placed.schema)
    return folded.where("_row").drop("_row", BUCKET)


def smoothing(level: Column, weight: float) -> tuple[dict[str, Column], Rule]:
    """Exponential smoothing: each level counts ``weight``, what came before counts the rest.  Nulls change nothing.

    ``smoothed`` is a part's own result, NaN without levels.  ``keep`` and ``add`` say what the part makes of a value
    that comes before it.
    """
    known = level.isNotNull()
    parts = {
        "smoothed": F.coalesce(level.cast("double"), F.lit(float("nan"))),
        "keep": F.when(known, 1 - weight).otherwise(1.0),
        "add": F.when(known, level * weight).otherwise(0.0),
    }

    def rule(earlier: Parts, later: Parts) -> Parts:
        applied = later["keep"] * earlier["smoothed"] + later["add"]
        return {
            "smoothed": np.where(np.isnan(earlier["smoothed"]), later["smoothed"], applied),
            "keep": earlier["keep"] * later["keep"],
            "add": later["keep"] * earlier["add"] + later["add"],
        }

    return parts, rule
