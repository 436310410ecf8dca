"""Sorted Arrow batches, taken apart by key."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeflow.session import ship_by_value


def key_runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Cut batches that are sorted by ``keys`` where these change; also says whether a part is the first of its key.

    Keys must not be null.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            changes |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for first, stop in pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]):
            here = [batch[key][first].as_py() for key in keys]
            yield here != last, batch.slice(first, stop - first)
            last = here


ship_by_value(__name__)
