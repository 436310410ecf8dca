"""Time columns: epoch arithmetic on millisecond event times and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def window_start_ms(ts: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the ``size_ms`` window holding a millisecond time, floored (``-1`` is in ``[-size, 0)``)."""
    return ts - F.pmod(ts - F.lit(offset_ms), F.lit(size_ms))


def sliding_starts_ms(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every ``[k*slide, k*slide + size)`` window containing ``ts``."""
    last = window_start_ms(ts, slide_ms)
    count = -(-size_ms // slide_ms)
    starts = [last - F.lit(i * slide_ms) for i in range(count)]
    return F.filter(F.array(*starts), lambda s: s + F.lit(size_ms) > ts)


def format_millis(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSS")
