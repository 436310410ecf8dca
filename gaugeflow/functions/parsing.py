"""Strict text-to-number parsing that never throws, so bad input can be quarantined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else.  \A and \z anchor
# to the whole text; Java's $ would also match before a trailing line break.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def strict_integer(text: Column, bits: int = 32) -> Column:
    """The integer written in ``text``, or null.

    Accepts only an optional ``+``/``-`` and ASCII digits: no spaces, decimals,
    exponents, non-ASCII digits or trailing line breaks.  Values that do not
    fit the 32- or 64-bit range give null instead of failing the job.
    """
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))


def parse_reading_line(line: Column) -> Column:
    """Parse ``id,ts,vc`` into ``struct<sensor_id, ts, vc, accepted, reason>``.

    The line is split on ``,`` only, with no quoting or trimming.  It needs at
    least three fields; extra fields are ignored.  Field 1 must be non-empty
    and is kept exactly as written; field 2 must be a strict 64-bit integer and
    field 3 a strict 32-bit integer.  Rejected lines keep null fields and say why.
    """
    parts = F.split(line, ",", -1)
    sensor = F.get(parts, 0)
    ts = strict_integer(F.get(parts, 1), 64)
    vc = strict_integer(F.get(parts, 2), 32)
    reason = (
        F.when(line.isNull(), F.lit("null line"))
        .when(F.size(parts) < 3, F.lit("fewer than three fields"))
        .when(sensor == "", F.lit("empty sensor id"))
        .when(ts.isNull(), F.lit("time is not a 64-bit integer"))
        .when(vc.isNull(), F.lit("level is not a 32-bit integer"))
    )
    accepted = reason.isNull()
    return F.struct(
        F.when(accepted, sensor).alias("sensor_id"),
        F.when(accepted, ts).alias("ts"),
        F.when(accepted, vc).alias("vc"),
        accepted.alias("accepted"),
        reason.alias("reason"),
    )
