"""Text expressions: tokenising on single spaces and the readings' text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal message-queue topic names: 1 to 249 ASCII letters, digits, '.', '_' or '-'.
TOPIC_NAME = r"\A[A-Za-z0-9._-]{1,249}\z"


def split_on_space(line: Column) -> Column:
    """Split on U+0020 with the splitting rules of Java's ``String.split(" ")``.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped,
    an empty line gives ``[""]`` and a line of spaces gives ``[]``.  Tabs and
    other white space stay inside tokens.
    """
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def water_sensor_text(sensor_id: Column, ts: Column, vc: Column) -> Column:
    """``WaterSensor{id='<id>', ts=<ts>, vc=<vc>}``, with a null level written as ``null``."""
    return F.concat(
        F.lit("WaterSensor{id='"),
        F.coalesce(sensor_id, F.lit("null")),
        F.lit("', ts="),
        F.coalesce(ts.cast("string"), F.lit("null")),
        F.lit(", vc="),
        F.coalesce(vc.cast("string"), F.lit("null")),
        F.lit("}"),
    )


def is_topic_name(name: Column) -> Column:
    """True when ``name`` can be used as a topic name as it stands."""
    return F.coalesce(name.rlike(TOPIC_NAME), F.lit(False))
