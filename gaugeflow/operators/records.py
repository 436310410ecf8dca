"""Stateless record operators: parse, project, filter, flat-map, split, route, union.

They are single expressions, so each works unchanged on a batch or a
streaming DataFrame and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.parsing import parse_reading_line, strict_integer
from gaugeflow.functions.text import split_on_space


def parse_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line with ``sensor_id, ts, vc, accepted, reason``; rejected lines keep nulls."""
    parsed = parse_reading_line(F.col(line_col))
    return df.select(*keep, parsed.alias("_r")).select(*keep, "_r.*")


def accepted_readings(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").drop("accepted", "reason")


def rejected_lines(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return parsed.where(~F.col("accepted")).select(*keep, "reason")


def parse_topic_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each record's value as UTF-8 and parse it; tombstones and bad values get ``accepted = false``."""
    text = F.col("value").cast("string")
    parsed = parse_reading_line(text)
    reason = F.when(F.col("value").isNull(), F.lit("tombstone")).otherwise(parsed["reason"])
    return records.select(
        "topic",
        "partition",
        "offset",
        parsed["sensor_id"].alias("sensor_id"),
        parsed["ts"].alias("ts"),
        parsed["vc"].alias("vc"),
        F.coalesce(parsed["accepted"], F.lit(False)).alias("accepted"),
        reason.alias("reason"),
        *keep,
    )


def decode_topic_records(df: DataFrame, topic: str) -> DataFrame:
    """Message-queue records of one topic, one per (topic, partition, offset), with the value parsed.

    Repeated deliveries of one offset are identical, so one copy is kept.
    For streams use :func:`gaugeflow.streaming.arrivals.start_topic_ingest`.
    """
    return parse_topic_records(df.where(F.col("topic") == topic).dropDuplicates(["topic", "partition", "offset"]))


def project_sensor_id(df: DataFrame) -> DataFrame:
    return df.select("sensor_id")


def filter_sensor(df: DataFrame, sensor: str = "ws1") -> DataFrame:
    """Rows of one sensor, compared exactly (case and spaces matter)."""
    return df.where(F.col("sensor_id") == F.lit(sensor))


def flat_map_sensor_fields(df: DataFrame, first: str = "ws1", second: str = "ws2") -> DataFrame:
    """``first`` gives its level; ``second`` gives its time then its level; others give nothing."""
    vc = F.struct(F.lit("vc").alias("field"), F.col("vc").cast("long").alias("value"))
    ts = F.struct(F.lit("ts").alias("field"), F.col("ts").cast("long").alias("value"))
    fields = F.when(F.col("sensor_id") == first, F.array(vc)).when(F.col("sensor_id") == second, F.array(ts, vc))
    return df.select("seq", "sensor_id", F.posexplode(fields).alias("pos", "f")).select(
        "seq", "sensor_id", F.col("pos").cast("int").alias("pos"), "f.field", "f.value"
    )


def tokenize(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token of each line, split on single spaces; ``pos`` is 0-based."""
    return df.select(*keep, F.posexplode(split_on_space(F.col(line_col))).alias("pos", "word")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "word"
    )


def split_int_list(df: DataFrame, text_col: str = "command", keep: tuple[str, ...] = ("ctl_id",)) -> DataFrame:
    """Every element of a comma-separated list with its 0-based ``pos`` and parsed ``n`` (null if invalid).

    Elements are trimmed of ASCII spaces only, then parsed strictly.
    """
    elements = F.posexplode(F.split(F.col(text_col), ",", -1)).alias("pos", "element")
    exploded = df.where(F.col(text_col).isNotNull()).select(*keep, elements)
    trimmed = F.regexp_replace(F.col("element"), r"\A +| +\z", "")
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), "element", strict_integer(trimmed, 32).alias("n"))


def explode_int_list(df: DataFrame, text_col: str = "command", keep: tuple[str, ...] = ("ctl_id",)) -> DataFrame:
    """One integer row per valid list element; see :func:`split_int_list` for the rejects."""
    return split_int_list(df, text_col, keep).where(F.col("n").isNotNull()).drop("element")


def int_list_rejects(df: DataFrame, text_col: str = "command", keep: tuple[str, ...] = ("ctl_id",)) -> DataFrame:
    return split_int_list(df, text_col, keep).where(F.col("n").isNull()).drop("n")


def is_odd(n: Column) -> Column:
    """``n mod 2`` is 1 or -1, so negative values work as well."""
    return (n % 2) != 0


def split_odd_even(df: DataFrame, value_col: str = "vc") -> tuple[DataFrame, DataFrame]:
    """Two independent branches by two predicates over the same input; nulls go to neither."""
    n = F.col(value_col)
    return df.where(is_odd(n)), df.where((n % 2) == 0)


def tag_branches(branches: dict[str, DataFrame], tag: str = "branch") -> DataFrame:
    """Union of named branches with a column naming each row's branch."""
    frames = [frame.select(F.lit(name).alias(tag), "*") for name, frame in branches.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def route(df: DataFrame, named: tuple[str, ...] = ("ws1", "ws2"), main: str = "main", key: str = "sensor_id") -> DataFrame:
    """Add ``route``: the first named value equal to ``key``, else ``main``; each row gets exactly one."""
    expr = F.lit(main)
    for name in reversed(named):
        expr = F.when(F.col(key) == name, F.lit(name)).otherwise(expr)
    return df.select(expr.alias("route"), "*")


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def connect(readings: DataFrame, controls: DataFrame) -> DataFrame:
    """Readings and threshold commands mapped to one common row type and merged."""
    left = readings.select(
        F.lit("reading").alias("side"),
        F.col("seq").alias("id"),
        F.col("pt").alias("at"),
        F.col("sensor_id").alias("text"),
        F.col("vc").cast("int").alias("n"),
    )
    right = controls.select(
        F.lit("control").alias("side"),
        F.col("ctl_id").alias("id"),
        F.col("entered_at").alias("at"),
        F.col("command").alias("text"),
        F.lit(None).cast("int").alias("n"),
    )
    return left.unionByName(right)


def dedupe_by(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key`` where every copy is identical (replays of an at-least-once source)."""
    return df.dropDuplicates([key])


def label(df: DataFrame, text: str, columns: tuple[str, ...] = ("seq", "sensor_id", "ts", "vc")) -> DataFrame:
    return df.select(F.lit(text).alias("label"), *columns)


#: The fields of each kind of typed line, in order; all but names are 64-bit integers.
LINE_FIELDS = {"emp": ("empno", "name", "deptno", "ts"), "dept": ("deptno", "name", "ts"), "pair": ("name", "ts")}


def parse_typed_lines(lines: DataFrame) -> DataFrame:
    """Parse comma-separated lines ``(kind, line)`` by their kind, without trimming or quoting.

    Returns ``(kind, line, empno, name, deptno, ts, accepted, reason)``.  Extra fields are ignored, and fields that a
    kind lacks are null.  A line is rejected for its first fault: an unknown kind, too few fields, or a field that isn't
    a 64-bit integer.
    """
    parts = F.split("line", ",", -1)
    columns = {name: F.lit(None).cast("string" if name == "name" else "long") for name in ("empno", "name", "deptno", "ts")}
    reason = F.when(F.col("line").isNull(), "null line").when(F.col("kind").isNull() | ~F.col("kind").isin(*LINE_FIELDS), "unknown kind")
    for kind, fields in LINE_FIELDS.items():
        of_kind = F.col("kind") == kind
        reason = reason.when(of_kind & (F.size(parts) < len(fields)), "too few fields")
        for place, name in enumerate(fields):
            value = F.get(parts, place) if name == "name" else strict_integer(F.get(parts, place), 64)
            columns[name] = F.when(of_kind, value).otherwise(columns[name])
            if name != "name":
                reason = reason.when(of_kind & value.isNull(), f"{name} is not a 64-bit integer")
    parsed = lines.select("kind", "line", reason.alias("reason"), *[column.alias(name) for name, column in columns.items()])
    accepted = F.col("reason").isNull()
    return parsed.select("kind", "line", *[F.when(accepted, F.col(name)).alias(name) for name in columns], accepted.alias("accepted"), "reason")
