"""Allow and block rules for URLs, matched by a sorted sweep instead of comparing each URL with each rule.

Hosts are written back to front (``net.example.``), so that a host and all its subdomains are one interval
of the sort order, and so are all paths that begin with a rule's path.  Rules and URLs are sorted together.
The sweep keeps the rules that are open at each point: for hosts one slot for each number of labels, for
paths the innermost open rule.  Tasks sweep ranges of the order, and a small table carries the open rules
from range to range, so one busy host is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.session import saved


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ALL = "\U0010ffff"


def url_host(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for null or where ``://`` is missing."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: str) -> Column:
    """``www.example.net`` as ``net.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(rows: DataFrame, order: list[str], marks: list[str]) -> DataFrame:
    """Give every row the last non-null value of each of ``marks`` up to it in sort order."""
    placed = saved(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "sweep")
    at_end = placed.groupBy("_range").agg(*[F.max_by(m, F.when(F.col(m).isNotNull(), F.struct(*order))).alias(m) for m in marks])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = at_end.select("_range", *[F.last(m, ignorenulls=True).over(earlier).alias(f"_carried_{m}") for m in marks])
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row for each range, so the broadcast holds as many rows as there are tasks.
    swept = placed.join(F.broadcast(carried), "_range").select(
        *[c for c in rows.columns if c not in marks],
        *[F.coalesce(F.last(m, ignorenulls=True).over(so_far), f"_carried_{m}").alias(m) for m in marks],
    )
    return swept


def path_segments(rules: DataFrame) -> DataFrame:
    """For each rule host, the points of the path order from which another rule, or none, is the innermost."""
    opened = rules.select("rule_host", F.col("path").alias("point"), F.lit(1).alias("turn"), "rule")
    closed = rules.select("rule_host", F.concat("path", F.lit(AFTER_ALL)).alias("point"), F.lit(-1).alias("turn"), F.lit(None).alias("rule"))
    # Longer paths close first where several close together, and all close before another opens.
    order = ["point", "turn"]
    by_host = Window.partitionBy("rule_host").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    events = opened.unionByName(closed).withColumn("depth", F.sum("turn").over(by_host))
    by_depth = Window.partitionBy("rule_host", "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    innermost = F.when(F.col("depth") > 0, F.last("rule", ignorenulls=True).over(by_depth))
    return events.select("rule_host", "point", "turn", F.struct("rule_host", innermost.alias("rule")).alias("open"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """All columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of these names are replaced).

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict``.  A rule fits its host and all
    subdomains where the URL's path begins with the rule's.  Of several the longest wins, then the one with the
    longer host; of equal rules the greater verdict (block before allow).  Rules with a null or an empty host
    are ignored.  URLs that no rule fits, null ones too, get a null ``rule`` and the verdict ``otherwise``.
    """
    rules = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
        .where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(reversed_host("host").alias("rule_host"), F.size(F.split("host", r"\.")).alias("labels"), "path", F.struct(F.concat("host", "path").alias("text"), F.length("host").alias("host_length"), "verdict").alias("rule"))
    )
    pages = pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
    wanted = pages.select("host", "path").distinct()

    most = rules.agg(F.max("labels")).first()[0] or 0
    slots = [f"slot{k}" for k in range(1, most + 1)]
    openings = rules.select("rule_host", "labels").distinct()
    hosts = wanted.select("host").distinct().select(reversed_host("host").alias("key"), F.lit(1).alias("is_url"), "host", *[F.lit(None).cast("string").alias(s) for s in slots])
    marks = openings.select(
        F.col("rule_host").alias("key"), F.lit(0).alias("is_url"), F.lit(None).cast("string").alias("host"),
        *[F.when(F.col("labels") == k, F.col("rule_host")).alias(s) for k, s in enumerate(slots, 1)],
    )
    within = (
        sweep(hosts.unionByName(marks), ["key", "is_url"], slots)
        .where("is_url = 1")
        .select("host", "key", F.explode(F.array_distinct(F.array(*slots)).cast("array<string>")).alias("rule_host"))
        .where("startswith(key, rule_host)")
        .select("host", "rule_host")
    )

    segments = path_segments(rules).select("rule_host", "point", "turn", F.lit(None).cast("string").alias("host"), "open")
    points = wanted.join(within, "host").select("rule_host", F.col("path").alias("point"), F.lit(2).alias("turn"), "host")
    swept = sweep(points.unionByName(segments, allowMissingColumns=True), ["rule_host", "point", "turn"], ["open"])
    best = (
        swept.where("turn = 2 AND open.rule_host = rule_host AND open.rule IS NOT NULL")
        .groupBy("host", F.col("point").alias("path"))
        .agg(F.max(F.struct(F.length("open.rule.text").alias("length"), F.col("open.rule.host_length").alias("host_length"), F.col("open.rule").alias("rule"))).alias("best"))
        .select("host", "path", F.col("best.rule.text").alias("rule"), F.col("best.rule.verdict").alias("verdict"))
    )
    return pages.drop("rule", "verdict").join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
