"""Word-count jobs: final counts, a count after every occurrence, and the resumable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import records
from gaugeflow.operators.running import arrival_order
from gaugeflow.operators.scan import count_rows
from gaugeflow.plans.records import TOKENS_SQL
from gaugeflow.session import new_path, saved
from gaugeflow.streaming.jobs import batch_writer, read_batches
from gaugeflow.streaming.running import start_running
from gaugeflow.streaming.words import start_word_count
from gaugeflow.tables import read_table, stream_table


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct token (byte-exact), with map-side partial counts."""
    return records.tokenize(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_batch(spark: SparkSession, root: str) -> DataFrame:
    """Final count of each distinct single-space token of the text lines, written as a table."""
    return saved(count_words(read_table(spark, root, "word_lines")), "word-counts")


WORD_COUNT_BATCH_SQL = f"WITH tokens AS ({TOKENS_SQL}) SELECT word, count(*) AS cnt FROM tokens GROUP BY word"


def word_count_running(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """After every token, the count of that word so far in arrival order.

    The lines are a stream; called again with the same ``folder``, it goes on from the saved counts with new files.
    """
    folder = folder or new_path(spark, "running-words")
    tokens = records.tokenize(stream_table(spark, root, "word_lines"), keep=("line_id", "received_at"))
    order = [*arrival_order("received_at", "line_id"), F.col("pos").asc()]
    start_running(tokens, "word", order, "received_at", {"cnt": count_rows()}, folder, {"availableNow": True}).awaitTermination()
    return read_batches(spark, f"{folder}/rows", "line_id long, pos int, word string, cnt long")


WORD_COUNT_RUNNING_SQL = f"""
WITH t AS (SELECT line_id, received_at, CASE WHEN line = '' THEN ['']
                                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM word_lines),
k AS (SELECT line_id, received_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t)
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, pos) AS cnt FROM k
"""


def word_count_resumable(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Totals of the streaming word count once every line is processed.

    Called again with the same ``folder``, it resumes from the saved state and counts only lines from new files.
    """
    folder = folder or new_path(spark, "word-totals")
    lines = stream_table(spark, root, "word_lines")
    start_word_count(lines, f"{folder}/checkpoint", batch_writer(f"{folder}/totals"), trigger={"availableNow": True}).awaitTermination()
    # Each batch holds the new totals of its words, and totals only grow.
    return read_batches(spark, f"{folder}/totals", "word string, cnt long").groupBy("word").agg(F.max("cnt").alias("cnt"))


WORD_COUNT_RESUMABLE_SQL = WORD_COUNT_BATCH_SQL
