"""From raw documents to packed training sequences, as stages that each read their predecessor's output.

Every stage but the last returns the columns of the documents it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.credentials import without_secrets
from gaugeflow.llm.decontaminate import without_items
from gaugeflow.llm.jaccard import jaccard_classes
from gaugeflow.llm.jobs import GOOD, held_out, tokenizer_path
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.quality import fit_quality, quality_score
from gaugeflow.llm.shared import table
from gaugeflow.session import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier finds to be poor text."""
    score = quality_score(fit_quality(docs, table(spark, sf_dir, "labels").where(~held_out())))
    return docs.where(score("text") >= GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class: one with the smallest id, or any where no row has an id."""
    # Ids may be missing or repeated, so the rows are told apart by numbers of their own.
    numbered = saved(docs.withColumn("_row_number", F.monotonically_increasing_id()), "numbered")
    linked = jaccard_classes(numbered, "_row_number").where("n_links > 0").select("_row_number", "class_id")
    linked = saved(linked.join(numbered.select("_row_number", "doc_id"), "_row_number"), "linked")
    kept = linked.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row_number")).alias("first")).select("first._row_number")
    others = linked.join(kept, "_row_number", "left_anti").select("_row_number")
    return numbered.join(others, "_row_number", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters again where the documents have their number."""
    clean = docs.withColumn("text", without_secrets()("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
