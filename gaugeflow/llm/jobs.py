"""Named jobs over the tables of a data folder: each reads whole tables and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.alignment import alignment_summary
from gaugeflow.llm.credentials import secret_spans
from gaugeflow.llm.decontaminate import contained_items
from gaugeflow.llm.jaccard import jaccard_classes
from gaugeflow.llm.neighbours import embedding_classes
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.passages import without_earlier_passages
from gaugeflow.llm.quality import fit_quality, quality_score
from gaugeflow.llm.repeats import without_repeats
from gaugeflow.llm.shared import table
from gaugeflow.llm.toxicity import fit_toxicity, toxicity_score
from gaugeflow.llm.urls import judge_urls
from gaugeflow.llm.warc import payload, read_records, reassemble, with_originals, write_archives
from gaugeflow.session import new_path

GOOD = 0.7
TOXIC = 0.3
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the ids, whose labels no model learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, by compression."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    score = quality_score(fit_quality(docs, labels.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate class and its number of links."""
    return jaccard_classes(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, a digest of their spans, and all spans as text."""
    spans = table(spark, folder, "documents").select("doc_id", secret_spans()("text").alias("s"))

    def written(only: str) -> str:
        return f"concat_ws(',', transform(filter(s, x -> {only}), x -> concat_ws(':', x.kind, x.start, x.stop)))"

    counts = [F.expr(f"CAST(size(filter(s, x -> x.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return spans.select("doc_id", *counts, F.expr(f"sha2({written('x.kind <> \"entropy\"')}, 256)").alias("base_sha256"), F.expr(written("true")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from toxic examples and unlabelled text."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    score = toxicity_score(fit_toxicity(docs, labels.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL under the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back, and report each page's payload."""
    # Ids may be missing or repeated, so the place of each row in the table makes its record id unique.
    place = (F.md5(F.col("_metadata.file_path").cast("binary")), F.col("_metadata.row_index").cast("string"))
    pages = table(spark, folder, "pages").select(
        "page_id",
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), *place).alias("record_id"),
        F.col("url").alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    path = new_path(spark, "archives")
    write_archives(with_originals(pages, "record_id", "page_id"), path)
    records = reassemble(read_records(spark, path)).withColumn("payload", payload())
    # A revisit has no payload of its own; its headers say what the payload was.
    revisit = F.col("type") == "revisit"
    length = F.regexp_extract(F.col("block").cast("string"), "Content-Length: ([0-9]+)", 1)

    def page(record_id: str) -> Column:
        return F.expr(f"try_cast(split_part({record_id}, ':', 3) AS BIGINT)")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, length.try_cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha256:", "")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between near-duplicate embeddings, their components, and the one vector to keep of each."""
    found = embedding_classes(table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", F.col("class_id").alias("component_id"), (F.col("vec_id") == F.col("class_id")).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 200-byte strings that occur elsewhere too."""
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)")
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in each document."""
    return alignment_summary(table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))


def earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 20-word passages that occur earlier."""
    found = without_earlier_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
