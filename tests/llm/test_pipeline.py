"""Stages of the corpus pipeline on small made-up texts."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_near_duplicates


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    text = [" ".join(f"{letter}{n}" for n in range(40)) for letter in "abcd"]
    rows = [(5, text[0]), (3, text[0]), (3, text[0]), (None, text[0]), (None, text[1]), (None, text[1]), (4, text[2]), (4, text[2]), (None, text[3]), (None, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, text[0]), (None, text[1]), (4, text[2]), (None, text[3]), (None, None), (6, "")], key=str)


def test_poor_text_goes_at_the_limit(spark, scratch_dir, monkeypatch):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "fit_quality", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "quality_score", lambda _: lambda text: F.col(text).cast("double"))
    docs = spark.createDataFrame([(1, "0.7"), (2, "0.69"), (None, "0.9")], "doc_id long, text string")
    assert sorted(r.text for r in corpus_pipeline.keep_good(spark, docs, scratch_dir).collect()) == ["0.7", "0.9"]


def test_whole_run_keeps_clean_documents(spark, scratch_dir):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n=80):
        return " ".join(rng.choices(vocabulary, k=n))

    good = {i: prose() for i in range(60)}
    item = prose(20)
    # The credential is made up for the test.
    good |= {60: good[0] + " end", 61: f"{prose()} {item} {prose()}", 62: f"{prose()} password=abcdefghijkl0123"}
    poor = {i: prose().upper().replace(" ", " $$ ") for i in range(100, 160)}
    rows = [(i, text, len(text)) for i, text in (good | poor).items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, *_ in rows], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, vocabulary[0])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.collect()} == set(good) - {60, 61}


def test_secrets_are_replaced_and_characters_counted_where_they_are_given(spark):
    # The credential is made up for the test.
    docs = spark.createDataFrame([(1, "a password=abcdefghijkl", 23), (2, None, None)], "doc_id long, text string, n_chars int")
    clean = corpus_pipeline.redact_secrets(spark, docs, "")
    assert clean.schema == docs.schema
    assert sorted(map(tuple, clean.collect())) == [(1, "a <assign>", 10), (2, None, None)]
    assert corpus_pipeline.redact_secrets(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text"]
