"""Named jobs over small made-up tables: their columns, limits and written forms."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import jobs


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def constant_score(value):
    return lambda *_: lambda column: F.when(F.col(column).isNull(), 0.0).otherwise(F.lit(value))


@pytest.mark.parametrize(("job", "fit", "score", "limit"), [("quality_scores", "fit_quality", "quality_score", 0.7), ("toxicity_scores", "fit_toxicity", "toxicity_score", 0.3)])
def test_scores_learn_from_three_quarters_and_decide_at_the_limit(spark, scratch_dir, monkeypatch, job, fit, score, limit):
    write(spark, scratch_dir, "documents", [(i, "text") for i in range(40)], "doc_id long, text string")
    write(spark, scratch_dir, "labels", [(i, i % 2, i % 2) for i in range(40)], "doc_id long, quality int, toxic int")
    aside = {i for i in range(40) if zlib.crc32(str(i).encode()) % 4 == 2}
    learned = []
    monkeypatch.setattr(jobs, fit, lambda docs, labels: learned.extend(r.doc_id for r in labels.collect()))
    for value, predicted in ((limit, 1), (limit - 0.001, 0)):
        monkeypatch.setattr(jobs, score, constant_score(value))
        got = getattr(jobs, job)(spark, scratch_dir)
        assert got.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
        assert sorted(tuple(r)[:4] for r in got.collect()) == [(i, i in aside, value, predicted) for i in range(40)]
    assert aside and sorted(set(learned)) == sorted(set(range(40)) - aside)


def test_secrets_are_written_by_start_and_kind(spark, scratch_dir):
    # The credentials are made up for the test.
    text = "é token=deadbeefdeadbeef AKIA1234567890ABCD QZxwvbNMkjHGfdSAPoiuYTRe"
    write(spark, scratch_dir, "documents", [(1, text), (2, None)], "doc_id long, text string")
    base = "assign:2:24,hex:8:24,access:25:43"
    got = sorted(tuple(r) for r in jobs.document_secrets(spark, scratch_dir).collect())
    assert got == [
        (1, 1, 1, 1, hashlib.sha256(base.encode()).hexdigest(), base + ",entropy:44:68"),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_repeated_bytes_are_removed_and_counted(spark, scratch_dir):
    shared = "".join(f"{n:04d}" for n in range(60))
    write(spark, scratch_dir, "documents", [(1, "é" + shared), (2, shared + "b"), (3, None)], "doc_id long, text string")
    got = sorted(tuple(r) for r in jobs.repeated_passages(spark, scratch_dir).collect())
    kept = [hashlib.sha256(k.encode()).hexdigest() for k in ("é", "b", "")]
    assert got == [(1, 242, 240, 1, kept[0]), (2, 241, 240, 1, kept[1]), (3, 0, 0, 0, kept[2])]


def test_urls_follow_the_longest_rule(spark, scratch_dir):
    urls = ["http://a.example.net/en/x", "http://Example.net/fr/", "http://example.org/fr/a", "http://example.com/de/?q", None]
    write(spark, scratch_dir, "pages", list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in jobs.judged_urls(spark, scratch_dir).collect()}
    assert got == {
        0: ("a.example.net", "/en/x", "example.net/en/"),
        1: ("example.net", "/fr/", "net/"),
        2: ("example.org", "/fr/a", "org/fr/"),
        3: ("example.com", "/de/", "example.com/de/"),
        4: ("", "", None),
    }


def test_the_smallest_id_of_linked_vectors_is_kept(spark, scratch_dir):
    rows = [(3, [1.0, 0.0], 1), (5, [1.0, 0.1], 1), (7, [1.0, 0.0], 2), (9, [0.0, 1.0], 1)]
    write(spark, scratch_dir, "embeddings", rows, "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in jobs.near_duplicate_embeddings(spark, scratch_dir).collect())
    assert got == [(3, 1, 3, True), (5, 1, 3, False), (7, 0, 7, True), (9, 0, 9, True)]
