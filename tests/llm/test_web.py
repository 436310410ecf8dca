"""URL rules against a comparison with every rule, and web archives by a round trip."""

import random

from pyspark.sql import functions as F

from gaugeflow.llm import warc
from gaugeflow.llm.jobs import archived_pages
from gaugeflow.llm.urls import judge_urls


def test_urls_match_every_rule_compared(spark):
    rng = random.Random(6)
    hosts = [".".join(rng.choices(["a", "b", "com", "x-y"], k=rng.randint(1, 4))) for _ in range(60)]
    paths = ["/" + "".join(rng.choices("ab/", k=rng.randint(0, 5))) for _ in range(40)]
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in zip(rng.choices(hosts, k=80), rng.choices(paths, k=80), strict=True)}.values())
    urls = [f"http://{rng.choice(['', 'www.'])}{rng.choice(hosts).upper()}{rng.choice([*paths, ''])}{rng.choice(['', '?q', '#f/'])}" for _ in range(500)]
    urls += [None, "", "no scheme/a", "http://", "x://com/://b", "http://com:80/a", urls[0]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame([*rules, (None, "/", "block"), ("com", None, "block")], "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i in range(len(urls)):
        host, path = got[i].host, got[i].path
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits)[2:] if fits else (None, "allow")
        assert (got[i].rule, got[i].verdict) == best, urls[i]
    odd = [(got[len(urls) - n].host, got[len(urls) - n].path) for n in range(7, 1, -1)]
    assert odd == [("", ""), ("", ""), ("", ""), ("", ""), ("com", "/://b"), ("com:80", "/a")]
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).collect() == []


def test_archives_return_every_payload(spark, scratch_dir):
    payloads = [None, b"", b"short", b"\r\n\r\nWARC/1.1\r\n" * 30, bytes(range(256)) * 400, b"x" * 200, b"x" * 200, b"x" * 99, b"x" * 99, "é\n".encode() * 9000]
    pages = spark.createDataFrame([(i, f"urn:{i}", "http://a/\nb" if i else None, p) for i, p in enumerate(payloads)], "n long, record_id string, uri string, payload binary")
    path = f"{scratch_dir}/archives"
    warc.write_archives(warc.with_originals(pages.repartition(3), "record_id", "n"), path, segment_bytes=1000)
    records = warc.read_records(spark, path).repartition(7)
    assert records.where("type = 'continuation'").count() > 100
    got = {r.record_id: r for r in warc.reassemble(records).withColumn("payload", warc.payload()).collect()}
    assert len(got) == len(payloads) and all(r.whole for r in got.values())
    assert {i: got[f"urn:{i}"].refers_to for i in range(len(payloads))} == {i: "urn:5" if i == 6 else None for i in range(len(payloads))}
    assert all(bytes(got[f"urn:{i}"].payload) == (p or b"") for i, p in enumerate(payloads) if i != 6)
    # Without one of its segments a record is reported as incomplete.
    lost = warc.reassemble(records.where("record_id <> 'urn:4:3'")).withColumn("payload", warc.payload())
    assert [(r.record_id, r.payload) for r in lost.where(~F.col("whole")).collect()] == [("urn:4", None)]


def test_long_pages_with_missing_or_repeated_ids_are_kept(spark, scratch_dir):
    texts = [(None, "a" * 70_000), (None, "b" * 80_000), (7, "c" * 90_000), (7, "c" * 90_000), (7, "d" * 100_000), (8, "e")]
    spark.createDataFrame([(i, "http://a/", t) for i, t in texts], "page_id long, url string, html string").repartition(3).write.parquet(f"{scratch_dir}/pages.parquet")
    got = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(spark, scratch_dir).collect())
    assert got == [
        (0, 70_000, "response", None),
        (0, 80_000, "response", None),
        (7, 90_000, "response", None),
        (7, 90_000, "revisit", 7),
        (7, 100_000, "response", None),
        (8, 1, "response", None),
    ]


def test_broken_chunk_is_an_error():
    import pytest

    assert warc.unchunked(b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unchunked(b"9\r\nabc\r\n0\r\n\r\n")
