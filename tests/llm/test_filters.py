"""Quality scores, benchmark leaks and secrets on small made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import credentials
from gaugeflow.llm.decontaminate import contained_items, without_items
from gaugeflow.llm.quality import fit_quality, quality_score


def words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def test_quality_of_texts_not_learned_from(spark):
    rng = random.Random(2)
    vocabulary = words(rng, 80)
    good = [" ".join(rng.choices(vocabulary, k=60)) + "." for _ in range(200)]
    bad = ["$$ ".join(rng.choices(vocabulary, k=60)).upper() for _ in range(200)]
    rows = [(i, t, i % 2) for i, t in enumerate(x for pair in zip(bad, good, strict=True) for x in pair)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y, None) for i, _, y in rows[:300]] + [(None, 1, "x"), (1, None, "x")], "doc_id long, quality int, text string")
    score = quality_score(fit_quality(docs, labels, rows_per_label=100))
    got = {r.doc_id: r.s for r in docs.select("doc_id", score("text").alias("s")).collect()}
    assert np.mean([(got[i] > 0.5) == bool(y) for i, _, y in rows[300:]]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("x " * 200_000,)], "text string").select(score("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd) and odd[0] == odd[1]


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert docs.select(quality_score(fit_quality(docs, none))("text")).first()[0] == 0.5
    assert docs.select(quality_score(fit_quality(docs, one))("text")).first()[0] == 1.0


def test_leaks_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = words(rng, 3000)
    items = [rng.choices(vocabulary, k=n) for n in (3, 5, 8, 20, 21, 60, 61, 150, 400)] + [[], None]
    texts = []
    for item in items:
        for changed in (0, 0.02, 0.04, 0.3):
            own = [rng.choice(vocabulary) if rng.random() < changed else w for w in item or []]
            texts.append(" ".join([*rng.choices(vocabulary, k=rng.randint(0, 4000)), *own, *rng.choices(vocabulary, k=900)]))
    texts += [None, "", " ".join(items[5]).upper(), texts[20]]

    def grams(text, n=5):
        tokens = re.findall(r"[a-z0-9]+", (text or "").lower())
        return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}

    item_rows = [(i, None if w is None else " ".join(w), "en") for i, w in enumerate(items)]
    item_rows.append(item_rows[3])
    expected = set()
    for d, text in enumerate(texts):
        for i, item, _ in item_rows:
            n = min(len((item or "").split()), 5)
            own = grams(item, n) if n else set()
            if own and len(own & grams(text, n)) >= 0.8 * len(own):
                expected.add((d, i))
    docs = spark.createDataFrame([(d, t, d) for d, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(item_rows, "item_id long, text string, lang string")
    for block in (100, 3):
        got = [(r.doc_id, r.item_id) for r in contained_items(docs, bench, block_items=block).collect()]
        assert sorted(got) == sorted(expected)
    assert {r.doc_id for r in without_items(docs, bench).collect()} == set(range(len(texts))) - {d for d, i in expected if i != 0}
    assert contained_items(docs, bench.limit(0)).collect() == [] and contained_items(docs.limit(0), bench).collect() == []


# Credentials below are made up for the test.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, []),
        ("", []),
        ("password: short", []),
        ("é Password = 'abcdefghijkl'", [("assign", 2, 26)]),
        ("token:password:abcdefghijklmnop", []),
        ("API-key=abcdefghijkl api_key=abcdefghijkl", [("assign", 21, 41)]),
        ("AKIA1234567890ABCD AKIA123", [("access", 0, 18)]),
        ("deadbeefdeadbeef deadbeef", [("hex", 0, 16)]),
        ("key Zx9Qw3Er7Ty1Ui5Op2As8D end", [("entropy", 4, 26)]),
        ("zzzzzzzzzzzzzzzzzzzzzzzzz1 this-is-a-long-slug-with-words-7 2026-01-02-2026-01-02-11", []),
        ("id 1234567890123456789-Zx9Qw3Er7Ty1Ui5Op2As8DfGh4Jk6Lz0Xc end", [("hex", 3, 22), ("entropy", 3, 57)]),
        ("key-3ax6xnjp29jd6fds4gc373sgvjxteol0 a-slug-that-ends-in-a-year-2024", [("entropy", 0, 36)]),
        ("0F8FAD5B-D9CB-469F-A165-70867728950E", []),
        ("key QZxwvbNMkjHGfdSAPoiuYTRe end", [("entropy", 4, 28)]),
        ("path/to/someFileNameInTheSourceFolder LARGEST_BUFFER_OF_THE_JOB isThisTheLongestNameOfAll", []),
        ("Donaudampfschifffahrtsgesellschaft src/main/resources/ParserConfiguration", []),
    ],
)
def test_secret_spans(spark, text, expected):
    rows = spark.createDataFrame([(text,)], "text string").select(F.explode(credentials.secret_spans()("text")).alias("s")).select("s.*").collect()
    assert [tuple(r) for r in rows] == expected


def test_entropy_of_windows_matches_direct_count():
    from collections import Counter
    from math import log2

    text = "".join(random.Random(1).choices("abcdef0123", k=90)) + "a" * 30
    direct = max(-sum(c / 20 * log2(c / 20) for c in Counter(text[i : i + 20]).values()) for i in range(len(text) - 19))
    assert credentials.largest_entropy(text) == pytest.approx(direct)


def test_redaction_keeps_the_rest(spark):
    df = spark.createDataFrame([("a token=abcdefabcdefabcdef b",), ("clean",), (None,)], "text string")
    assert [r[0] for r in df.select(credentials.without_secrets()("text")).collect()] == ["a <assign> b", "clean", None]


def test_redaction_covers_what_follows_a_known_form(spark):
    # The token is made up for the test.
    df = spark.createDataFrame([("id 1234567890123456789-Zx9Qw3Er7Ty1Ui5Op2As8DfGh4Jk6Lz0Xc end",)], "text string")
    assert df.select(credentials.without_secrets()("text")).first()[0] == "id <hex> end"
