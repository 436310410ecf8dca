"""Removal of repeated passages against a count of all windows."""

import random
from collections import Counter

import numpy as np

from gaugeflow.llm.repeats import Suffixes, without_repeats


def brute_force(texts, length):
    """Byte ranges covered by windows that occur more than once, and what remains."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).tolist()
        out.append((list(zip(edges[::2], edges[1::2], strict=True)), bytes(np.frombuffer(d, np.uint8)[~gone])))
    return out


def test_matches_count_of_windows(spark):
    rng = random.Random(9)

    def prose(n):
        return "".join(rng.choices("abcdé ", k=n))

    shared = [prose(n) for n in (60, 63, 64, 65, 100, 400)]
    texts = [prose(rng.randint(0, 30)) + rng.choice(shared)[: rng.randint(50, 400)] + prose(rng.randint(0, 200)) for _ in range(150)]
    texts += [None, "", "x", prose(63), "ab" * 300, "z" * 500, texts[0], texts[0], shared[5] * 2, prose(500), prose(700) + shared[5][100:] + shared[4]]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, first int").repartition(3)
    got = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in without_repeats(df, length=64).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 64)


def test_long_texts_cross_chunks(spark, monkeypatch):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh", k=300))
    long = "".join(rng.choices("abcdefgh", k=(1 << 19) - 50))
    texts = [long + passage + long[:10], passage]
    got = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in got} == {0: [(len(long), len(long) + 300)], 1: [(0, 300)]}


def test_empty_table_and_null_ids(spark):
    df = spark.createDataFrame([(None, "q" * 100), (1, None)], "doc_id long, text string")
    assert sorted(((r.doc_id, len(r.spans)) for r in without_repeats(df, length=64).collect()), key=str) == [(1, 0), (None, 1)]
    assert without_repeats(df.limit(0)).collect() == []


def test_suffix_order():
    rng = random.Random(2)
    words = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(200)]
    rows = np.array([list(w.ljust(12, b"\0")) for w in words], np.uint8)
    group = np.sort(np.random.default_rng(1).integers(0, 9, 200))
    order, _ = Suffixes(rows, np.array([len(w) for w in words])).sort(group)
    assert [words[i] for i in order] == [w for _, w in sorted(zip(group.tolist(), words, strict=True))]
