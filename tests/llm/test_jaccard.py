"""Near-duplicate classes against a brute-force comparison of all pairs."""

import random
import re

import pytest

from gaugeflow.llm.jaccard import jaccard_classes, least_matches


def shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, threshold=0.8):
    """Class and number of links of each row, by comparing every pair."""
    sets = [shingles(t) for _, t in rows]
    n = len(rows)
    links = {
        i: {j for j in range(n) if i != j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])} for i in range(n)
    }
    out = []
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((rows[i][0], min(rows[j][0] for j in seen), len(links[i])))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Random texts, exact copies, and copies with more and more words changed; all made up for the test."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgé", k=4)) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    base = rng.choices(vocabulary, k=200)
    for _ in range(150):
        changed = list(base)
        for _ in range(rng.randint(0, 6)):
            changed[rng.randrange(200)] = rng.choice(vocabulary)
        texts.append(" ".join(changed))
    texts += texts[:10] + [texts[70].upper() + " !!", None, "", "  ", "one", "One.", "long " * 30000, "long " * 20000]
    return list(enumerate(texts))


def test_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, class_id string, links int").repartition(5)
    got = sorted(tuple(r) for r in jaccard_classes(df).collect())
    assert got == brute_force(rows)


def test_blocks_of_large_groups(spark, monkeypatch, rows):
    from gaugeflow.llm import jaccard

    whole = jaccard.in_blocks
    monkeypatch.setattr(jaccard, "in_blocks", lambda df, key, size, block_rows, name: whole(df, key, size, 20, name))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard_classes(df).collect()) == brute_force(rows)


def test_null_ids_repeats_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (3, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in jaccard_classes(df).collect()), key=str)
    assert got == [(2, 2, 1), (2, 2, 1), (3, 3, 0), (None, None, 0)]
    assert jaccard_classes(df.limit(0)).collect() == []


def test_bound_keeps_pairs_at_the_threshold():
    from math import comb

    for seen in (16, 48, 80):
        least = least_matches(0.8, 1e-5, seen)
        lost = sum(comb(seen, m) * 0.8**m * 0.2 ** (seen - m) for m in range(least))
        assert lost < 1e-4
