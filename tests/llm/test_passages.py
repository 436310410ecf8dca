"""Removal of earlier passages, against a plain version that looks up every window."""

import random
import re

import pytest

from gaugeflow.llm.passages import without_earlier_passages


def plain(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    return out


def made_up(seed: int, length: int) -> dict[int, str | None]:
    rng = random.Random(seed)

    def prose(n, words=("a", "b", "é", "dog", "Dog", "cat.", "\xa0", "漢字", "no\x1fbreak")):
        return [rng.choice(words) for _ in range(n)]

    numbers = [str(n) for n in range(1000)]
    shared = [prose(n, numbers) for n in (length - 1, length, length + 1, 2 * length, 90)]
    texts = [prose(rng.randint(0, 9)) + rng.choice(shared)[: rng.randint(length - 2, 90)] + prose(rng.randint(0, 60), numbers) for _ in range(150)]
    texts += [texts[3], texts[3], ["x"] * 70, ["x"] * 30, shared[4] * 2, prose(400, ("y", "z")), []]
    joined = [rng.choice([" ", "\n", " \t ", "\r\n"]).join(t) for t in texts] + [None, "", "  ", " x"]
    rng.shuffle(joined)
    return {doc - 50: text for doc, text in enumerate(joined)}


@pytest.mark.parametrize(("length", "spread_runs"), [(20, 20_000), (20, 3), (7, 20_000), (7, 0)])
def test_earlier_passages(spark, length, spread_runs):
    texts = made_up(length + spread_runs, length)
    df = spark.createDataFrame([(*r, 1, "x") for r in texts.items()], "doc_id long, text string, place int, doc string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in without_earlier_passages(df, length=length, spread_runs=spread_runs).collect()}
    assert got == plain(texts, length)


def test_null_and_repeated_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(None, "a b"), (1, text), (1, text), (2, text), (3, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in without_earlier_passages(df).collect())
    assert got == [("1", 30, 0), ("1", 30, 0), ("2", 30, 30), ("3", 0, 0), ("None", 2, 0)]
    assert without_earlier_passages(df.limit(0)).collect() == []
