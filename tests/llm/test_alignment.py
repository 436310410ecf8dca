"""Token alignment of two tokenizers, against a plain version that encodes every text whole."""

import hashlib
import os
import random
from collections import Counter

import pytest

from gaugeflow.llm import alignment
from gaugeflow.llm.alignment import Fragment, Tokenizers, alignment_summary, closed, compose, finish, fragment, token_pairs

PATHS = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = [
    "word", "Wörter", " ", " ", "  ", "\n", "\n\n", "\t", "it's", "a.b", ",", "...", "42", "3.14", "naïve", "é", "漢字かな", "👍🏽", " ", "　",
    "<|endoftext|>", "<s>", "'ll", "_", "–", "م", "и́", "the", "The", "://", "!?", "İ", "\x85", "cat", "。", "١", "`", "\"",
]
UNUSUAL_PARTS = ["²", "x².", "½", "ⅷ", "\x1c", "\r\n"]
TEXTS = [None, "", " ", "\n", "a", " a", "▁", "a▁b", "\x00", "the cat sat on the mat. " * 30, "漢" * 300, "a" * 400, "x  y\n\n z ", "the cat sat"]


def made_up(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS + UNUSUAL_PARTS * (i % 4 == 0), k=rng.randint(1, 40))) for i in range(n)]


@pytest.fixture(scope="module")
def both():
    return Tokenizers(*PATHS)


def plain_tokens(both: Tokenizers, text: str | None) -> tuple[list[int], list[int]]:
    if not text:
        return [], []
    a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    same = all(b"".join(table[i] for i in ids) == (" " + text).encode() for table, ids in ((both.a_bytes, a), (both.b_bytes, b)))
    return (a, b) if same else ([], [])


def plain_summary(both: Tokenizers, texts: list[str | None]) -> list[tuple]:
    linked, written = [], []
    for text in texts:
        spans = []
        for ids, table in zip(plain_tokens(both, text), (both.a_bytes, both.b_bytes), strict=True):
            at, found = 0, []
            for i in ids:
                found.append((at, at := at + len(table[i]), i))
            spans.append(found)
        linked.append([(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]])
        borders = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
        groups = [["".join(f",{i}" for s, e, i in side if low <= s and e <= high)[1:] for side in spans] for low, high in zip([0, *borders], borders, strict=False)]
        written.append((len(spans[0]), len(spans[1]), len(groups), ";".join("|".join(g) for g in groups)))
    counts = Counter(p for links in linked for p in links)
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return [
        (a, b, g, len(links), sum(counts[p] == top[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
        for (a, b, g, text), links in zip(written, linked, strict=True)
    ]


def test_tokens_of_words_are_tokens_of_texts(both):
    assert not both.joins
    texts = [t for t in TEXTS if t] + made_up(1, 3000)
    for text in texts:
        a, b = closed(" " + text, both)
        expected = plain_tokens(both, text)
        assert (a, b) == expected or (alignment.BROKEN in a and expected == ([], [])), repr(text)


@pytest.mark.parametrize("pairs_to_send", [10**6, 0])
def test_summary(spark, both, pairs_to_send):
    texts = TEXTS + made_up(2, 150)
    df = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, pair string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in alignment_summary(df, *PATHS, chunk=60, pairs_to_send=pairs_to_send).collect()}
    assert [got[i] for i in range(len(texts))] == plain_summary(both, texts)


def test_fragments_compose_in_any_order(both):
    text = " " + " ".join(made_up(3, 20)) + " the cat sat on the mat"
    rng = random.Random(4)
    cuts = [0, *sorted(rng.sample(range(1, len(text)), 12)), len(text)]
    parts = [fragment(text[a:b], both) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for _ in range(20):
        left = list(parts)
        while len(left) > 1:
            at = rng.randrange(len(left) - 1)
            left[at : at + 2] = [compose(left[at], left[at + 1], both)]
        assert finish(left[0], both) == closed(text, both)
    assert compose(Fragment("ab"), Fragment("cd"), both) == Fragment("abcd")


def test_null_and_repeated_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "one two"), (1, "one"), (1, "one"), (2, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.a)) for r in token_pairs(df, *PATHS).collect()) == [("1", 1), ("1", 1), ("2", 0), ("None", 2)]
    assert alignment_summary(df, *PATHS).count() == 4
    assert alignment_summary(df.limit(0), *PATHS).collect() == []
