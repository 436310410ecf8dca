"""Packing: an exact round trip from places back to documents, and few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm import packing
from gaugeflow.llm.packing import Plan, nonnegative_least_squares, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [None, "", "  ", "Hello, WORLD!", "it's <|endoftext|> été\x1cx y", "a b " * 5000, *("word " * n for n in range(1, 60))]


def test_sequences_hold_every_document_once(spark, tokenizer):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(3, "Hello, WORLD!", 7), (None, "x", None)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), tokenizer, capacity=256).collect()
    own = Tokenizer.from_file(tokenizer)
    expected = []
    for i, text, _ in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(i, n, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())) for n, at in enumerate(range(0, len(ids), 256))]
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, expected))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 1


def test_empty_table(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


def test_plan_places_each_rank_once():
    rng = np.random.default_rng(3)
    histogram = {int(n): int(c) for n, c in zip(rng.choice(2048, 400, replace=False) + 1, rng.integers(1, 300, 400), strict=True)}
    plan = Plan(histogram, 2048)
    placed = defaultdict(int)
    for groups in plan.open.values():
        for parts, count in groups:
            assert sum(n * times for n, times in parts) <= 2048
            for n, times in parts:
                placed[n] += times * count
    assert placed == histogram
    used = sum(count for groups in plan.open.values() for _, count in groups)
    # No two pieces longer than half a sequence fit into one.
    assert used <= 1.02 * max(sum(n * c for n, c in histogram.items()) / 2048, sum(c for n, c in histogram.items() if n > 1024))


def test_least_squares_is_optimal():
    rng = np.random.default_rng(1)
    a, b = rng.random((6, 12)), rng.random(6)
    x = nonnegative_least_squares(a, b)
    gain = a.T @ (b - a @ x)
    assert (x >= 0).all() and (gain < 1e-6).all() and np.abs(gain[x > 0]).max() < 1e-6


def test_frequent_words_stay_known_and_others_are_forgotten(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 100)
    words = packing.WordIds(tokenizer)
    encoded = []
    monkeypatch.setattr(words, "whole", lambda word: encoded.append(word) or word.encode())
    for i in range(1000):
        words.encode(f"often number{i}")
    assert encoded.count("often") == 1 and len(encoded) == 1001
    assert len(words) + len(words.older) <= 200
