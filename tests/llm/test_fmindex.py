"""The full-text index, against a search through the text itself."""

import numpy as np
import pytest

from gaugeflow.llm.fmindex import FMIndex, WaveletTree


@pytest.mark.parametrize("length", [1, 2, 3, 5, 8, 20])
@pytest.mark.parametrize("letters", [1, 2, 40])
def test_first_places(length, letters):
    rng = np.random.default_rng(length * letters)
    text = rng.integers(0, letters + 1, 400) * 7
    texts = np.concatenate((text[50:180], rng.integers(0, letters + 2, 200) * 7, text[:90], text[300:]))
    ends = np.array([0, 0, 100, 101, 130, 330, len(texts)])
    places = {}
    for at in range(len(text) - length, -1, -1):
        places[tuple(text[at : at + length])] = at
    expected = np.full(len(texts), -1)
    for first, stop in zip(ends[:-1], ends[1:], strict=True):
        for at in range(first, stop - length + 1):
            run = tuple(texts[at : at + length])
            expected[at] = -1 if 0 in run else places.get(run, -1)
    assert FMIndex(text, length).first_places(texts, ends).tolist() == expected.tolist()


def test_wavelet_tree_counts():
    values = np.random.default_rng(1).integers(0, 37, 1000)
    at, value = np.random.default_rng(2).integers(0, 1001, 500), np.random.default_rng(3).integers(0, 37, 500)
    assert WaveletTree(values).count(value, at).tolist() == [int((values[:a] == v).sum()) for a, v in zip(at, value, strict=True)]


def test_empty_index():
    assert FMIndex(np.empty(0, np.int64), 3).first_places(np.array([1, 2, 3, 4]), np.array([0, 4])).tolist() == [-1] * 4
