"""Toxicity scores on made-up words: held-out accuracy from positive and unlabelled texts alone."""

import random

import numpy as np

from gaugeflow.llm.toxicity import fit_positive_unlabelled, fit_toxicity, toxicity_score


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    plain, marked = (["".join(rng.choices(letters, k=6)) for _ in range(n)] for letters, n in (("abcdefgh", 300), ("uvwxyz", 8)))
    rows = []
    for i in range(1500):
        toxic = i % 8 == 0
        rows.append((i, " ".join([*rng.choices(plain, k=40), *(rng.choices(marked, k=4) if toxic else [])]), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:1000]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    score = toxicity_score(fit_toxicity(docs, labels, features=256))
    got = {r[0]: r[1] for r in docs.select("doc_id", score("text")).collect()}
    assert np.mean([(got[i] >= 0.3) == bool(y) for i, _, y in rows[1000:]]) > 0.97
    odd = [r[0] for r in spark.createDataFrame([(None,), ("",), ("a " * 300_000,)], "text string").select(score("text")).collect()]
    assert all(0 <= s <= 1 for s in odd) and odd[0] == odd[1]


def test_without_toxic_examples(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity_score(model)("text")).first()[0] < 1e-9


def test_risk_stays_finite_where_scores_reach_one():
    # Every toxic example has the same 600 features, so their sum soon passes what 32-bit probabilities can tell from 1.
    positive = np.ones((20, 601), np.float32)
    unlabelled = np.vstack([positive, np.eye(1, 601, 600, dtype=np.float32).repeat(20, axis=0)])
    with np.errstate(divide="raise", invalid="raise"):
        weights = fit_positive_unlabelled(positive, unlabelled, 0.5)
    assert np.isfinite(weights).all() and positive[0] @ weights > 0 > weights[-1]
