"""Toxicity scores learned from confirmed toxic examples and unlabelled text alone.

Nobody confirms that a text is harmless, so the unlabelled text stands for all text.  With the share of toxic
text known, the risk on harmless text is that on unlabelled text less the toxic part of it.  This estimate is
kept from turning negative, which is where a flexible model would start to learn the examples by heart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm import arrays

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and of their first 4, 5 and 6 bytes, and the text each belongs to."""
    words = arrays.Words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.ends))
    found, owner = [words.hashes(words.begin, words.stop)], [text]
    for size in BEGINNINGS:
        long = words.stop - words.begin > size
        found.append(words.hashes(words.begin[long], words.begin[long] + size) ^ np.uint64(size))
        owner.append(text[long])
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owner)


@dataclass(frozen=True)
class ToxicityModel:
    """Chosen feature buckets, sorted, with a weight each, and the score of a text that has none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, feature) numbers."""
        rows, columns = [], []
        place = np.full(BUCKETS, -1, np.int32)
        place[self.features] = np.arange(len(self.features))
        for first, part in arrays.small_slices(texts):
            bucket, text = feature_buckets(part)
            column = place[bucket]
            pairs = np.unique((text[column >= 0] + first) * len(self.features) + column[column >= 0])
            rows.append(pairs // max(1, len(self.features)))
            columns.append(pairs % max(1, len(self.features)))
        return np.concatenate(rows or [np.empty(0, np.int64)]), np.concatenate(columns or [np.empty(0, np.int64)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        rows, columns = self.present(texts)
        total = self.bias + np.bincount(rows, self.weights[columns], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 300, rate: float = 0.05, penalty: float = 3e-4) -> np.ndarray:
    """Weights of a linear classifier, the last one its bias, by the non-negative risk estimator.

    The logistic loss is minimised by gradient steps.  Where the estimated risk on negatives is below zero,
    the step goes the other way on that part, and the risk on positives waits.
    """
    w = np.zeros(positive.shape[1], positive.dtype)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        sums = [np.clip(x @ w, -30, 30) for x in (positive, unlabelled)]
        of_positive, of_unlabelled = (1 / (1 + np.exp(-z)) for z in sums)
        # The loss as a negative is -log(1 - p), with gradient p * x; as a positive -log(p), with (p - 1) * x.
        # It is taken from the sums, because p may round to 1.
        as_negative = [np.logaddexp(0, z).mean() for z in sums]
        negative_risk = as_negative[1] - prior * as_negative[0]
        negative_part = of_unlabelled @ unlabelled / len(unlabelled) - prior * (of_positive @ positive) / len(positive)
        positive_part = prior * ((of_positive - 1) @ positive) / len(positive)
        gradient = (negative_part + positive_part if negative_risk >= 0 else -negative_part) + penalty * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def _buckets_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in arrays.small_slices(batch.column(0)):
            bucket, text = feature_buckets(texts)
            pairs = np.unique(text * BUCKETS + bucket)
            parts = np.split((pairs % BUCKETS).astype("<i4"), np.searchsorted(pairs, np.arange(1, len(texts)) * BUCKETS))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary()), batch.column(1).slice(first, len(texts))], ["buckets", "toxic"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    toxic_rows: int = 2000,
    unlabelled_rows: int = 8000,
    features: int = 1024,
    prior: float | None = None,
) -> ToxicityModel:
    """Fit on at most ``toxic_rows`` confirmed toxic texts and ``unlabelled_rows`` others, chosen by a hash of the id.

    The unlabelled texts are drawn from all documents without regard to labels.  ``prior`` is the share of
    toxic text among them; if it isn't given, it is the share of toxic rows in ``labels``.  Without toxic
    examples every score is 0.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).where("_id IS NOT NULL AND toxic IS NOT NULL")
    share = known.agg(F.avg("toxic")).first()[0]
    prior = min(max(share or 0.0, 1e-3), 0.999) if prior is None else prior
    hashed = [F.xxhash64("_id"), F.col("_id")]
    confirmed = known.where("toxic = 1").select("_id", "toxic").distinct().orderBy(*hashed).limit(toxic_rows)
    others = docs.select(F.col(id_col).alias("_id"), F.lit(0).alias("toxic")).where("_id IS NOT NULL").orderBy(*hashed).limit(unlabelled_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(confirmed.unionByName(others)), "_id").select("text", "toxic").mapInArrow(_buckets_of_rows, "buckets binary, toxic int").toArrow()
    toxic = sample["toxic"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -30.0)
    rows = [np.frombuffer(b.as_py(), "<i4") for b in sample["buckets"]]
    in_toxic, in_all = (np.bincount(np.concatenate([r for r, t in zip(rows, toxic, strict=True) if t == kind]), minlength=BUCKETS) for kind in (True, False))
    lift = np.log((in_toxic + 0.5) / toxic.sum()) - np.log((in_all + 0.5) / (~toxic).sum())
    chosen = np.sort(np.argsort(-in_toxic * np.maximum(lift, 0), kind="stable")[:features])
    chosen = chosen[(in_toxic[chosen] > 1) & (lift[chosen] > 0)]
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(rows), len(chosen) + 1), np.float32)
    x[:, -1] = 1
    for row, buckets in enumerate(rows):
        own = place[buckets]
        x[row, own[own >= 0]] = 1
    weights = fit_positive_unlabelled(x[toxic], x[~toxic], prior)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def toxicity_score(model: ToxicityModel) -> Callable[[str], Column]:
    """A column function that scores whole texts between 0 and 1; null counts as empty, which has a score too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score
