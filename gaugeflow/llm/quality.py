"""Quality scores from compression: good text shrinks more with a dictionary of good text.

Two zstandard dictionaries are built from labelled good and bad text.  A text is compressed piece by
piece with each; the normalised difference of the two sizes, together with how far the text shrinks at
all, goes through a logistic curve fitted to labelled rows, which turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import saved


PIECE_BYTES = 1024
DICTIONARY_BYTES = 32768
LEVEL = 1


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on the texts' pieces; their last bytes as they are where there is too little to train on."""
    pieces = [t[i : i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p for p in pieces if len(p) > 8]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(texts)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text (None: not enough labels), and the curve that makes scores of sizes."""

    bad: bytes | None
    good: bytes | None
    weights: tuple[float, ...]

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_checksum=False, write_dict_id=False
            )
            for d in (self.bad, self.good)
        ]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Size difference, shrinkage, their square and product, log length and 1, for each whole text."""
        bad, good = self._compressors()
        sizes = np.zeros((len(texts), 3))
        for row, text in enumerate(pc.fill_null(texts, "").cast(pa.large_binary())):
            data = memoryview(text.as_buffer())
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, max(1, len(data)), PIECE_BYTES)]
            sizes[row] = sum(len(bad.compress(p)) for p in pieces), sum(len(good.compress(p)) for p in pieces), len(data)
        difference = (sizes[:, 0] - sizes[:, 1]) / (sizes[:, 0] + sizes[:, 1])
        shrinkage = np.minimum((sizes[:, 0] + sizes[:, 1]) / np.maximum(2 * sizes[:, 2], 1), 1.5)
        length = np.log1p(sizes[:, 2]) / 10
        return np.column_stack([10 * difference, shrinkage, shrinkage**2, 10 * difference * shrinkage, np.minimum(shrinkage, 0.2), length, np.ones(len(texts))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        if self.bad is None or self.good is None:
            return np.full(len(texts), self.weights[0])
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows_per_label: int) -> DataFrame:
    """Whole texts of up to ``rows_per_label`` labelled documents for each of the labels 0 and 1, chosen by a hash of the id.

    Only the chosen ids are broadcast, so their number bounds the broadcast and the documents are not shuffled.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).where("_id IS NOT NULL")
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_label) for v in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["_id"]))
    return docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text")).join(ids, "_id").select("text", "label")


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows_per_label: int = 3000
) -> QualityModel:
    """Fit the model on at most ``rows_per_label`` labelled documents of each label (1: good).

    Half of them, chosen by their text so that copies stay together, fill the dictionaries; the curve is
    fitted on the other half.  Null labels are ignored.  With one label missing, every score is the share
    of good labels, or 0.5 without any.
    """
    sample = saved(labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_label), "labelled").select(
        "text", "label", (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("dictionary")
    )
    rows = sorted(sample.collect())
    first = [r for r in rows if r.dictionary] if len({r.label for r in rows if r.dictionary}) == 2 else rows
    second = [r for r in rows if not r.dictionary] if len({r.label for r in rows if not r.dictionary}) == 2 else rows
    if len({r.label for r in rows}) < 2:
        return QualityModel(None, None, (float(np.mean([r.label for r in rows])) if rows else 0.5,))
    bad, good = (build_dictionary([r.text.encode() for r in first if r.label == v]) for v in (0, 1))
    unfitted = QualityModel(bad, good, ())
    weights = fit_logistic(unfitted.features(pa.array([r.text for r in second])), np.array([r.label for r in second], float))
    return QualityModel(bad, good, tuple(weights))


def quality_score(model: QualityModel) -> Callable[[str], Column]:
    """A column function that scores whole texts between 0 and 1; null counts as empty, which has a score too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score
