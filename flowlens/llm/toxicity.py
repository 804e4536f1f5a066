"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Features are the words of a text, the first letters of each word, pairs of
neighbouring words and pairs with one word between them, hashed into a fixed
number of buckets; each counts once per text. FTRL-proximal fits the weights
with a learning rate of its own per bucket and an L1 penalty that leaves most
of them at zero, so the model is a short list that every task can hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.llm.batches import with_columns
from flowlens.llm.fitting import fit_in_one_task
from flowlens.llm.words import ALPHANUMERIC, WordHashes, run_hashes

BUCKETS = 1 << 20
STEM_LETTERS = 5


class _StemHashes(WordHashes):
    """Hash of the first letters of each word, apart from those of whole words."""

    def hashed_part(self, word: bytes) -> bytes:
        return b"^" + word.decode()[:STEM_LETTERS].encode()


class _Features:
    """Buckets of a text's features, repeated ones included."""

    def __init__(self):
        self.words, self.stems = WordHashes(), _StemHashes()

    def of(self, text: str | None) -> np.ndarray:
        words = ALPHANUMERIC.findall((text or "").lower().encode())
        single = self.words.of(words)
        hashes = np.concatenate([single, self.stems.of(words), run_hashes(single, 2), run_hashes(single, 2, step=2)])
        return (hashes >> np.uint64(20) & np.uint64(BUCKETS - 1)).astype(np.int32)


@dataclass(frozen=True)
class Weights:
    """The buckets whose weight isn't zero, and the intercept."""

    buckets: np.ndarray
    values: np.ndarray
    intercept: float


class _Ftrl:
    """FTRL-proximal state: per coordinate the summed gradients and squared gradients; the last coordinate is the intercept."""

    def __init__(self, rate: float, smoothing: float, l1: float, l2: float):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = _sigmoid(weights.sum()) - label
        before = self.n[at]
        after = before + gradient * gradient
        self.z[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.n[at] = after


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -40, 40))))


def train(
    labelled: DataFrame, text: str = "text", label: str = "label", epochs: int = 3, rate: float = 1.0, smoothing: float = 1.0, l1: float = 4.0, l2: float = 1.0
) -> Weights:
    """Weights fitted on a bounded set of labelled texts (see `fitting.bounded_sample`).

    Features are extracted where the rows lie; only their bucket numbers meet
    in the one task that fits. Rows without a label are left out, a null text
    counts as empty, and without any row all weights are zero.
    """

    def prepare():
        features = _Features()
        return lambda texts: [[np.unique(features.of(t)) for t in texts]]

    def fit(batches):
        # Rows stay as Arrow batches, whose memory is given back when the task ends.
        sample, model = list(batches), _Ftrl(rate, smoothing, l1, l2)
        for _ in range(epochs):
            for batch in sample:
                for buckets, target in zip(*batch.columns, strict=True):
                    model.learn(np.append(buckets.values.to_numpy(), BUCKETS), target.as_py())
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(weights[kept])], names=["bucket", "weight"])

    rows = labelled.select(labelled[text].alias("text"), labelled[label].cast("int").alias("label")).where("label is not null")
    featured = with_columns(rows, "buckets array<int>", prepare, "text").select("buckets", "label")
    fitted = fit_in_one_task(featured, fit, "bucket int, weight double")
    learned = {row["bucket"]: row["weight"] for row in fitted}
    intercept = learned.pop(BUCKETS, 0.0)
    return Weights(np.array(list(learned), np.int32), np.array(list(learned.values()), np.float64), intercept)


def score(docs: DataFrame, weights: Weights, text: str = "text", score: str = "toxicity") -> DataFrame:
    """`docs` with the probability that each whole text is toxic; a null or empty text gets that of the intercept."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def prepare():
        features, model = _Features(), shared.value
        dense = np.zeros(BUCKETS, np.float32)
        dense[model.buckets] = model.values

        def probability(value: str | None) -> float:
            at = features.of(value)
            present = np.unique(at[dense[at] != 0])
            return _sigmoid(model.intercept + float(dense[present].sum(dtype=np.float64)))

        return lambda texts: [[probability(t) for t in texts]]

    return with_columns(docs, f"`{score}` double", prepare, text)
