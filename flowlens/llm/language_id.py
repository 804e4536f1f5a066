"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords: runs of two to four
letters inside words, word ends included, hashed into buckets. Stochastic
gradient descent fits embeddings and softmax together. Scores are then
calibrated on rows kept out of the fit, which also gives the score below which
a prediction should be rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flowlens.llm.batches import with_columns
from flowlens.llm.fitting import fit_in_one_task

UNDETERMINED = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
SUBWORD_LETTERS = (2, 3, 4)
#: Share of accepted predictions that should be right.
PRECISION = 0.99
_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def _subword_counts(text: str) -> np.ndarray:
    """How often each bucket's subwords occur in the text; a word end is a letter of its own."""
    letters = np.frombuffer((" " + _NOT_LETTERS.sub(" ", text.lower()) + " ").encode("utf-32-le"), np.uint32)
    inside = letters != 32
    buckets = []
    for size in SUBWORD_LETTERS:
        n = max(0, len(letters) - size + 1)
        mixed = np.full(n, size, np.uint32)
        for k in range(size):
            mixed = (mixed ^ letters[k : k + n]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        whole = np.ones(n, bool) if size > 2 else inside[:n] | inside[1 : n + 1]
        for k in range(1, size - 1):
            whole &= inside[k : k + n]
        buckets.append(mixed[whole] & np.uint32(BUCKETS - 1))
    return np.bincount(np.concatenate(buckets), minlength=BUCKETS)


@dataclass(frozen=True)
class Model:
    """Languages, each bucket's share in their logits, and the calibration."""

    languages: list[str]
    logits: np.ndarray
    temperature: float
    least_score: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(counts @ self.logits / max(1, counts.sum()) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _descend(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, epochs: int, rate: float) -> np.ndarray:
    """Embeddings times softmax weights after stochastic gradient descent; rows are (buckets, shares, language)."""
    random = np.random.default_rng(7)
    embeddings = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, languages))
    steps = epochs * len(rows)
    for step in range(steps):
        buckets, shares, language = rows[random.integers(len(rows))]
        average = shares @ embeddings[buckets]
        error = _softmax(average @ weights)
        error[language] -= 1
        now = rate * (1 - step / steps)
        back = weights @ error
        weights -= now * np.outer(average, error)
        embeddings[buckets] -= now * np.outer(shares, back) * len(buckets)
    return embeddings @ weights


def _calibrate(logits: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """The temperature of the likeliest scores, and the least score from which on predictions are right often enough."""
    if not len(truth):
        return 1.0, 0.0
    loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    scores = _softmax(logits / temperature)
    order = np.argsort(-scores.max(axis=1), kind="stable")
    right = (scores.argmax(axis=1) == truth)[order]
    enough = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= PRECISION)
    return float(temperature), float(scores.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0


def train(labelled: DataFrame, text: str = "text", language: str = "lang", epochs: int = 5, rate: float = 0.5) -> Model | None:
    """A model fitted on a bounded set of texts with known language (see `fitting.bounded_sample`).

    Every fifth row serves for calibration only. Rows without a text or a
    language are left out; without any row there is no model.
    """

    def fit(batches):
        rows = [(t, lang) for b in batches for t, lang in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)]
        languages = sorted({lang for _, lang in rows})
        counted = []
        for value, lang in rows:
            counts = _subword_counts(value)
            buckets = np.flatnonzero(counts)
            if len(buckets):
                counted.append((buckets, counts[buckets] / counts.sum(), languages.index(lang)))
        if not counted:
            return
        held, learned = counted[::5], [row for i, row in enumerate(counted) if i % 5] or counted
        table = _descend(learned, len(languages), epochs, rate)
        temperature, least = _calibrate(np.array([shares @ table[buckets] for buckets, shares, _ in held]), np.array([row[2] for row in held]))
        yield pa.RecordBatch.from_pylist([{"languages": languages, "logits": table.astype(np.float32).tobytes(), "temperature": temperature, "least_score": least}])

    rows = labelled.select(labelled[text].alias("text"), labelled[language].alias("lang")).dropna()
    for row in fit_in_one_task(rows, fit, "languages array<string>, logits binary, temperature double, least_score double"):
        logits = np.frombuffer(row["logits"], np.float32).reshape(BUCKETS, -1)
        return Model(list(row["languages"]), logits, row["temperature"], row["least_score"])
    return None


def predict(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """`docs` with `language`, `language_score` (0 to 1) and `language_accepted` (the score suffices) of each whole text.

    A null text or one without any letter is undetermined with score 0, as
    every text is without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value

        def judge(value: str | None) -> tuple[str, float, bool]:
            if model is None or not value or not _LETTER.search(value):
                return UNDETERMINED, 0.0, False
            likely = model.probabilities(_subword_counts(value))
            best = int(likely.argmax())
            return model.languages[best], float(likely[best]), bool(likely[best] >= model.least_score)

        return lambda texts: list(zip(*map(judge, texts), strict=True))

    return with_columns(docs, "language string, language_score double, language_accepted boolean", prepare, text)
