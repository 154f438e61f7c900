"""Quality rules for documents, and a classifier for what rules can't state.

The classifier is a logistic regression on hashed words and character n-grams.
It learns from labelled rows; some of them are held back to turn its scores
into probabilities, which makes a fixed threshold meaningful.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.grams import char_grams, combine, hash_words

WORD_BUCKETS, GRAM_BUCKETS = 2048, 4096
#: Probability of good quality from which a document is kept.
THRESHOLD = 0.5
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityModel(NamedTuple):
    """Weights of the hashed features, and the line that maps scores to log odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        odds = self.slope * (features @ self.weights) + self.intercept
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def features(text: bytes, words: np.ndarray) -> np.ndarray:
    """Square roots of the shares that hashed words and character n-grams have in a text, and a constant."""
    found = np.zeros(WORD_BUCKETS + GRAM_BUCKETS + 1, np.float32)
    found[-1] = 1
    if len(words):
        by_word = np.bincount((words % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
        found[:WORD_BUCKETS] = np.sqrt(by_word / len(words))
    if len(text) > 2:
        by_gram = np.bincount(char_grams(text, GRAM_BUCKETS), minlength=GRAM_BUCKETS)
        found[WORD_BUCKETS:-1] = np.sqrt(by_gram / (len(text) - 2))
    return found


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of three found at least twice."""
    if len(words) < 4:
        return 0
    windows = combine(words, 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found, covered = np.isin(windows, twice), np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(windows) + shift] |= found
    return int(covered.sum())


def measures(text: bytes, words: np.ndarray) -> tuple[int, ...]:
    """The figures named in ``MEASURES``."""
    solid = text.translate(None, WHITE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(solid.decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression, by accelerated gradient steps in the precision of ``x``."""
    step = x.dtype.type(1 / (0.25 * (x**2).sum(1).max() + penalty))
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    y, penalty = y.astype(x.dtype), x.dtype.type(penalty)
    for n in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -500, 500))) - y
        new = ahead - step * (error @ x / x.dtype.type(len(y)) + penalty * ahead)
        ahead, weights = new + x.dtype.type(n / (n + 3)) * (new - weights), new
    return weights


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; every fifth
    row calibrates.  Without examples of both kinds nothing can be learnt: every
    document is then judged as all examples are, and good if there are none.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for text in batch.column(0):
                raw = (text.as_py() or "").encode()
                packed.append(features(raw, hash_words(raw)).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], names=["x", "y"])

    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("double"))
    found = sorted(known.mapInArrow(featurize, "x binary, y double").collect())
    y = np.array([row["y"] for row in found])
    if not 0 < y.sum() < len(y):
        good = y.sum() == len(y)
        return QualityModel(np.zeros(WORD_BUCKETS + GRAM_BUCKETS + 1, np.float32), 0.0, 10.0 if good else -10.0)
    x = np.stack([np.frombuffer(row["x"], np.float16) for row in found]).astype(np.float32)
    held = np.random.default_rng(0).permutation(len(y)) % 5 == 0
    if not 0 < y[held].sum() < held.sum() or not 0 < y[~held].sum() < (~held).sum():
        held[:] = False  # too few rows to hold any back
    weights = fit_logistic(x[~held], y[~held], penalty=1e-4)
    checked = held if held.any() else ~held
    scores = x[checked] @ weights
    slope, intercept = fit_logistic(np.stack([scores, np.ones_like(scores)], 1), y[checked], penalty=1e-3)
    return QualityModel(weights.astype(np.float32), float(slope), float(intercept))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The measures and the probability of good quality of every document.

    Returns ``doc_id``, the columns in ``MEASURES`` and ``probability``.  A null text
    counts as empty: no words, and a probability that follows from the model's
    constant alone.  Repeated rows are scored each by itself.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures, chances = [], []
            for text in batch.column(1):
                raw = (text.as_py() or "").encode()
                words = hash_words(raw)
                figures.append(measures(raw, words))
                chances.append(float(model.probability(features(raw, words))))
            columns = [pa.array(c, pa.int64()) for c in (zip(*figures) if figures else [[]] * len(MEASURES))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(chances, pa.float64())], names=["doc_id", *MEASURES, "probability"]
            )

    schema = "doc_id bigint, " + ", ".join(f"{m} bigint" for m in MEASURES) + ", probability double"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, schema)
