"""Document quality from pairwise preferences (a Bradley-Terry model).

Labelled documents form preference pairs: a good one is preferred over a poor
one.  Logistic loss on the differences of their features gives one weight per
feature, so a document's strength is a weighted sum of simple facts about its
text.  A quantile of the sample's strengths is the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.batches import Words, byte_table, row_counts, small, text_slices
from pitwall.llm.tables import labelled_sample

# Labelled documents used for fitting, and preference pairs formed from them.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_PAIRS = 100_000

# The score at the threshold strength.
CUT_SCORE = 0.7

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL, _HIGH = range(7)
_CLASS = np.full(256, _SYMBOL)
_CLASS[128:] = _HIGH
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = _LOWER, _UPPER, _DIGIT
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[[ord(c) for c in ".,;:'\"()-?"]] = _STOP
_VISIBLE = byte_table((33, 255))

FEATURES = (
    "upper_share", "digit_share", "symbol_share", "stop_share", "symbol_any", "repeated_words", "repeated_runs",
    "word_length", "size",
)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, over its whole length; an empty text is all zeros."""
    parts = [np.zeros((0, len(FEATURES)))]
    for start, stop, data, offsets in text_slices(column):
        n = stop - start
        count = row_counts(_CLASS[data], offsets, 7).astype(float)
        letters = np.maximum(count[:, _LOWER] + count[:, _UPPER] + count[:, _HIGH] / 2, 1)
        visible = np.maximum(np.diff(offsets) - count[:, _SPACE], 1)
        words = Words(data, offsets, _VISIBLE)
        n_words = np.bincount(words.row, minlength=n)
        code = words.hashes()
        again = (code[1:] == code[:-1]) & (words.row[1:] == words.row[:-1])
        repeats = np.bincount(words.row[1:][again], minlength=n) / np.maximum(n_words, 1)
        symbols = count[:, _SYMBOL] / visible
        parts.append(np.column_stack([
            count[:, _UPPER] / letters, count[:, _DIGIT] / visible, np.sqrt(symbols), count[:, _STOP] / visible,
            symbols > 0.02, repeats, repeats > 0.1, np.minimum(visible / np.maximum(n_words, 1), 30) / 10,
            np.log1p(n_words) / 10,
        ]) * (np.diff(offsets) > 0)[:, None])
    return np.concatenate(parts)


def preference_weights(better: np.ndarray, worse: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights minimising the logistic loss of ``(better - worse) @ weights`` by Newton steps."""
    difference = better - worse
    weights = np.zeros(difference.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ (1 - chance) - ridge * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Feature weights with the strength that separates accepted from rejected documents."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """0 to 1, rising with strength; CUT_SCORE exactly at the threshold."""
        x = (self.strengths(text_features(texts)) - self.threshold) / self.spread
        return 1 / (1 + np.exp(-np.clip(x + np.log(CUT_SCORE / (1 - CUT_SCORE)), -30, 30)))


def fit_features(features: np.ndarray, labels: np.ndarray, pairs: int = SAMPLE_PAIRS) -> QualityModel:
    """Fit on feature rows with labels 1 (good) and 0 (poor).

    The threshold is the quantile of all strengths that errs least on the
    sample, halfway to the next strength.  Without both labels there are no
    pairs, and every document scores at or above the cut.
    """
    good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(poor):
        zeros = np.zeros(len(FEATURES))
        return QualityModel(zeros, zeros + 1, zeros, -1e-9, 1.0)
    mean, scale = features.mean(axis=0), np.maximum(features.std(axis=0), 1e-3)
    x = (features - mean) / scale
    random = np.random.default_rng(0)
    weights = preference_weights(x[random.choice(good, pairs)], x[random.choice(poor, pairs)])
    strengths = x @ weights
    order = np.argsort(strengths, kind="stable")
    ranked, is_good = strengths[order], labels[order] == 1
    # Errors when the lowest i documents are rejected; a cut may not split equal strengths.
    errors = np.concatenate([[0], np.cumsum(is_good)]) + np.concatenate([np.cumsum(~is_good[::-1])[::-1], [0]])
    errors = errors.astype(float)
    errors[1:-1][ranked[1:] == ranked[:-1]] = np.inf
    cut = int(np.argmin(errors))
    low, high = ranked[max(cut - 1, 0)], ranked[min(cut, len(ranked) - 1)]
    return QualityModel(mean, scale, weights, float((low + high) / 2), float(max(strengths.std(), 1e-6)))


def fit(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on at most ``limit`` labelled documents (``labels``: doc_id, quality)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = text_features(batch.column("text"))
            yield pa.record_batch({"label": batch.column("label"), "x": pa.array(list(rows), pa.list_(pa.float64()))})

    sample = labelled_sample(documents.select("doc_id", "text"), labels, "quality", limit)
    table = sample.mapInArrow(features, "label int, x array<double>").toArrow()
    x = np.array(table.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    y = table.column("label").to_numpy()
    order = np.lexsort([*x.T, y])
    return fit_features(x[order], y[order])


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every document; null and empty texts score as texts without content."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(documents: DataFrame, model: QualityModel, cut: float = CUT_SCORE) -> DataFrame:
    """The documents that score at least ``cut``, with all their columns and no shuffle."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= cut))

    return documents.mapInArrow(kept, documents.schema)
