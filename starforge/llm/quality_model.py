"""A text-quality classifier learnt from trusted positives and unlabelled text.

No text is taken as a negative example. The risk of calling unlabelled text bad
is corrected by what the positives, at their estimated share, contribute to it;
the corrected part is kept from falling below zero, so the model can't gain by
fitting single unlabelled texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most texts of either kind that a model is fitted on, those with the lowest hashes of their ids.
SAMPLE_ROWS = 10_000
_MARKS = np.frombuffer(string.punctuation.encode(), np.uint8)


def text_features(text: str | None) -> np.ndarray:
    """Figures of a whole text: how often each mark occurs, letter case, word and line lengths, and repetition."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) if data else np.zeros(256)
    words = data.split()
    n, visible = max(1, len(words)), max(1, counts[33:].sum())
    shape = [
        counts[65:91].sum() / visible,
        counts[48:58].sum() / visible,
        counts[128:].sum() / visible,
        counts[10] / n,
        np.log1p(len(words)),
        visible / n / 10,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / n,
        float(not words),
    ]
    return np.concatenate([np.sqrt(counts[_MARKS] / visible), shape])


@dataclass
class QualityModel:
    """A linear model over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 for bad texts to 1 for good ones."""
        return 1 / (1 + np.exp(-_with_bias(features, self.mean, self.scale) @ self.weights))


def _with_bias(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.hstack([np.clip((features - mean) / scale, -8, 8), np.ones((len(features), 1))])


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02, shrink: float = 1e-3
) -> QualityModel:
    """Minimise the non-negative unbiased risk; ``prior`` is the share of positives in unlabelled text.

    The loss is the score given to the wrong class. As it is bounded, a few texts
    far from the boundary don't hide the small risk that the bad ones make up.
    """
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = _with_bias(positive, mean, scale), _with_bias(unlabelled, mean, scale)
    weights, momentum, spread = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        on_p, on_u = 1 / (1 + np.exp(-p @ weights)), 1 / (1 + np.exp(-u @ weights))
        slope_p = prior * (p.T @ (on_p * (1 - on_p))) / len(p)
        as_good, as_bad = -slope_p, u.T @ (on_u * (1 - on_u)) / len(u) - slope_p
        bad_risk = on_u.mean() - prior * on_p.mean()
        # Below zero the negative part has been overfitted: step back from it alone.
        gradient = (as_good + as_bad if bad_risk >= 0 else -as_bad) + shrink * weights
        momentum, spread = 0.9 * momentum + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        weights = weights - rate * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 300, margin: float = 0.01) -> float:
    """The share of positives in unlabelled text, from these two alone.

    A model learns to tell positives from unlabelled text on one half of each.
    On the other half, any part of the scores' range holds at least the prior's
    share of what it holds of the positives, and only as much where there is no
    bad text. The top range with the lowest ratio therefore gives the prior;
    ``margin`` is the chance that sampling error misleads the choice of it.
    """
    if min(len(positive), len(unlabelled)) < 4:
        return 0.5
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = _with_bias(positive, mean, scale), _with_bias(unlabelled, mean, scale)
    weights = np.zeros(p.shape[1])
    for _ in range(steps):
        on_p, on_u = 1 / (1 + np.exp(-p[::2] @ weights)), 1 / (1 + np.exp(-u[::2] @ weights))
        weights += 0.5 * (p[::2].T @ (1 - on_p) / len(on_p) - u[::2].T @ on_u / len(on_u)) / 2 - 5e-4 * weights
    at_p, at_u = np.sort(p[1::2] @ weights), np.sort(u[1::2] @ weights)
    share_p, share_u = (1 - np.searchsorted(at, at_p) / len(at) for at in (at_p, at_u))
    error = sum(np.sqrt(np.log(4 / margin) / 2 / len(at)) for at in (at_p, at_u))
    best = np.argmin((share_u + error) / share_p)
    return float(np.clip(share_u[best] / share_p[best], 0.01, 0.99))


def _features_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Features of the texts with the given ids, one text for each id in order of the ids' hashes."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "features"])

    source = docs.join(F.broadcast(ids), id_col, "left_semi").select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described_rows = source.mapInArrow(described, f"id {source.schema['id'].dataType.simpleString()}, features array<double>")
    # Rows that share an id are reduced to one before anything reaches the driver.
    single = described_rows.groupBy("id").agg(F.min("features").alias("features")).orderBy(F.xxhash64("id"), "id")
    rows = single.select("features").toArrow()["features"].to_pylist()
    return np.array(rows, float).reshape(len(rows), len(text_features("")))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model on at most ``sample_rows`` texts labelled 1 and as many texts of any kind.

    ``docs`` and ``labels`` are the rows that may be learnt from. Other labels
    than 1 are not used: the share of good text is estimated from the two
    samples. These follow from the ids alone; of rows that share an id, one
    counts. Without any positive text, every text scores one half.
    """
    lowest = lambda rows: rows.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
    # Both lists of ids are bounded by sample_rows.
    positive = _features_of(docs, lowest(labels.where(F.col(label_col) == 1)), id_col, text_col)
    unlabelled = _features_of(docs, lowest(docs), id_col, text_col)
    if not len(positive) or not len(unlabelled):
        width = len(text_features(""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1))
    return fit_positive_unlabelled(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row from its whole text alone; a NULL text counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(text.as_py()) for text in batch.column(1)]).reshape(batch.num_rows, -1)
            scores = model.score(features) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(scored, f"id {source.schema['id'].dataType.simpleString()}, score double")
