"""Small helpers for classifiers that learn from a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo folds. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, label: str, rows: int) -> DataFrame:
    """About rows rows of each value of label (all, if it has fewer), the same ones on each run.

    Rows are taken by a hash of doc_id, so the sample needs one count per label and no sort.
    """
    counts = df.groupBy(label).count().collect()
    if not counts:
        return df
    part = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    share = F.coalesce(*[F.when(F.col(label).eqNullSafe(F.lit(r[label])), F.lit(min(1.0, rows / r["count"]))) for r in counts])
    return df.where(part < share)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, ridge: float = 0.01) -> np.ndarray:
    """Coefficients of a logistic regression, the intercept last, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.ones(len(x)) if weights is None else weights
    found = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ found)
        slope = x.T @ (w * (p - labels)) + ridge * found
        bend = (x * (w * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(found))
        step = np.linalg.solve(bend, slope)
        found -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return found
