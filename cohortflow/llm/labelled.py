"""Learn from a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows ``(doc_id, label)`` at most, chosen by a hash of ``doc_id``; rows without an id
    or label are left out."""
    rows = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    rows = rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic model, the intercept first; Newton's method with a small ridge.  Without rows
    of both classes, only the intercept says which class is likelier."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    if len(set(y.tolist())) < 2:
        weights[0] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return weights
    keep = np.full(x.shape[1], ridge)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (y - p) - keep * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(keep), gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
