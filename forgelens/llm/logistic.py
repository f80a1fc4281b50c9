"""A small logistic regression: fitted on a bounded sample, applied as a column."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, order: Column, many: int, *ties: str) -> DataFrame:
    """At most ``many`` rows, those with the smallest 64-bit hash ``order``.

    If there are more, a threshold on the hash first leaves about as many as are wanted, so
    that no task has to sort them all.
    """
    total = rows.count()
    if total > many:
        share = min(1.0, (many + 10 * many**0.5) / total)
        rows = rows.filter(order <= min(2**63 - 1, int(share * 2.0**64) - 2**63))
    return rows.orderBy(order, *ties).limit(many)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last one is the intercept."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.c_[(x - mean) / spread, np.ones(len(x))]
    w, ridge = np.zeros(z.shape[1]), penalty * np.r_[np.ones(x.shape[1]), 1e-6]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return np.r_[w[:-1] / spread, w[-1] - (w[:-1] * mean / spread).sum()]


def logistic(features: str, weights: np.ndarray) -> Column:
    """The fitted chance for an array column of features."""
    linear = F.lit(float(weights[-1]))
    for i, weight in enumerate(weights[:-1].tolist()):
        linear = linear + F.col(features)[i] * weight
    return 1 / (1 + F.exp(-linear))
