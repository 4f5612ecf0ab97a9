"""Sparse linear classifiers learned one example at a time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Ftrl:
    """Multinomial logistic regression trained by follow-the-regularised-leader
    with an elastic-net penalty: ``l1`` keeps weights of uninformative features
    at exactly zero, ``l2`` shrinks the others."""

    def __init__(self, features: int, classes: int, rate: float = 0.3, l1: float = 0.3, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((2, features, classes))

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -pull / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = softmax(x @ w)
        error[label] -= 1
        g = x[:, None] * error
        grown = self.n[at] + g * g
        self.z[at] += g - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] = grown


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def some_rows(df: DataFrame, key: str, per_group: int, group: str) -> DataFrame:
    """About ``per_group`` rows of each ``group`` (all, if it has fewer), chosen
    by a hash of ``key``. The groups must be few; nothing but their counts is
    shuffled."""
    sizes = df.groupBy(group).count().collect()
    share = F.lit(0.0)
    for value, n in sizes:
        share = F.when(F.col(group).eqNullSafe(F.lit(value)), min(1.0, per_group / n)).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(1 << 30)) < share * (1 << 30))
