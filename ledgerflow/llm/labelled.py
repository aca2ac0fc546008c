"""Bounded samples of labelled rows, and small numpy training helpers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """All rows if there are at most ``limit``, else about that many, chosen by a hash of ``key``."""
    n = rows.count()
    if n <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * limit / n))


def fold(folds: int, key: str = "doc_id") -> Column:
    """The row's fold: the CRC-32 of the key as text, modulo ``folds``. A row without a key is in fold 0."""
    return F.coalesce(F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % folds, F.lit(0))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class Adam:
    """Adaptive gradient steps for a list of parameter arrays, in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.999 ** self.steps)) + 1e-8)


def calibration(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns raw scores into probabilities of label 1.

    With ``counts``, each score stands for that many equal ones.
    """
    share = np.full(len(scores), 1 / len(scores)) if counts is None else counts / counts.sum()
    centre = (share * scores).sum()
    scale = np.sqrt((share * (scores - centre) ** 2).sum()) or 1.0
    x, line = (scores - centre) / scale, np.array([1.0, 0.0])
    optimiser = Adam([line], 0.05)
    for _ in range(400):
        error = share * (sigmoid(line[0] * x + line[1]) - labels)
        optimiser.step([np.array([(error * x).sum() + 1e-3 * line[0], error.sum()])])
    return float(line[0] / scale), float(line[1] - line[0] * centre / scale)
