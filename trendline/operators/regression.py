"""Least squares fitted by one Spark aggregate.

Tasks add up products of features; only those sums, as many as pairs of features,
reach the driver."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(rows: DataFrame, features: Sequence[Column], target: Column, ridge: float = 1e-6) -> list[float]:
    """Weights of ``features`` whose weighted sum is nearest to ``target``.

    A small ``ridge`` keeps the solution defined for features that depend on each
    other, and gives zeros when there are no rows.
    """
    n = len(features)
    pairs = [F.sum(features[i] * features[j]) for i in range(n) for j in range(n)]
    sums = rows.agg(*[F.coalesce(c, F.lit(0.0)).alias(f"s{i}") for i, c in enumerate([*pairs, *[F.sum(f * target) for f in features]])]).first()
    products, onto = np.array(sums[:n * n], float).reshape(n, n), np.array(sums[n * n:], float)
    return np.linalg.solve(products + ridge * np.eye(n), onto).tolist()


def weighted_sum(features: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum((f * F.lit(w) for f, w in zip(features, weights)), F.lit(0.0))
