"""A probability model for a yes/no outcome from a few numeric features, fitted and applied on Spark.

Logistic regression by Newton steps (iteratively reweighted least squares). Each step is one
aggregation over the training rows that returns the gradient and the Hessian, a handful of sums for
a handful of features, so the rows never leave the executors; the driver only solves a tiny linear
system. Scoring is a JVM-side projection. When one feature must never lower the probability and the
fit gives it a negative weight, the constrained optimum lies at weight zero, so the model is refitted
without that feature.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIDGE = 1e-6  # keeps the Newton system solvable when the classes separate perfectly


def _standardize(train: DataFrame, features: list[str]) -> tuple[list[float], list[float]]:
    stats = train.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)],
    ).first()
    means = [float(stats[f"m{i}"] or 0.0) for i in range(len(features))]
    scales = [float(stats[f"s{i}"] or 0.0) or 1.0 for i in range(len(features))]
    return means, scales


def fit_logistic(
    train: DataFrame, features: Sequence[str], label: str, *, max_steps: int = 50, tol: float = 1e-9
) -> tuple[float, list[float]]:
    """Intercept and weights (on the original feature scale) of a logistic regression."""
    features = list(features)
    means, scales = _standardize(train, features)
    xs = [F.lit(1.0)] + [(F.col(c) - m) / s for c, m, s in zip(features, means, scales)]
    k = len(xs)
    beta = np.zeros(k)
    for _ in range(max_steps):
        eta = sum((F.lit(float(b)) * x for b, x in zip(beta, xs)), F.lit(0.0))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = p * (F.lit(1.0) - p)
        r = F.col(label) - p
        sums = train.agg(
            *[F.sum(r * xs[i]).alias(f"g{i}") for i in range(k)],
            *[F.sum(w * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)],
        ).first()
        grad = np.array([sums[f"g{i}"] or 0.0 for i in range(k)]) - _RIDGE * beta
        hess = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                hess[i, j] = hess[j, i] = sums[f"h{i}_{j}"] or 0.0
        step = np.linalg.solve(hess + _RIDGE * np.eye(k), grad)
        beta = beta + step
        if float(np.max(np.abs(step))) < tol:
            break
    weights = [beta[i + 1] / scales[i] for i in range(len(features))]
    intercept = beta[0] - sum(w * m for w, m in zip(weights, means))
    return float(intercept), [float(w) for w in weights]


def probability(intercept: float, weights: Sequence[float], features: Sequence[str]) -> Column:
    """The fitted model as a column expression."""
    eta = sum((F.lit(w) * F.col(c) for w, c in zip(weights, features)), F.lit(intercept))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def fit_and_score(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    *,
    trainable: Column,
    scorable: Column | None = None,
    increasing: str | None = None,
    output: str = "p_yes",
) -> DataFrame:
    """Fit on rows where ``trainable`` holds and add ``output``, the probability of ``label``.

    Rows outside ``scorable`` (by default, the trainable rows) get a null probability. If
    ``increasing`` names a feature, the fitted probability never falls as that feature rises.
    """
    features = list(features)
    train = df.where(trainable).select(*features, label.cast("double").alias("_label")).checkpoint()
    intercept, weights = fit_logistic(train, features, "_label")
    if increasing is not None:
        k = features.index(increasing)
        if weights[k] < 0:
            rest = [c for c in features if c != increasing]
            b0, w_rest = fit_logistic(train, rest, "_label") if rest else (intercept, [])
            intercept, weights = b0, [0.0 if c == increasing else w_rest[rest.index(c)] for c in features]
    mask = trainable if scorable is None else scorable
    return df.withColumn(output, F.when(mask, probability(intercept, weights, features)))
