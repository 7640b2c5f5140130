"""Logistic regression by Newton steps on sums that Spark adds up.

Several models can be fitted in the same passes, each with one fold of the rows left out,
so cross-validation costs as many passes over the table as a single fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sums import summed

MAX_STEPS = 60
TOLERANCE = 1e-8


@dataclass(frozen=True)
class LogisticModel:
    """Weights of `(x - centre) / scale` for each feature, and the intercept."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    centre: tuple[float, ...]
    scale: tuple[float, ...]

    def probability(self) -> Column:
        total = F.lit(self.intercept)
        for name, weight, centre, scale in zip(self.features, self.weights, self.centre, self.scale, strict=True):
            total += (F.col(name).cast("double") - F.lit(centre)) * F.lit(weight / scale)
        return 1 / (1 + F.exp(-total))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """One row per feature, and one named `intercept`, to be kept for later scoring."""
        rows = [("intercept", self.intercept, 0.0, 1.0), *zip(self.features, self.weights, self.centre, self.scale, strict=True)]
        return spark.createDataFrame(rows, "feature string, weight double, centre double, scale double")

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        rows = {r.feature: r for r in table.collect()}
        intercept = rows.pop("intercept").weight
        columns = ([getattr(r, c) for r in rows.values()] for c in ("weight", "centre", "scale"))
        weights, centre, scale = map(tuple, columns)
        return cls(tuple(rows), weights, intercept, centre, scale)


def _moments(folds: Sequence[int]):
    def sums(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
        used = np.array([fold != left_out for left_out in folds], float)
        return np.column_stack([used.sum(axis=1), used @ x, used @ (x * x)])

    return sums


def _newton_sums(points: np.ndarray, folds: Sequence[int], centre: np.ndarray, scale: np.ndarray):
    """Loss, gradient and Hessian of each model at its point, over the rows it may see."""

    def sums(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
        out = []
        for point, left_out, mean, spread in zip(points, folds, centre, scale, strict=True):
            used = fold != left_out
            z = np.column_stack([np.ones(used.sum()), (x[used] - mean) / spread])
            value, label = z @ point, y[used]
            p = 1 / (1 + np.exp(-value))
            loss = np.logaddexp(0, value).sum() - label @ value
            out.append(np.concatenate([[loss], z.T @ (p - label), ((z * (p * (1 - p))[:, None]).T @ z).ravel()]))
        return np.array(out)

    return sums


def fit_logistic(
    rows: DataFrame, features: Sequence[str], label: str, fold: str | None = None, left_out: Sequence[int] = (-1,),
    penalty: float = 1.0, standardize: bool = False,
) -> list[LogisticModel]:
    """Fit one model per entry of `left_out`, each without the rows of that fold.

    A model minimises the summed log loss plus half of `penalty` times the sum of squared
    coefficients, intercept included.  With `standardize`, features are first centred and
    scaled by their mean and deviation over the rows that the model may see.  `rows` is
    read once per step, so it should be materialised.
    """
    size, models = len(features), len(left_out)
    data = rows.select(F.col(label).cast("double"), (F.col(fold) if fold else F.lit(0)).cast("double"), *[F.col(c).cast("double") for c in features])
    data = data.toDF("label", "fold", *[f"x{i}" for i in range(size)])
    centre, scale = np.zeros((models, size)), np.ones((models, size))
    if standardize:
        moments = summed(data, _moments(left_out), models, 2 * size + 1)
        number = np.maximum(moments[:, :1], 1)
        centre = moments[:, 1 : size + 1] / number
        spread = np.sqrt(np.maximum(moments[:, size + 1 :] / number - centre**2, 0))
        scale = np.where(spread > 1e-9, spread, 1.0)

    best = np.zeros((models, size + 1))
    lowest = np.full(models, np.inf)
    points, steps = best.copy(), np.zeros_like(best)
    for _ in range(MAX_STEPS):
        sums = summed(data, _newton_sums(points, left_out, centre, scale), models, 1 + (size + 1) + (size + 1) ** 2)
        for m, (loss, *rest) in enumerate(sums):
            loss += penalty / 2 * points[m] @ points[m]
            if loss <= lowest[m] + 1e-9 * abs(loss):
                best[m], lowest[m] = points[m], loss
                gradient = np.array(rest[: size + 1]) + penalty * points[m]
                hessian = np.array(rest[size + 1 :]).reshape(size + 1, size + 1) + penalty * np.eye(size + 1)
                steps[m] = -np.linalg.solve(hessian, gradient)
            else:  # the step went too far
                steps[m] /= 2
            points[m] = best[m] + steps[m]
        if np.abs(steps).max() < TOLERANCE:
            break
    return [
        LogisticModel(tuple(features), tuple(w[1:].tolist()), float(w[0]), tuple(c.tolist()), tuple(s.tolist()))
        for w, c, s in zip(best, centre, scale, strict=True)
    ]
