"""Does the linear salary model overfit?  Its error on training, held-out and cross-validated rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import recipes
from ..operators.prep import OneHotEncoder
from ..operators.ranking import RANK, global_rank
from ..operators.sums import summed
from ..sources.tables import read_table
from .evaluation import holdout_flag
from .models import PLAYER_LABELS
from .regression import PLAYER_STATS

FOLDS = 10
SPLIT_SEED = 12
TEST_SHARE = 0.2


def _products(groups: int):
    """Sums of all products of 1, y, each x (0 where missing) and each x's missing mark, per group."""

    def sums(x: np.ndarray, y: np.ndarray, group: np.ndarray) -> np.ndarray:
        missing = np.isnan(x)
        rows = np.column_stack([np.ones(len(x)), y, np.where(missing, 0, x), missing])
        return np.array([(rows[group == g].T @ rows[group == g]).ravel() for g in range(groups)])

    return sums


@dataclass(frozen=True)
class LinearFit:
    """Least squares with gaps filled by column means, from sums of products alone.

    `residual` holds what each summed column adds to a row's error, so sums over any other
    rows give the squared error there, without another pass.
    """

    residual: np.ndarray

    @classmethod
    def of(cls, products: np.ndarray) -> LinearFit:
        size = (len(products) - 2) // 2
        total, gaps = products[0, 0], products[0, 2 + size :]
        fill = products[0, 2 : 2 + size] / np.maximum(total - gaps, 1)
        filled = np.zeros((2 + size, len(products)))
        filled[:, : 2 + size] = np.eye(2 + size)
        filled[2:, 2 + size :] = np.diag(fill)
        sums = filled @ products @ filled.T
        mean = sums[0, 1:] / total
        spread = sums[1:, 1:] - total * np.outer(mean, mean)
        scale = np.sqrt(np.maximum(np.diag(spread)[1:], 0) / total)
        scale = np.where(scale > 1e-9, scale, np.inf)  # a constant column explains nothing
        weights = np.linalg.lstsq(spread[1:, 1:] / np.outer(scale, scale), spread[1:, 0] / scale, rcond=None)[0] / scale
        return cls(np.concatenate([[weights @ mean[1:] - mean[0], 1], -weights]) @ filled)

    def quality(self, products: np.ndarray) -> tuple[int, float, float | None]:
        """Rows, root mean squared error and R squared over the rows that were summed."""
        n, error = products[0, 0], max(self.residual @ products @ self.residual, 0)
        deviation = products[1, 1] - products[0, 1] ** 2 / n
        return round(n), float(np.sqrt(error / n)), float(1 - error / deviation) if deviation > 0 else None


def model_quality(players: DataFrame, folds: int = FOLDS) -> DataFrame:
    """One row per evaluation of the linear salary model, all from one pass over the players.

    Folds are runs of neighbouring ids.  The sums of all rows less those of a fold give the
    model of the others, fill values and scales included.
    """
    rows = recipes.player_features(players.where(F.col("salary").isNotNull()))
    onehot = OneHotEncoder.fit(rows, PLAYER_LABELS, drop_first=True)
    columns = PLAYER_STATS + recipes.player_ratio_columns()
    rows = global_rank(onehot.transform(rows), ["player_id"], tie_breaker=False)
    means = rows.agg(F.count("*").alias("n"), F.avg("salary").alias("salary"), *[F.avg(c).alias(c) for c in columns]).first()
    least, more = divmod(means["n"], folds)
    place, border = F.col(RANK) - 1, more * (least + 1)
    fold = F.when(place < border, F.floor(place / (least + 1))).otherwise(more + F.floor((place - border) / max(least, 1)))
    # taking a constant off each column changes no error but keeps the sums small
    near_zero = [F.col(c).cast("double") - F.lit(means[c] or 0.0) for c in ["salary", *columns]]
    group = 2 * fold + holdout_flag("player_id", TEST_SHARE, SPLIT_SEED).cast("int")
    table = rows.select(near_zero[0].alias("y"), group.cast("double").alias("group"), *[c.alias(f"x{i}") for i, c in enumerate(near_zero[1:])], *[F.col(f"`{c}`").cast("double") for c in onehot.output_columns()])
    size = 2 + 2 * (len(table.columns) - 2)
    parts = summed(table, _products(2 * folds), 2 * folds, size * size).reshape(folds, 2, size, size)

    train, test = parts.sum(axis=0)
    held = LinearFit.of(train)
    by_fold = parts.sum(axis=1)
    errors = [LinearFit.of(by_fold.sum(axis=0) - own).quality(own)[1] for own in by_fold if own[0, 0]]
    found = [("train", *held.quality(train)), ("test", *held.quality(test)), ("cross_validation", means["n"], float(np.mean(errors)), None)]
    return players.sparkSession.createDataFrame(found, "evaluation string, rows bigint, rmse double, r2 double")


def salary_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the linear salary model side by side."""
    return model_quality(read_table(spark, data_dir, "players"))
