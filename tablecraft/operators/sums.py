"""Sums of arrays over all rows of a table: numpy within a task, Spark between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(rows: DataFrame, sums: Callable[..., np.ndarray], groups: int, size: int) -> np.ndarray:
    """Add up one array per group over all rows; `sums(x, y, fold)` gives those of a batch.

    The first column of `rows` is passed on as y, the second as fold and the rest as x; a
    null becomes NaN.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((groups, size))
        for batch in batches:
            data = batch.to_numpy(float)
            total += sums(data[:, 2:], data[:, 0], data[:, 1])
        yield pd.DataFrame({"place": np.arange(groups * size), "value": total.ravel()})

    found = rows.mapInPandas(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(groups * size)
    out[found["place"]] = found["value"]
    return out.reshape(groups, size)
