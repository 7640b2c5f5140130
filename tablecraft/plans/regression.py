"""Linear salary models solved from aggregated sufficient statistics.

One Spark aggregate computes the moments that least squares needs (counts,
sums and the cross-product matrix of the standardised features); the small
p x p problem is then solved exactly on the driver.  Nothing proportional to
the number of rows reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Player statistics used as salary features, in table order.
PLAYER_STATS = [
    "atbat", "hits", "hmrun", "runs", "rbi", "walks", "years", "catbat", "chits", "chmrun", "cruns", "crbi",
    "cwalks", "putouts", "assists", "errors",
]
DESCENT_RATE = 0.001
DESCENT_STEPS = 10_000
DESCENT_START = 0.001


def standardized(df: DataFrame, cols) -> DataFrame:
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (F.col(c).cast("double") - F.lit(row[f"m_{c}"])) / F.lit(s if s else 1.0)
    return df.withColumns(out)


def _gram_partials(features, label):
    def run(batches):
        p = len(features)
        n, sy = 0.0, 0.0
        sx, xy, xx = np.zeros(p), np.zeros(p), np.zeros((p, p))
        for pdf in batches:
            x = pdf[list(features)].to_numpy(float)
            y = pdf[label].to_numpy(float)
            n += len(y)
            sy += float(y.sum())
            sx += x.sum(axis=0)
            xy += x.T @ y
            xx += x.T @ x
        yield pd.DataFrame({"n": [n], "sy": [sy], "sx": [sx.tolist()], "xy": [xy.tolist()], "xx": [xx.ravel().tolist()]})

    return run


def gram_statistics(df: DataFrame, features, label: str):
    """n, feature means, label mean, centred X'X and X'y.

    Each partition folds its rows into p x p sums with numpy; only one small
    row per partition comes back, so the cost does not grow with p^2 aggregate
    expressions.
    """
    p = len(features)
    parts = df.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double")).mapInPandas(
        _gram_partials(list(features), label), "n double, sy double, sx array<double>, xy array<double>, xx array<double>"
    ).collect()
    n = sum(r["n"] for r in parts)
    sy = sum(r["sy"] for r in parts)
    sx = np.sum([np.array(r["sx"]) for r in parts], axis=0)
    xy = np.sum([np.array(r["xy"]) for r in parts], axis=0)
    xx = np.sum([np.array(r["xx"]).reshape(p, p) for r in parts], axis=0)
    mx = sx / n
    my = sy / n
    gc = xx - n * np.outer(mx, mx)
    cy = xy - n * mx * my
    return n, mx, my, gc, cy


def ridge(n, mx, my, gc, cy, alpha: float):
    """argmin sum (y - b - xw)^2 + alpha |w|^2 (intercept unpenalised)."""
    w = np.linalg.solve(gc + alpha * np.eye(len(mx)), cy)
    return my - mx @ w, w


def coordinate_descent(n, mx, my, gc, cy, l1: float, l2: float, tol: float = 1e-14, max_sweeps: int = 100_000):
    """argmin (1/2n) sum (y - b - xw)^2 + l1 |w|_1 + l2 |w|^2 on the covariance form."""
    p = len(mx)
    g = gc / n
    c = cy / n
    w = np.zeros(p)
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = math.copysign(max(abs(rho) - l1, 0.0), rho) / (g[j, j] + 2.0 * l2)
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol * max(1.0, float(np.max(np.abs(w)))):
            break
    return my - mx @ w, w


def penalized_fits(df: DataFrame, features, label: str) -> DataFrame:
    data = standardized(df.where(F.col(label).isNotNull()), features)
    n, mx, my, gc, cy = gram_statistics(data, features, label)
    fits = {
        "ridge": ridge(n, mx, my, gc, cy, 1.0),
        "lasso": coordinate_descent(n, mx, my, gc, cy, 1.0, 0.0),
        "elastic_net": coordinate_descent(n, mx, my, gc, cy, 0.5, 0.25),
    }
    rows = []
    for name, (b, w) in fits.items():
        rows.append((name, "intercept", float(b)))
        rows.extend((name, f, float(v)) for f, v in zip(features, w))
    return df.sparkSession.createDataFrame(rows, "model string, term string, value double")


def penalized_salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return penalized_fits(read_table(spark, data_dir, "players"), PLAYER_STATS, "salary")


def gradient_descent_path(df: DataFrame, x: str, y: str, rate=DESCENT_RATE, steps=DESCENT_STEPS, start=DESCENT_START) -> DataFrame:
    """Every step of full-batch descent for y ~ b + w x, as a Spark range.

    Each step is the affine map theta <- A theta + c with A = I - rate * M,
    M = [[1, mean x], [mean x, mean x^2]], c = rate * [mean y, mean xy], so
    step k is theta_k = theta* + A^k (theta_0 - theta*), with A^k from the
    eigen-decomposition of the symmetric 2 x 2 matrix.  The data enter only
    through six means computed by one aggregate.
    """
    spark = df.sparkSession
    row = df.agg(
        F.avg(x).alias("mx"), F.avg(F.col(x) * F.col(x)).alias("mxx"), F.avg(y).alias("my"),
        F.avg(F.col(x) * F.col(y)).alias("mxy"), F.avg(F.col(y) * F.col(y)).alias("myy"),
    ).first()
    mx, mxx, my, mxy, myy = (float(row[k]) for k in ["mx", "mxx", "my", "mxy", "myy"])
    m = np.array([[1.0, mx], [mx, mxx]])
    star = np.linalg.solve(m, np.array([my, mxy]))
    lam, vec = np.linalg.eigh(np.eye(2) - rate * m)
    d0 = vec.T @ (np.array([start, start]) - star)
    k = F.col("id").cast("double")
    p1 = F.pow(F.lit(float(lam[0])), k) * F.lit(float(d0[0]))
    p2 = F.pow(F.lit(float(lam[1])), k) * F.lit(float(d0[1]))
    b = F.lit(float(star[0])) + F.lit(float(vec[0, 0])) * p1 + F.lit(float(vec[0, 1])) * p2
    w = F.lit(float(star[1])) + F.lit(float(vec[1, 0])) * p1 + F.lit(float(vec[1, 1])) * p2
    path = spark.range(1, steps + 1).select(F.col("id"), b.alias("b"), w.alias("w"))
    mse = (
        F.col("b") * F.col("b") + 2 * F.col("b") * F.col("w") * mx + F.col("w") * F.col("w") * mxx
        - 2 * F.col("b") * my - 2 * F.col("w") * mxy + myy
    )
    return path.select(F.col("id").cast("int").alias("iteration"), "b", "w", mse.alias("mse"))


def salary_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    players = read_table(spark, data_dir, "players").where(F.col("salary").isNotNull())
    return gradient_descent_path(standardized(players, ["chits"]), "chits", "salary")


# Reference SQL (DuckDB): the descent as a literal recursion.
SALARY_GRADIENT_DESCENT_SQL = """
WITH RECURSIVE p AS (SELECT salary AS y, chits::DOUBLE AS c FROM players WHERE salary IS NOT NULL),
s AS (SELECT avg(c) AS m, stddev_pop(c) AS sd FROM p),
d AS (SELECT y, (c - m) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS x FROM p, s),
st AS (SELECT avg(x) AS mx, avg(x * x) AS mxx, avg(y) AS my, avg(x * y) AS mxy, avg(y * y) AS myy FROM d),
g(iteration, b, w) AS (
  SELECT 0, 0.001::DOUBLE, 0.001::DOUBLE
  UNION ALL
  SELECT iteration + 1, b - 0.001 * (b + w * mx - my), w - 0.001 * (b * mx + w * mxx - mxy) FROM g, st WHERE iteration < 10000
)
SELECT CAST(iteration AS INTEGER) AS iteration, b, w, b * b + 2 * b * w * mx + w * w * mxx - 2 * b * my - 2 * w * mxy + myy AS mse
FROM g, st WHERE iteration >= 1
"""
