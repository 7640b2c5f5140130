"""K-means for many (k, seed) settings at once: one Spark pass per Lloyd iteration.

An elbow search needs a fit for every k and several seeds.  Fitting them one
after another costs one Spark job per iteration per setting.  Here every
setting's centres travel with the task closure; each partition assigns its
points to the nearest centre of every setting with numpy, and Spark adds up
the sums, counts and costs (k x (d + 1) + 1 numbers per setting).

Seeding is k-means|| over all rows: a few passes pick points with a chance that
grows with their distance from those picked before.  Only these candidates, about
`ROUNDS` x twice the largest k for each seed at any table size, reach the driver,
which thins them to k weighted centres.  Final labels are a JVM-side argmin expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sums import summed

ROUNDS = 3
SEARCH_GAIN = 1e-3
FINAL_GAIN = 1e-6


@dataclass(frozen=True)
class KMeansFit:
    k: int
    seed: int
    centres: np.ndarray
    inertia: float


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    cross = np.sum(x * x, axis=1)[:, None] - 2.0 * x @ centres.T + np.sum(centres * centres, axis=1)
    return np.maximum(cross, 0.0)


def _assigned(points: DataFrame, cols: Sequence[str], centre_sets: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each set of centres: the points of each centre, their sums, and the cost of all."""

    def sums(x: np.ndarray, *_: np.ndarray) -> np.ndarray:
        found = []
        for centres in centre_sets:
            d2 = _squared_distances(x, centres)
            nearest = (np.argmin(d2, axis=1)[:, None] == np.arange(len(centres))).astype(float)
            found += [nearest.sum(axis=0), (nearest.T @ x).ravel(), [d2.min(axis=1).sum()]]
        return np.concatenate(found)[None]

    size = sum(c.size + len(c) + 1 for c in centre_sets)
    rows = points.select(F.lit(0).alias("y"), F.lit(0).alias("fold"), *cols)
    total, at, out = summed(rows, sums, 1, size)[0], 0, []
    for c in centre_sets:
        counts, moved, cost = np.split(total[at : at + c.size + len(c) + 1], [len(c), len(c) + c.size])
        out.append((counts, moved.reshape(c.shape), float(cost[0])))
        at += c.size + len(c) + 1
    return out


def _candidates(points: DataFrame, cols: Sequence[str], seeds: Sequence[int], wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Possible centres of each seed and the number of points next to each."""
    (n, total, _), = _assigned(points, cols, [np.zeros((1, len(cols)))])
    found = [total / n[0]] * len(seeds)
    for turn in range(ROUNDS):
        costs = [cost for _, _, cost in _assigned(points, cols, found)]

        def pick(batches: Iterator[pd.DataFrame], found=found, costs=costs, turn=turn) -> Iterator[pd.DataFrame]:
            chances = [np.random.default_rng([seed, turn, TaskContext.get().partitionId()]) for seed in seeds]
            for batch in batches:
                x = batch.to_numpy(float)
                for place, centres in enumerate(found):
                    d2 = _squared_distances(x, centres).min(axis=1)
                    picked = x[chances[place].random(len(x)) * costs[place] < wanted * d2]
                    yield pd.DataFrame({"place": [place] * len(picked), "point": pd.Series(picked.tolist(), dtype=object)})

        more = points.select(*cols).mapInPandas(pick, "place int, point array<double>").toPandas()
        found = [np.vstack([c, *more["point"][more["place"] == place]]) for place, c in enumerate(found)]
    return [(c, counts) for c, (counts, _, _) in zip(found, _assigned(points, cols, found))]


def _thinned(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k centres of the weighted candidates: k-means++, then a few Lloyd steps."""
    centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centres) < k:
        chance = weights * _squared_distances(points, centres).min(axis=1)
        chance = chance if chance.sum() > 0 else weights  # fewer distinct points than centres
        centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
    for _ in range(20):
        shares = (np.argmin(_squared_distances(points, centres), axis=1)[:, None] == np.arange(k)) * weights[:, None]
        centres = _moved(centres, shares.sum(axis=0), shares.T @ points)
    return centres


def _moved(centres: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centre at the mean of its points; one without points stays."""
    return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1e-300)[:, None], centres)


def _settled(points: DataFrame, cols: Sequence[str], fits: list[KMeansFit], gain: float, max_iter: int) -> list[KMeansFit]:
    """Move the centres of each fit until a step lowers its inertia by less than the share `gain`."""
    fits, active = list(fits), list(range(len(fits)))
    for _ in range(max_iter):
        steps = _assigned(points, cols, [fits[i].centres for i in active])
        still = []
        for i, (counts, sums, cost) in zip(active, steps):
            old = fits[i]
            if old.inertia - cost > gain * cost:
                fits[i] = KMeansFit(old.k, old.seed, _moved(old.centres, counts, sums), cost)
                still.append(i)
            else:
                fits[i] = KMeansFit(old.k, old.seed, old.centres, cost)
        active = still
        if not active:
            return fits
    costs = _assigned(points, cols, [f.centres for f in fits])
    return [KMeansFit(f.k, f.seed, f.centres, cost) for f, (_, _, cost) in zip(fits, costs)]


def best_fits(points: DataFrame, cols: Sequence[str], ks: Sequence[int], seeds: Sequence[int], max_iter: int = 100) -> dict[int, KMeansFit]:
    """The fit of lowest inertia for every k; ``points`` should be cached or materialised.

    All seeds run until they gain little, then the best of each k runs to its end.  Rows
    with a missing value take no part.  With fewer distinct points than k, some centres
    coincide.  An empty table has no fits.
    """
    points = points.select(*cols).dropna()
    if points.isEmpty():
        return {}
    drawn = _candidates(points, cols, seeds, 2 * max(ks))
    starts = [
        KMeansFit(k, seed, _thinned(*candidates, k, np.random.default_rng([k, seed])), float("inf"))
        for k in ks for seed, candidates in zip(seeds, drawn)
    ]
    best: dict[int, KMeansFit] = {}
    for fit in _settled(points, cols, starts, SEARCH_GAIN, max_iter):
        if fit.k not in best or fit.inertia < best[fit.k].inertia:
            best[fit.k] = fit
    restarted = [KMeansFit(f.k, f.seed, f.centres, float("inf")) for f in best.values()]
    return {fit.k: fit for fit in _settled(points, cols, restarted, FINAL_GAIN, max_iter)}


def nearest_centre(cols: Sequence[str], centres: np.ndarray) -> Column:
    """1-based index of the nearest centre (first on ties), as a JVM-side expression."""
    dists = []
    for c in centres:
        d = F.lit(0.0)
        for j, name in enumerate(cols):
            diff = F.col(name) - F.lit(float(c[j]))
            d = d + diff * diff
        dists.append(d)
    arr = F.array(*dists)
    return F.array_position(arr, F.array_min(arr)).cast("int")
