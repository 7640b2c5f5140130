import numpy as np
import pytest

from tablecraft.operators.kmeans import best_fits
from tablecraft.plans import clustering


def plain_inertia(x, k, seed):
    """K-means++ and Lloyd's steps over all rows in one process."""
    rng = np.random.default_rng(seed)
    centres = x[[rng.integers(len(x))]]
    while len(centres) < k:
        d2 = ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, x[rng.choice(len(x), p=d2 / d2.sum())]])
    for _ in range(100):
        near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([x[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(k)])
    return ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


def test_area_inertia_is_near_the_best_of_ten_runs(spark, sf001):
    found = {r["k"]: r["inertia"] for r in clustering.area_elbow_search(spark, sf001).collect()}
    areas = clustering.read_table(spark, sf001, "area_indicators").select(*clustering.AREA_INDICATORS).toPandas().to_numpy(float)
    x = (areas - areas.mean(axis=0)) / areas.std(axis=0)
    assert sorted(found) == list(range(2, 20))
    for k in found:
        assert found[k] <= 1.02 * min(plain_inertia(x, k, seed) for seed in range(10)), k


def test_more_centres_than_distinct_points(spark):
    rows = [(0.0, 0.0)] * 6 + [(4.0, 0.0)] * 3 + [(None, 1.0)]
    fits = best_fits(spark.createDataFrame(rows, "a double, b double"), ["a", "b"], [1, 2, 5], [1, 2])
    assert {k: len(f.centres) for k, f in fits.items()} == {1: 1, 2: 2, 5: 5}
    assert fits[1].inertia == pytest.approx(32.0)
    assert fits[2].inertia == pytest.approx(0.0) and fits[5].inertia == pytest.approx(0.0)


def test_empty_table(spark):
    assert best_fits(spark.createDataFrame([], "a double"), ["a"], [2], [1]) == {}
