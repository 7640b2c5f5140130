"""Vantage-point search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from tablecraft.llm.nearest import VantageTree, nearest_neighbours, similar_vectors


def brute(ids, vectors, query_id, query, k):
    scores = np.einsum("nd,d->n", vectors, query)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
    return [(int(ids[i]), pytest.approx(float(scores[i]), abs=1e-12)) for i in order]


def grouped(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_generated_embeddings(spark, sf001):
    rows = [r for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect() if r.embedding and any(r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = grouped(similar_vectors(spark, sf001).collect())
    assert got.keys() == {int(i) for i in ids if i % 20 == 0}
    for i, v in zip(ids, vectors, strict=True):
        if i % 20 == 0:
            assert got[i] == brute(ids, vectors, i, v, 20)


def test_tree_is_exact_and_relaxes():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16)) * 3
    vectors = centres[rng.integers(0, 30, 5000)] + rng.normal(size=(5000, 16)) * 0.3
    vectors[1000:1500] = vectors[0]  # many exact ties
    ids = rng.permutation(5000)
    tree, asked = VantageTree(ids, vectors), np.arange(0, 5000, 50)
    exact, _ = tree.search(ids[asked], vectors[asked], 10, 1.0)
    for row, i in zip(exact, asked, strict=True):
        assert row.tolist() == [j for j, _ in brute(ids, vectors, ids[i], vectors[i], 10)]
    loose, _ = tree.search(ids[asked], vectors[asked], 10, 1.1)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, loose, strict=True)]) > 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, None]), (6, [2.0, 1.0]), (7, [2.0, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (6, [2.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert grouped(nearest_neighbours(vectors, vectors, k=3).collect()) == {0: [(6, 2.0), (7, 2.0)], 6: [(7, 5.0), (0, 2.0)], 7: [(6, 5.0), (0, 2.0)]}
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
