"""Nearest neighbours by largest inner product, with vantage-point trees per shard.

One more coordinate makes all vectors of a shard equally long, which turns the
largest inner product into the smallest distance.  Each shard's tree splits points by
their distance to a vantage point.  A branch is skipped if the triangle inequality
rules out a closer point there, with the margin multiplied by `relaxation`: 1 gives
exact results, more skips more.  Blocks of queries visit all shards, and each shard
returns its best few.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.batches import read_table, stored

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
LEAF = 64


class VantageTree:
    """Points in tree order, with a vantage point and a radius for each inner node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = np.einsum("nd,nd->n", vectors, vectors)
        self.longest = math.sqrt(squares.max())
        raised = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        order, self.nodes = np.arange(len(ids)), {}
        todo = [(0, len(ids))]
        while todo:
            low, high = todo.pop()
            if high - low <= LEAF:
                continue
            own = order[low:high]
            vantage = own[len(own) // 2]
            far = np.linalg.norm(raised[own] - raised[vantage], axis=1)
            middle = len(own) // 2
            halves = np.argpartition(far, middle)
            order[low:high] = own[halves]
            self.nodes[low, high] = vectors[vantage], float(far[halves[middle]]), low + middle
            todo += [(low, low + middle), (low + middle, high)]
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of each query's best k, in order; unused places have a score of -inf."""
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        # the order of a query's products doesn't depend on its length, distances are tightest at the shard's own
        stretch = self.longest / np.linalg.norm(queries, axis=1)
        home = np.zeros(len(queries), np.int64)
        for going_home in (True, False):  # first each query's own leaf, which gives a bound, then all others within reach
            todo = [(0, len(self.ids), np.arange(len(queries)))]
            while todo:
                low, high, active = todo.pop()
                if not len(active):
                    continue
                if (low, high) not in self.nodes:
                    if going_home:
                        home[active] = low
                    self._compare(low, high, active if going_home else active[home[active] != low], query_ids, queries)
                    continue
                vantage, radius, middle = self.nodes[low, high]
                away = self._distance(queries[active] @ vantage, stretch[active]) - radius
                reach = 0 if going_home else self._distance(self.best[active, -1], stretch[active]) + 1e-6 * self.longest
                todo += [(low, middle, active[away * relaxation < reach]), (middle, high, active[away * relaxation >= -reach])]
        return self.found, self.best

    def _distance(self, products: np.ndarray, stretch: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.longest * self.longest - 2 * products * stretch, 0))

    def _compare(self, low: int, high: int, active: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> None:
        """Put a leaf's points among the best of the given queries."""
        leaf = self.vectors[low:high]
        rough = queries[active] @ leaf.T
        rows = active[(rough >= self.best[active, -1:] - 1e-9 * (1 + np.abs(rough))).any(axis=1)]
        # einsum adds up each product in the same order, so equal vectors tie exactly
        scores = np.einsum("qd,nd->qn", queries[rows], leaf)
        ids = np.broadcast_to(self.ids[low:high], scores.shape)
        scores[ids == query_ids[rows, None]] = -np.inf
        scores, ids = np.hstack([self.best[rows], scores]), np.hstack([self.found[rows], ids])
        ids[np.isneginf(scores)] = np.iinfo(np.int64).max
        first = np.lexsort((ids, -scores), axis=1)[:, : self.best.shape[1]]
        self.best[rows], self.found[rows] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, relaxation: float = 1.0) -> DataFrame:
    """The k rows of `vectors` with the largest inner product for each row of `queries`.

    Both have `vec_id` and `vector` (array<double>).  Returns query_id, `rank` from 1,
    vec_id and `score`; ties go to the smaller vec_id.  A row is never its own
    neighbour.  Vectors that are null, zero, or hold null or non-finite components take
    no part; only vectors of the same length are compared; of rows that share an id, the
    smallest vector counts.
    """
    usable = vectors, queries = [
        t.where("vector is not null and vec_id is not null")
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
        for t in (vectors, queries)
    ]
    vectors, queries = [stored(t.withColumn("width", F.size("vector"))) for t in usable]
    shards, blocks = math.ceil(vectors.count() / SHARD_VECTORS), math.ceil(queries.count() / BLOCK_QUERIES)

    def build(table: pa.Table) -> pa.Table:
        tree = VantageTree(table.column("vec_id").to_numpy(), np.stack(table.column("vector").to_numpy()))
        return pa.table({"width": table.column("width").slice(0, 1), "tree": pa.array([pickle.dumps(tree)], pa.large_binary()).cast(pa.binary())})

    def search(trees: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(asked):
            query_ids, points = asked.column("vec_id").to_numpy(), np.stack(asked.column("vector").to_numpy())
            for tree in trees.column("tree"):
                ids, scores = pickle.loads(tree.as_py()).search(query_ids, points, k, relaxation)
                real = ~np.isneginf(scores)
                out.append(pa.table({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": ids[real], "score": scores[real]}))
        return pa.concat_tables(out) if out else pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, shards))))
    index = stored(dealt.groupBy("width", "shard").applyInArrow(build, "width int, tree binary").withColumn("shard", F.monotonically_increasing_id()))
    numbers = F.sequence(F.lit(0), F.lit(max(1, blocks) - 1))
    visits = index.withColumn("block", F.explode(numbers))
    wanted = queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).cast("int"))
    wanted = wanted.join(F.broadcast(index.select("width", F.expr("shard + 0 as tree_shard"))), "width")
    found = visits.groupBy("shard", "block").cogroup(wanted.groupBy("tree_shard", "query_block")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding among all others."""
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
