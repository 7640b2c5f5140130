"""Pearson correlation between items over their common raters, without pair explosion.

The naive plan self-joins the rating table on the user and emits every pair of
items each user rated, then aggregates.  Here items are cut into tiles, and a task
adds up the sums of one pair of tiles over the users it is sent, in arrays of fixed
size.  A user's ratings travel as short lists, once for each pair of tiles.

Users are split between several tasks only while the sums of all pairs are few
beside the ratings.  So neither the shuffled ratings nor the sums outgrow the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ITEMS = 1024
CHUNK_ROWS = 1 << 17
RATINGS_PER_SUM = 8
DENSE_SHARE = 0.05
_SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]


def _add_rated_pairs(total: np.ndarray, a, b) -> None:
    """Add the pairs one by one: for users who rated few of the items."""
    (items_a, x, count_a), (items_b, y, count_b) = a, b
    tile = total.shape[1]
    repeats = np.repeat(count_b, count_a)
    start = np.repeat(np.cumsum(count_b) - count_b, count_a)
    partner = np.arange(repeats.sum()) + np.repeat(start - (np.cumsum(repeats) - repeats), repeats)
    pair = np.repeat(items_a * tile, repeats) + items_b[partner]
    x, y = np.repeat(x, repeats), y[partner]
    for into, weight in zip(total, (None, x, y, x * x, y * y, x * y), strict=True):
        into += np.bincount(pair, weight, tile * tile).reshape(tile, tile)


def _add_products(total: np.ndarray, a, b) -> None:
    """Add matrix products: for users who rated many of the items."""
    tile = total.shape[1]
    sides = []
    for items, ratings, count in (a, b):
        x, m = np.zeros((2, len(count), tile))
        user = np.repeat(np.arange(len(count)), count)
        x[user, items], m[user, items] = ratings, 1.0
        sides += [x, m]
    x, m, y, k = sides
    for into, (left, right) in zip(total, ((m, k), (x, k), (m, y), (x * x, k), (m, y * y), (x, y)), strict=True):
        into += left.T @ right


def _add(total: np.ndarray, batch: pa.RecordBatch, chunk: int) -> None:
    sides = []
    for side in ("a", "b"):
        lists = batch.column(side)
        flat = lists.flatten()
        sides.append((flat.field("i").to_numpy().astype(np.int64), flat.field("r").to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)))
    ends = [np.concatenate([[0], np.cumsum(count)]) for _, _, count in sides]
    pairs = np.cumsum(sides[0][2] * sides[1][2])
    tile, at = total.shape[1], 0
    while at < len(pairs):
        # a chunk of whole users, bounded by their pairs and by the size of their matrices
        done = pairs[at - 1] if at else 0
        to = min(max(int(np.searchsorted(pairs, done + 32 * chunk)), at + 1), at + max(1, 16 * chunk // tile), len(pairs))
        part = [(i[e[at]:e[to]], r[e[at]:e[to]], count[at:to]) for (i, r, count), e in zip(sides, ends, strict=True)]
        dense = pairs[to - 1] - done > DENSE_SHARE * (to - at) * tile * tile
        (_add_products if dense else _add_rated_pairs)(total, *part)
        at = to


def item_correlations(ratings: DataFrame, user: str, item: str, rating: str, tile: int = TILE_ITEMS, chunk: int = CHUNK_ROWS) -> DataFrame:
    """``(item_a, item_b, n, corr)`` for ordered pairs of distinct items with common raters.

    ``ratings`` holds at most one row per (user, item); items are whole numbers.
    corr is NULL when fewer than 2 common raters or either side is constant over them.
    """
    counts = ratings.groupBy(F.col(item).cast("long").alias("i")).count().orderBy("i").toPandas()
    index = counts["i"].to_numpy(np.int64)
    tile = max(1, min(tile, len(index)))
    tiles = math.ceil(len(index) / tile)
    sums_per_pass = tiles * tiles * tile * tile
    shares = int(min(max(counts["count"].sum() // (RATINGS_PER_SUM * max(sums_per_pass, 1)), 1), 1024))
    tasks = max(1, tiles * (tiles + 1) // 2 * shares)

    @F.pandas_udf("int")
    def place(items: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(index, items.to_numpy()))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                if total is None:
                    total, a, b = np.zeros((len(_SUMS), tile, tile)), batch["ta"][0].as_py(), batch["tb"][0].as_py()
                _add(total, batch, chunk)
        if total is None:
            return
        for first in range(0, tile, 128):
            n, sx, sy, sxx, syy, sxy = total[:, first:first + 128]
            i, j = np.nonzero(n)
            left, right = i + first + a * tile, j + b * tile
            i, j, left, right = (v[left != right] for v in (i, j, left, right))
            left, right = index[left], index[right]
            n, sx, sy, sxx, syy, sxy = (s[i, j] for s in (n, sx, sy, sxx, syy, sxy))
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (left, right, n, sx, sy, sxx, syy, sxy)], ["item_a", "item_b", *_SUMS])
            if a != b:
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (right, left, n, sy, sx, syy, sxx, sxy)], ["item_a", "item_b", *_SUMS])

    rows = ratings.select(F.col(user).alias("u"), place(F.col(item).cast("long")).alias("p"), F.col(rating).cast("double").alias("r"))
    rows = rows.select("u", (F.col("p") / tile).cast("int").alias("t"), F.struct((F.col("p") % tile).cast("int").alias("i"), "r").alias("rated"))
    lists = rows.repartition("u").groupBy("u", "t").agg(F.collect_list("rated").alias("l")).groupBy("u").agg(F.collect_list(F.struct("t", "l")).alias("all"))
    share = F.pmod(F.xxhash64("u"), F.lit(shares)).cast("int").alias("share")
    pairs = lists.select(share, "all", F.explode("all").alias("a")).select("share", "a", F.explode(F.filter("all", lambda b: b["t"] >= F.col("a.t"))).alias("b"))
    task = ((F.col("b.t") * (F.col("b.t") + 1) / 2).cast("int") + F.col("a.t")) * shares + F.col("share")
    sent = pairs.select(task.alias("task"), F.col("a.t").alias("ta"), F.col("b.t").alias("tb"), F.col("a.l").alias("a"), F.col("b.l").alias("b"))
    total = sent.repartitionById(tasks, "task").mapInArrow(fold, "item_a long, item_b long, " + ", ".join(f"{c} double" for c in _SUMS))
    if shares > 1:
        total = total.groupBy("item_a", "item_b").agg(*[F.sum(c).alias(c) for c in _SUMS])
    n = F.col("n")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    tol = 1e-9
    ok = (n >= 2) & (vx > F.lit(tol) * n * F.col("sxx")) & (vy > F.lit(tol) * n * F.col("syy"))
    return total.select("item_a", "item_b", n.cast("long").alias("n"), F.when(ok, cov / F.sqrt(vx * vy)).alias("corr"))
