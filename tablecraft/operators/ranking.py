"""Global ranks, exact quantiles and running sums without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.  The
helpers here instead let Spark cut the table into ordered ranges, write it once,
sum inside each range with a partitioned window, and add the totals of all earlier
ranges, which are one small row per range.  A row hash at the end of the key spreads
a value shared by a third of all rows over many ranges.  Ranges are written before
they are numbered, so a recomputed task after an executor loss yields the same ranks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .materialize import materialize

RANK = "_rank"
_RANGE = "_range"
_TIE = "_tie"


class RepeatedEdges(ValueError):
    """Raised when quantile edges coincide and bins would merge."""


def _running_sums(df: DataFrame, order: Sequence[Column], sums: Mapping[str, Column], buckets: int | None = None) -> DataFrame:
    """Add one inclusive running sum, in ``order``, for each named expression.

    Spark chooses the number of ranges unless ``buckets`` names it.
    """
    ranges = materialize(df.repartitionByRange(*([buckets] if buckets else []), *order).withColumn(_RANGE, F.spark_partition_id()))
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(_RANGE).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    offsets = totals.select(_RANGE, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums])
    within = Window.partitionBy(_RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = ranges.withColumns({name: F.sum(value).over(within) for name, value in sums.items()})
    summed = inside.join(F.broadcast(offsets), _RANGE).withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in sums})
    return summed.drop(_RANGE, *[f"_before_{name}" for name in sums])


def global_rank(df: DataFrame, order_by: Sequence[str], buckets: int | None = None, rank_col: str = RANK, tie_breaker: bool = True) -> DataFrame:
    """Add a 1-based rank over the whole table ordered by ``order_by`` (ascending, nulls first).

    Rows equal on every ``order_by`` column get distinct consecutive ranks in an
    arbitrary order; pass a unique key last for a total order.
    """
    keys = list(order_by)
    if tie_breaker:
        df = df.withColumn(_TIE, F.xxhash64(*[F.col(c) for c in df.columns]))
        keys.append(_TIE)
    return _running_sums(df, [F.col(c).asc_nulls_first() for c in keys], {rank_col: F.lit(1)}, buckets).drop(_TIE)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles (pandas/numpy "linear") of non-null values.

    Rows are first counted per distinct value, which shrinks them before the shuffle.
    Running sums of the counts then tell which value holds each order statistic; only
    the two neighbours of each requested quantile come back to the driver.
    """
    cols = list(cols)
    entries = F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)])
    values = df.select(F.inline(entries)).where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = values.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    running = _running_sums(counts, [F.col("c").asc(), F.col("v").asc()], {"upto": F.col("n")})
    first, size, last = {}, {}, 0
    for c, upto in sorted(tuple(r) for r in running.groupBy("c").agg(F.max("upto")).collect()):
        first[c], size[c], last = last + 1, upto - last, upto
    places = {(c, p): p * (size[c] - 1) for c in first for p in probs}
    wanted = sorted({(c, first[c] + near(place)) for (c, _), place in places.items() for near in (math.floor, math.ceil)})
    if not wanted:
        return {name: [None for _ in probs] for name in cols}
    ranks = F.broadcast(df.sparkSession.createDataFrame(wanted, "c int, rank long"))
    held = running.join(ranks, "c").where((F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("n")))
    value = {(r["c"], r["rank"]): r["v"] for r in held.select("c", "rank", "v").collect()}

    def quantile(c: int, p: float) -> float | None:
        if c not in first:
            return None
        low, part = math.floor(places[c, p]), places[c, p] % 1
        a = value[c, first[c] + low]
        return a + (value[c, first[c] + low + 1] - a) * part if part else a

    return {name: [quantile(c, p) for p in probs] for c, name in enumerate(cols)}


def exact_quantiles_grouped(
    df: DataFrame, group: str, col: str, probs: Sequence[float]
) -> DataFrame:
    """Per-group interpolated quantiles of non-null values, as columns ``q0, q1, ...``.

    One balanced global rank over ``(group, value)`` replaces a per-group sort,
    so a group holding a third of the rows is still spread over many tasks.
    Each group's start rank and size give the ranks of the order statistics
    needed; those are fetched by an equi-join on the (unique) rank.
    """
    base = df.where(F.col(group).isNotNull() & F.col(col).isNotNull()).select(
        F.col(group), F.col(col).cast("double").alias("_v"), F.xxhash64(*[F.col(c) for c in df.columns]).alias("_h")
    )
    ranked = global_rank(base, [group, "_v", "_h"], tie_breaker=False).select(RANK, "_v", group)
    stats = ranked.groupBy(group).agg(F.min(RANK).alias("_start"), F.count(F.lit(1)).alias("_n"))
    wanted = stats.select(
        group,
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_qi", "_p"),
        "_start",
        "_n",
    ).withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
    wanted = wanted.withColumns(
        {
            "_lo": F.col("_start") + F.floor("_pos"),
            "_hi": F.col("_start") + F.ceil("_pos"),
            "_frac": F.col("_pos") - F.floor("_pos"),
        }
    )
    values = ranked.select(F.col(RANK), F.col("_v"))
    lo = values.withColumnsRenamed({RANK: "_lo", "_v": "_vlo"})
    hi = values.withColumnsRenamed({RANK: "_hi", "_v": "_vhi"})
    joined = wanted.join(lo, "_lo").join(hi, "_hi")
    q = joined.select(group, "_qi", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("_q"))
    return q.groupBy(group).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(probs))]
    )


def bin_by_edges(c: str | Column, edges: Sequence[float]) -> Column:
    """1 + number of ``edges`` strictly below the value (NULL stays NULL)."""
    x = F.col(c) if isinstance(c, str) else c
    total = F.lit(1)
    for e in edges:
        total = total + F.when(x > F.lit(float(e)), 1).otherwise(0)
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(total.cast("int"))


def quantile_edges(df: DataFrame, col: str, q: int, allow_repeats: bool = False) -> list[float]:
    """Inner edges of ``q`` equal-frequency bins; repeated edges raise unless allowed."""
    probs = [i / q for i in range(1, q)]
    edges = exact_quantiles(df, [col], probs)[col]
    if any(e is None for e in edges):
        return []
    if not allow_repeats and len(set(edges)) != len(edges):
        raise RepeatedEdges(f"{col}: quantile edges repeat ({edges}); bins would merge")
    return edges


def rank_score(rank: str | Column, n: int, q: int = 5) -> Column:
    """Equal-frequency score 1..q from a 1-based rank among ``n`` rows."""
    r = F.col(rank) if isinstance(rank, str) else rank
    if n <= 1:
        return F.lit(1)
    return F.greatest(F.lit(1), F.ceil(F.lit(q) * (r - 1) / F.lit(n - 1))).cast("int")


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """First ``n`` rows of each group by ``order`` with a 1-based unique rank.

    ``row_number() <= n`` over a partitioned window lets Catalyst insert a
    per-partition group limit before the shuffle (InferWindowGroupLimit).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def cumulative_sums(df: DataFrame, order_by: str, cols: Sequence[str], descending: bool = False, buckets: int | None = None) -> DataFrame:
    """Inclusive running sums ``cum_<column>`` in ``order_by`` order.

    ``order_by`` must be unique (e.g. a table of per-score counts).
    """
    order = F.col(order_by).desc() if descending else F.col(order_by).asc()
    return _running_sums(df, [order], {f"cum_{c}": F.col(c).cast("double") for c in cols}, buckets)
