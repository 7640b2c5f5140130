"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.batches import stored


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = around.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return around.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    `edges` has columns `high` and `low` with high > low.  Returns `node` and
    `component` for every node above the smallest of its component.  Each round
    needs shuffles by node only, and the number of rounds grows with the logarithm
    of the longest chain.
    """
    edges, before = stored(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        edges = stored(_tie_smaller(_tie_larger(edges)))
