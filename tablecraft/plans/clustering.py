"""K-means segmentation with the number of clusters chosen at the elbow.

Features are standardised with the population deviation and materialised;
every k in the search range is fitted with ten seeds at once
(``operators.kmeans``), keeping the lowest inertia per k.  The knee of inertia against k is found
with the Kneedle rule on the normalised curve.  Clusters are renumbered
1..k by a chosen centre coordinate so labels are stable across runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import elapsed_days, ntz
from ..operators.kmeans import best_fits, nearest_centre
from ..operators.materialize import materialize
from ..operators.prep import ColumnScaler
from ..sources.tables import read_table
from .features import AREA_INDICATORS
from .retail import AS_OF, invoice_lines

K_RANGE = range(2, 20)
SEEDS = tuple(range(1, 11))


def kneedle(ks: Sequence[int], inertia: Sequence[float]) -> int:
    """k with the largest gap below the chord of the curve scaled to [0, 1] on both axes."""
    k0, k1 = min(ks), max(ks)
    lo, hi = min(inertia), max(inertia)
    best, best_gap = ks[0], -float("inf")
    for k, v in zip(ks, inertia):
        x = (k - k0) / (k1 - k0) if k1 > k0 else 0.0
        y = (v - lo) / (hi - lo) if hi > lo else 0.0
        gap = (1.0 - x) - y
        if gap > best_gap:
            best, best_gap = k, gap
    return best


@dataclass
class Segmentation:
    labels: DataFrame
    inertia: DataFrame
    chosen_k: int
    profile: DataFrame


def elbow_fits(points: DataFrame, cols: Sequence[str], ks=K_RANGE, seeds=SEEDS):
    best = best_fits(points, cols, list(ks), list(seeds))
    order = sorted(best)
    chosen = kneedle(order, [best[k].inertia for k in order])
    return best, chosen


def segment(df: DataFrame, key: str, cols: Sequence[str], order_by: str, ks=K_RANGE) -> Segmentation:
    """Standardise ``cols``, search k at the elbow, label rows 1..k by centre ``order_by``."""
    spark = df.sparkSession
    zcols = [f"z_{c}" for c in cols]
    scaler = ColumnScaler.fit_standard(df, cols)
    scaled = scaler.transform(df.select(key, *cols)).withColumnsRenamed(dict(zip(cols, zcols)))
    points = materialize(scaled.select(key, *zcols)).cache()
    best, chosen = elbow_fits(points, zcols, ks)
    fit = best[chosen]
    j = list(cols).index(order_by)
    order = sorted(range(len(fit.centres)), key=lambda i: (fit.centres[i][j], i))
    relabel = F.array(*[F.lit(order.index(old) + 1) for old in range(len(order))])
    labelled = points.select(key, F.element_at(relabel, nearest_centre(zcols, fit.centres)).cast("int").alias("cluster"))
    labels = df.join(labelled, key)
    inertia = spark.createDataFrame(
        [(k, float(best[k].inertia), k == chosen) for k in sorted(best)], "k int, inertia double, elbow boolean"
    )
    profile = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"mean_{c}") for c in cols])
    return Segmentation(labels, inertia, chosen, profile)


def customer_rfm_metrics(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """RFM metrics over lines with a known buyer and product, credit notes excluded (signs kept)."""
    lines = invoice_lines(spark, data_dir).where(
        F.col("customer_id").isNotNull() & F.col("description").isNotNull() & ~F.col("invoice").contains("C")
    )
    per = lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"), F.count_distinct("invoice").alias("frequency"),
        F.sum(F.col("quantity") * F.col("price")).alias("monetary"),
    )
    return per.select(
        "customer_id", elapsed_days("_last", ntz(as_of)).cast("long").alias("recency"),
        F.col("frequency").cast("long"), F.col("monetary").cast("double"),
    ).where(F.col("monetary") > 0)


def customer_rfm_segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    metrics = materialize(customer_rfm_metrics(spark, data_dir))
    return segment(metrics, "customer_id", ["recency", "frequency", "monetary"], "recency")


def customer_rfm_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_rfm_segmentation(spark, data_dir).labels.select("customer_id", "recency", "frequency", "monetary", "cluster")


def area_segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    areas = read_table(spark, data_dir, "area_indicators")
    return segment(areas, "area_code", AREA_INDICATORS, "child_mort")


def area_elbow_search(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = read_table(spark, data_dir, "area_indicators")
    scaled = ColumnScaler.fit_standard(areas, AREA_INDICATORS).transform(areas)
    points = materialize(scaled.select(*AREA_INDICATORS)).cache()
    best, chosen = elbow_fits(points, AREA_INDICATORS)
    return spark.createDataFrame(
        [(k, float(best[k].inertia), k == chosen) for k in sorted(best)], "k int, inertia double, elbow boolean"
    )


def area_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_segmentation(spark, data_dir).labels.select("area_code", "cluster")


def customer_rfm_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean recency, frequency and spend of each customer cluster, in original units."""
    return customer_rfm_segmentation(spark, data_dir).profile


def area_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean of every indicator per area cluster, in original units."""
    return area_segmentation(spark, data_dir).profile
