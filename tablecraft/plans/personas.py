"""Rule-based persona pricing for app purchases.

Purchases are averaged per raw (country, source, sex, age) combination, the
combinations are mapped to a persona key with an age band, and personas are
graded by price quartile.  The persona table is small (bounded by the product
of the dimension domains), so it is broadcast (after a size check) to score incoming customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import compose_key, fixed_bins
from ..operators.joins import broadcast_if_small
from ..operators.ranking import bin_by_edges, quantile_edges
from ..sources.tables import read_table

# Age band edges (right-closed) and their labels.
AGE_EDGES = [14, 25, 35, 45, 55, 66]
AGE_LABELS = ["15_25", "26_35", "36_45", "46_55", "56_66"]
# Quartile grades from lowest to highest.
GRADES = ["D", "C", "B", "A"]
DIMENSIONS = ["country", "source", "sex", "age"]


def persona_key(country="country", source="source", sex="sex", age="age"):
    band = fixed_bins(age, AGE_EDGES, AGE_LABELS)
    return F.when(band.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws("_", compose_key([country, source, sex], "_", upper=True, trim=True), band)
    )


def grade(bin_col, grades=GRADES):
    return F.element_at(F.array(*[F.lit(g) for g in grades]), bin_col)


def persona_prices(purchases: DataFrame) -> DataFrame:
    """Mean of per-combination mean prices for every persona with an age band."""
    combos = purchases.groupBy(*DIMENSIONS).agg(F.avg("price").alias("combo_price"))
    return (
        combos.withColumn("persona", persona_key())
        .where(F.col("persona").isNotNull())
        .groupBy("persona")
        .agg(F.avg("combo_price").alias("price"))
    )


def persona_segments(personas: DataFrame) -> DataFrame:
    edges = quantile_edges(personas, "price", 4)
    return personas.withColumn("segment", grade(bin_by_edges("price", edges)))


def persona_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return persona_segments(persona_prices(read_table(spark, data_dir, "persona_purchases"))).select(
        "persona", "price", "segment"
    )


def segment_report(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(
        F.avg("price").alias("mean_price"), F.max("price").alias("max_price"), F.sum("price").alias("total_price"),
        F.count(F.lit(1)).alias("personas"),
    )


def persona_lookup(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Price and grade for each customer by persona key; unknown personas stay unmatched."""
    keyed = customers.withColumn("persona", persona_key())
    return keyed.join(broadcast_if_small(segments.select("persona", "price", "segment")), "persona", "left")


def persona_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = read_table(spark, data_dir, "persona_purchases")
    segments = persona_segments(persona_prices(purchases))
    incoming = purchases.select(*DIMENSIONS).distinct()
    return persona_lookup(incoming, segments).select(*DIMENSIONS, "persona", "price", "segment")


def persona_price_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = read_table(spark, data_dir, "persona_purchases")
    n = purchases.count()
    entries = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS]
    )
    return (
        purchases.select("price", F.inline(entries))
        .groupBy("dimension", "value")
        .agg(F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("price_count"), F.avg("price").alias("price_mean"))
        .withColumn("share", F.col("price_count") / F.lit(float(n)))
    )


# Reference SQL (DuckDB).
_PERSONA_SQL = """
c AS (SELECT country, source, sex, age, avg(price) AS cp FROM persona_purchases GROUP BY ALL),
k AS (SELECT *, CASE WHEN age > 14 AND age <= 25 THEN '15_25' WHEN age > 25 AND age <= 35 THEN '26_35'
                     WHEN age > 35 AND age <= 45 THEN '36_45' WHEN age > 45 AND age <= 55 THEN '46_55'
                     WHEN age > 55 AND age <= 66 THEN '56_66' END AS band FROM c),
p AS (SELECT upper(trim(country)) || '_' || upper(trim(source)) || '_' || upper(trim(sex)) || '_' || band AS persona,
             avg(cp) AS price FROM k WHERE band IS NOT NULL GROUP BY 1),
e AS (SELECT quantile_cont(price, [0.25, 0.5, 0.75]) AS q FROM p),
s AS (SELECT persona, price, ['D', 'C', 'B', 'A'][1 + (price > q[1])::INT + (price > q[2])::INT + (price > q[3])::INT] AS segment FROM p, e)"""

PERSONA_PRICE_SEGMENTS_SQL = f"WITH {_PERSONA_SQL}\nSELECT * FROM s"

PERSONA_PRICE_LOOKUP_SQL = f"""WITH {_PERSONA_SQL},
i AS (SELECT DISTINCT country, source, sex, age FROM persona_purchases),
ik AS (SELECT *, CASE WHEN age > 14 AND age <= 66 THEN upper(trim(country)) || '_' || upper(trim(source)) || '_' || upper(trim(sex)) || '_' ||
          CASE WHEN age <= 25 THEN '15_25' WHEN age <= 35 THEN '26_35' WHEN age <= 45 THEN '36_45' WHEN age <= 55 THEN '46_55' ELSE '56_66' END END AS persona FROM i)
SELECT country, source, sex, age, ik.persona, s.price, s.segment FROM ik LEFT JOIN s USING (persona)
"""

PERSONA_PRICE_BY_DIMENSION_SQL = "WITH n AS (SELECT count(*) AS n FROM persona_purchases)\n" + "\nUNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, sum(price) AS price_sum, count(*) AS price_count, "
    f"avg(price) AS price_mean, count(*) / n.n AS share FROM persona_purchases, n GROUP BY {d}, n.n"
    for d in DIMENSIONS
)
