"""Campaign offers: what to offer next to customers of a segment, by what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from ..operators.ranking import top_n_per_group
from .baskets import association_rules
from .retail import clean_lines, description_lookup, invoice_lines, rfm_segmentation

SEGMENTS = ["at_Risk", "potential_loyalists"]
OFFERS = 3


def contained_sets(owned: DataFrame, sets: DataFrame, owner: str, item: str) -> DataFrame:
    """Which sets of items each owner has in full.

    `owned` has one row per owner and item, `sets` a column `items` of distinct sets.  Owners
    meet a set only through an item of it, and have it if they meet it as often as it has items.
    """
    index = sets.select("items", F.size("items").alias("needed"), F.explode("items").alias(item))
    met = owned.join(index, item).groupBy(owner, "items", "needed").agg(F.count("*").alias("met"))
    return met.where("met = needed").select(owner, "items")


def best_offers(customers: DataFrame, bought: DataFrame, rules: DataFrame, n: int = OFFERS) -> DataFrame:
    """The `n` products with the highest lift for each customer, from rules with one consequent.

    A rule applies to those who bought all of its antecedent and not its consequent.
    """
    single = materialize(rules.where(F.size("consequent") == 1).select(F.col("antecedent").alias("items"), F.col("consequent")[0].alias("stock_code"), F.round("lift", 10).alias("lift")))
    owned = materialize(bought.join(customers.select("customer_id"), "customer_id", "left_semi").select("customer_id", "stock_code").distinct())
    have = contained_sets(owned, single.select("items").distinct(), "customer_id", "stock_code")
    lifts = have.join(single, "items").groupBy("customer_id", "stock_code").agg(F.max("lift").alias("lift"))
    new = lifts.join(owned, ["customer_id", "stock_code"], "left_anti")
    return top_n_per_group(new, ["customer_id"], [F.desc("lift"), F.asc("stock_code")], n)


def segment_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three products to offer to each customer at risk or on the way to loyalty."""
    lines = invoice_lines(spark, data_dir)
    customers = materialize(rfm_segmentation(spark, data_dir).where(F.col("segment").isin(SEGMENTS)).select("customer_id", "segment"))
    offers = best_offers(customers, clean_lines(lines), association_rules(spark, data_dir))
    names = description_lookup(lines).select("stock_code", "description")
    return offers.join(customers, "customer_id").join(names, "stock_code", "left").select("customer_id", "segment", "rank", "stock_code", "description", "lift")
