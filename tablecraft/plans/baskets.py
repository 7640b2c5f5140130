"""Market-basket analysis: baskets, frequent itemsets, association rules, next-item picks.

Baskets are one row per invoice with a sorted ``array<string>`` of items, built
with one aggregate on (invoice, item) and one on invoice.  Itemsets of any size
are counted level by level on baskets written as bits.  When the itemset length is
bounded (per-market rules, where a small market makes the support threshold tiny) a
level-wise search counts candidate itemsets in Spark, extending only
itemsets whose every subset is already frequent.  Rules are derived from the
itemset table itself: every split of an itemset is joined back to the
supports of its two sides, so multi-item consequents are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .retail import clean_lines, description_lookup, invoice_lines

MIN_SUPPORT = 0.01
MARKET = "Germany"
MARKET_MAX_LEN = 3
SETS_AT_ONCE = 4096


def baskets_of(lines: DataFrame, item: str = "stock_code") -> DataFrame:
    """One basket per invoice: items whose summed quantity on it is positive."""
    # dealt out by invoice once, lines need no further shuffle for either aggregate
    per_item = lines.repartition("invoice").groupBy("invoice", item).agg(
        F.sum("quantity").alias("q"), F.min("country").alias("country")
    )
    kept = per_item.where(F.col("q") > 0)
    # an invoice's lines share one country; should they disagree, the smallest name is used
    return kept.groupBy("invoice").agg(
        F.min("country").alias("country"), F.array_sort(F.collect_set(item)).alias("items")
    ).select("invoice", "country", "items", F.size("items").cast("int").alias("size"))


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets_of(clean_lines(invoice_lines(spark, data_dir)))


def _with_one_more(frequent: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets one item longer whose every subset one item shorter is frequent."""
    known = set(frequent)
    lasts: dict[tuple[int, ...], list[int]] = {}
    for s in sorted(frequent):
        lasts.setdefault(s[:-1], []).append(s[-1])
    return [
        (*start, a, b)
        for start, ends in lasts.items()
        for a, b in combinations(ends, 2)
        if all((*start[:i], *start[i + 1:], a, b) in known for i in range(len(start)))
    ]


def _in_bits(baskets: DataFrame, items: list[str]) -> DataFrame:
    """Blocks of baskets: for each item, one bit per basket that says whether it holds the item."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(items)
        for batch in batches:
            lists = batch.column(0)
            code = pc.index_in(lists.flatten().cast(names.type), value_set=names).fill_null(-1).to_numpy()
            row = pc.list_parent_indices(lists).to_numpy()
            held = np.zeros((len(items), -(-len(lists) // 64) * 64), dtype=bool)
            held[code[code >= 0], row[code >= 0]] = True
            yield pa.RecordBatch.from_pydict({"bits": pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())})

    return baskets.select("items").mapInArrow(pack, "bits binary")


def _basket_counts(blocks: DataFrame, n_items: int, sets: list[tuple[int, ...]]) -> DataFrame:
    """``(place, baskets)``: how many baskets hold each of ``sets``, all of one size, by its place in the list."""
    wanted = blocks.sparkSession.sparkContext.broadcast(np.array(sets, dtype=np.int32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = wanted.value.T
        total = np.zeros(columns.shape[1], dtype=np.int64)
        for batch in batches:
            for block in batch.column(0):
                held = np.frombuffer(block.as_buffer(), dtype=np.uint64).reshape(n_items, -1)
                for at in range(0, len(total), SETS_AT_ONCE):
                    first, *others = columns[:, at:at + SETS_AT_ONCE]
                    both = held[first]
                    for item in others:
                        both &= held[item]
                    total[at:at + SETS_AT_ONCE] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "baskets": total[place]})

    counts = blocks.mapInArrow(count, "place long, baskets long")
    return counts.groupBy("place").agg(F.sum("baskets").alias("baskets"))


def frequent_sets(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """All frequent itemsets of any size with basket count and support.

    Baskets are written once as bits, frequent items only.  Each size is then one pass that
    counts the sets whose every subset is frequent.  Only itemsets and their counts reach the
    Spark driver; as the threshold is a share of all baskets, they do not grow with the baskets.
    """
    spark = baskets.sparkSession
    n = baskets.count()
    least = max(1, math.ceil(min_support * n - 1e-9))
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = singles.where(F.col("baskets") >= least).orderBy("item").collect()
    items = [r["item"] for r in frequent]
    counts = {(i,): r["baskets"] for i, r in enumerate(frequent)}
    sets = _with_one_more(list(counts))
    blocks = materialize(_in_bits(baskets, items)) if sets else None
    while sets:
        found = _basket_counts(blocks, len(items), sets).where(F.col("baskets") >= least).collect()
        level = {sets[r["place"]]: r["baskets"] for r in found}
        counts |= level
        sets = _with_one_more(list(level))
    rows = [([items[i] for i in s], len(s), c, c / n) for s, c in counts.items()]
    return spark.createDataFrame(rows, "itemset array<string>, size int, baskets bigint, support double")


fp_growth_itemsets = frequent_sets  # earlier name, kept for callers


def bounded_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT, max_len: int = MARKET_MAX_LEN) -> DataFrame:
    """Frequent itemsets of at most ``max_len`` items, level by level (Apriori with equi-joins).

    Items that are not frequent alone leave the baskets before any are paired.
    Each level keeps the ``(invoice, itemset)`` occurrences of frequent itemsets.
    The next level extends every occurrence by each later item of the same
    basket, keeps candidates whose (k-1)-subsets are all frequent (checked
    with an equi-join on the subset arrays), and counts them with one
    aggregate.  Every level is checkpointed, so later levels and lost
    executors restart from written occurrences, not from the raw lines.
    """
    spark = baskets.sparkSession
    schema = "itemset array<string>, size int, baskets bigint, support double"
    market = materialize(baskets.select("invoice", "items"))
    n = market.count()
    if n == 0:
        return spark.createDataFrame([], schema)
    min_count = math.ceil(min_support * n - 1e-9)
    singles = market.select("invoice", F.explode(F.transform("items", lambda x: F.array(x))).alias("itemset"))
    counts = singles.groupBy("itemset").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_count)
    frequent = materialize(counts)
    levels = [frequent]
    occurrences = materialize(singles.join(frequent.select("itemset"), "itemset", "left_semi"))
    market = materialize(occurrences.groupBy("invoice").agg(F.array_sort(F.collect_set(F.col("itemset")[0])).alias("items")))
    for k in range(2, max_len + 1):
        if frequent.limit(1).count() == 0:
            break
        occ = materialize(occurrences.join(market, "invoice"))
        extended = occ.select(
            "invoice",
            F.explode(
                F.transform(
                    F.filter("items", lambda y: y > F.element_at(F.col("itemset"), -1)),
                    lambda y: F.concat(F.col("itemset"), F.array(y)),
                )
            ).alias("itemset"),
        )
        cand = extended.select("itemset").distinct()
        subsets = cand.select(
            "itemset",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.lit(k - 1)),
                    lambda i: F.filter(F.col("itemset"), lambda x, j: j != i),
                )
            ).alias("subset"),
        )
        prev = frequent.select(F.col("itemset").alias("subset"))
        pruned = (
            subsets.join(prev, "subset", "left_semi")
            .groupBy("itemset")
            .agg(F.count(F.lit(1)).alias("m"))
            .where(F.col("m") == k)
            .select("itemset")
        )
        kept = extended.join(pruned, "itemset", "left_semi")
        frequent = materialize(
            kept.groupBy("itemset").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_count)
        )
        if frequent.limit(1).count() == 0:
            break
        levels.append(frequent)
        occurrences = kept.join(frequent.select("itemset"), "itemset", "left_semi")
    result = levels[0]
    for lv in levels[1:]:
        result = result.unionByName(lv)
    return result.select(
        "itemset", F.size("itemset").cast("int").alias("size"), F.col("baskets").cast("long"),
        (F.col("baskets") / F.lit(float(n))).alias("support"),
    )


def rules_from_itemsets(itemsets: DataFrame, max_size: int | None = None) -> DataFrame:
    """Every split of each frequent itemset into antecedent and consequent, with rule measures."""
    multi = itemsets.where(F.col("size") >= 2)
    if max_size is not None:
        multi = multi.where(F.col("size") <= max_size)
    masks = multi.select(
        "itemset", "support",
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.col("size")).cast("int") - 2)).alias("mask"),
    )
    split = masks.select(
        F.expr("filter(itemset, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(itemset, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequent"),
        "support",
    )
    sup = itemsets.select("itemset", "support")
    a = sup.withColumnsRenamed({"itemset": "antecedent", "support": "antecedent_support"})
    c = sup.withColumnsRenamed({"itemset": "consequent", "support": "consequent_support"})
    rules = split.join(a, "antecedent").join(c, "consequent")
    conf = F.col("support") / F.col("antecedent_support")
    return rules.select(
        "antecedent", "consequent", "antecedent_support", "consequent_support", "support",
        conf.alias("confidence"),
        (conf / F.col("consequent_support")).alias("lift"),
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(conf < 1, (F.lit(1.0) - F.col("consequent_support")) / (F.lit(1.0) - conf)).alias("conviction"),
    )


def recommend_from_rules(rules: DataFrame) -> DataFrame:
    """For each antecedent item, the consequent item with the best lift (ties: smaller code)."""
    pairs = rules.select(
        F.explode("antecedent").alias("stock_code"), "consequent", "lift"
    ).select("stock_code", F.explode("consequent").alias("recommended_code"), "lift").where(
        F.col("stock_code") != F.col("recommended_code")
    )
    best = pairs.groupBy("stock_code", "recommended_code").agg(F.max("lift").alias("lift"))
    pick = F.min_by(F.struct("recommended_code", "lift"), F.struct((-F.col("lift")).alias("nl"), F.col("recommended_code")))
    return best.groupBy("stock_code").agg(pick.alias("p")).select("stock_code", "p.recommended_code", "p.lift")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    # without the country, Spark adds up quantities in hash tables instead of sorting all lines
    return frequent_sets(materialize(invoice_baskets(spark, data_dir).select("items")))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules_from_itemsets(materialize(frequent_itemsets(spark, data_dir)))


def market_rules(spark: SparkSession, data_dir: str, market: str = MARKET) -> DataFrame:
    """Rules within one country; only invoices with a line of that country are put into baskets."""
    lines = clean_lines(invoice_lines(spark, data_dir))
    own = lines.join(lines.where(F.col("country") == market).select("invoice").distinct(), "invoice", "left_semi")
    baskets = baskets_of(own).where(F.col("country") == market)
    return rules_from_itemsets(materialize(bounded_itemsets(baskets, MIN_SUPPORT, MARKET_MAX_LEN)))


def country_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_rules(spark, data_dir)


def described_market_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rules with the first recorded description of every code on each side.

    Rules are keyed by (antecedent, consequent), which is unique; each side is
    exploded with its positions, joined to the descriptions of the codes in use
    and folded back in position order.
    """
    rules = materialize(market_rules(spark, data_dir))
    codes = rules.select(F.explode(F.concat("antecedent", "consequent")).alias("stock_code")).distinct()
    desc = description_lookup(invoice_lines(spark, data_dir)).join(codes, "stock_code", "left_semi")
    out = rules
    for side in ("antecedent", "consequent"):
        e = rules.select("antecedent", "consequent", F.posexplode(side).alias("_p", "stock_code")).join(desc, "stock_code", "left")
        names = e.groupBy("antecedent", "consequent").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_p", "description"))), lambda s: s["description"]).alias(
                f"{side}_descriptions"
            )
        )
        out = out.join(names, ["antecedent", "consequent"], "left")
    return out


def market_rules_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-market rules with each side's first recorded product descriptions, for display."""
    return described_market_rules(spark, data_dir)


def basket_product_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_from_rules(market_rules(spark, data_dir))


# Reference SQL (DuckDB).
_BASKETS_SQL = """
cl AS (SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND description IS NOT NULL
       AND strpos(invoice, 'C') = 0 AND quantity > 0 AND price > 0),
pi AS (SELECT invoice, stock_code, min(country) AS country FROM cl GROUP BY invoice, stock_code HAVING sum(quantity) > 0),
b AS (SELECT invoice, min(country) AS country, list_sort(list(stock_code)) AS items FROM pi GROUP BY invoice)"""

INVOICE_BASKETS_SQL = f"WITH {_BASKETS_SQL}\nSELECT invoice, country, items, CAST(len(items) AS INTEGER) AS size FROM b"

_MARKET_SQL = f"""{_BASKETS_SQL},
g AS (SELECT invoice, unnest(items) AS item FROM b WHERE country = 'Germany'),
n AS (SELECT count(*) AS n FROM b WHERE country = 'Germany'),
i1 AS (SELECT [item] AS itemset, count(*) AS c FROM g GROUP BY item),
i2 AS (SELECT [a.item, b2.item] AS itemset, count(*) AS c FROM g a JOIN g b2 ON a.invoice = b2.invoice AND a.item < b2.item GROUP BY a.item, b2.item),
i3 AS (SELECT [a.item, b2.item, c.item] AS itemset, count(*) AS c FROM g a JOIN g b2 ON a.invoice = b2.invoice AND a.item < b2.item
       JOIN g c ON c.invoice = a.invoice AND b2.item < c.item GROUP BY a.item, b2.item, c.item),
fi AS (SELECT itemset, c / n.n AS support FROM (SELECT * FROM i1 UNION ALL SELECT * FROM i2 UNION ALL SELECT * FROM i3), n
       WHERE c >= ceil(0.01 * n.n - 1e-9)),
sp AS (SELECT fi.itemset, fi.support, m AS mask FROM fi, range(1, (1 << len(fi.itemset)) - 1) t(m) WHERE len(fi.itemset) >= 2),
rs AS (SELECT list_filter(itemset, (x, i) -> ((mask >> (i - 1)) & 1) = 1) AS antecedent,
              list_filter(itemset, (x, i) -> ((mask >> (i - 1)) & 1) = 0) AS consequent, support FROM sp),
ru AS (SELECT rs.antecedent, rs.consequent, a.support AS antecedent_support, c.support AS consequent_support, rs.support,
              rs.support / a.support AS confidence
       FROM rs JOIN fi a ON a.itemset = rs.antecedent JOIN fi c ON c.itemset = rs.consequent)"""

COUNTRY_BASKET_RULES_SQL = (
    f"WITH {_MARKET_SQL}\nSELECT antecedent, consequent, antecedent_support, consequent_support, support, confidence, "
    "confidence / consequent_support AS lift, support - antecedent_support * consequent_support AS leverage, "
    "CASE WHEN confidence < 1 THEN (1 - consequent_support) / (1 - confidence) END AS conviction FROM ru"
).replace("(x, i) -> ", "lambda x, i: ")

BASKET_PRODUCT_RECOMMENDATION_SQL = (
    f"WITH {_MARKET_SQL},\n"
    """lr AS (SELECT antecedent, consequent, confidence / consequent_support AS lift FROM ru),
pr AS (SELECT s AS stock_code, c AS recommended_code, max(lift) AS lift
       FROM (SELECT unnest(antecedent) AS s, consequent, lift FROM lr) x, unnest(x.consequent) u(c) WHERE c != s GROUP BY s, c),
rk AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY lift DESC, recommended_code) AS r FROM pr)
SELECT stock_code, recommended_code, lift FROM rk WHERE r = 1"""
).replace("(x, i) -> ", "lambda x, i: ")
