"""Retail invoice lines: cleaning, RFM scoring and segmentation, product views.

The invoice table is the largest input (one row per invoice line).  Every job
here reduces it with one shuffle on the customer or product key; map-side
partial aggregation shrinks the hot guest/wholesale customer before the
exchange, and the small per-customer summary is checkpointed before the
several passes that quantile edges and ranks need.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import clamp, elapsed_days, lookup, ntz
from ..operators.materialize import materialize
from ..operators.ranking import RANK, RepeatedEdges, bin_by_edges, exact_quantiles, global_rank, rank_score
from ..sources.tables import read_table

AS_OF = "2024-12-11 00:00:00"

# RFM segment names by recency score (rows 1..5) and frequency score (columns 1..5).
SEGMENT_GRID = {
    1: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
    2: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
    3: ["about_to_sleep", "about_to_sleep", "need_attention", "loyal_customers", "loyal_customers"],
    4: ["promising", "potential_loyalists", "potential_loyalists", "loyal_customers", "loyal_customers"],
    5: ["new_customers", "potential_loyalists", "potential_loyalists", "champions", "champions"],
}

LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def clean_condition(positive: bool = True):
    """Lines usable for customer analytics: known buyer and product, no credit note."""
    cond = F.col("customer_id").isNotNull() & F.col("description").isNotNull() & ~F.col("invoice").contains("C")
    if positive:
        cond = cond & (F.col("quantity") > 0) & (F.col("price") > 0)
    return cond


def clean_lines(lines: DataFrame, positive: bool = True) -> DataFrame:
    return lines.where(clean_condition(positive))


def outlier_fences(df: DataFrame, cols, low_q: float, high_q: float, factor: float = 1.5) -> dict[str, tuple[float, float]]:
    """Fences ``q_lo - f*d`` and ``q_hi + f*d`` with ``d = q_hi - q_lo`` (exact, interpolated)."""
    qs = exact_quantiles(df, cols, [low_q, high_q])
    fences = {}
    for c in cols:
        lo, hi = qs[c]
        if lo is None:
            fences[c] = (None, None)
            continue
        d = hi - lo
        fences[c] = (lo - factor * d, hi + factor * d)
    return fences


def cap_columns(df: DataFrame, fences: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns(
        {c: clamp(c, lo, hi) if lo is not None else F.col(c).cast("double") for c, (lo, hi) in fences.items()}
    )


def clean_transactions(lines: DataFrame, cap: bool = False, low_q: float = 0.01, high_q: float = 0.99) -> DataFrame:
    """Clean lines with ``total_price``; optionally clamp quantity and price at the fences first."""
    clean = clean_lines(lines).select(*LINE_COLUMNS)
    if cap:
        clean = cap_columns(clean, outlier_fences(clean, ["quantity", "price"], low_q, high_q))
    else:
        clean = clean.withColumn("quantity", F.col("quantity").cast("double"))
    return clean.withColumn("total_price", F.col("quantity") * F.col("price"))


def rfm_metrics(clean: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Recency (whole days), frequency (distinct invoices) and monetary per customer."""
    per_customer = clean.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum(F.col("quantity") * F.col("price")).alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        elapsed_days("_last", ntz(as_of)).cast("long").alias("recency"),
        F.col("frequency").cast("long"),
        F.col("monetary").cast("double"),
    ).where(F.col("monetary") > 0)


def rfm_scores(metrics: DataFrame, q: int = 5, distinct_edges: bool = False) -> DataFrame:
    """Quintile scores: recency (reversed) and monetary from exact edges, frequency from its rank.

    A score counts the edges strictly below a value, so repeated edges skip a score;
    with ``distinct_edges`` they raise instead.
    ``metrics`` should be materialised: edges and ranks each read it.
    """
    probs = [i / q for i in range(1, q)]
    qs = exact_quantiles(metrics, ["recency", "monetary"], probs)
    for c in ("recency", "monetary"):
        if distinct_edges and qs[c][0] is not None and len(set(qs[c])) != len(qs[c]):
            raise RepeatedEdges(f"{c}: quantile edges repeat ({qs[c]})")
    n = metrics.count()
    ranked = global_rank(metrics, ["frequency", "customer_id"], tie_breaker=False)
    return ranked.select(
        "*",
        (F.lit(q + 1) - bin_by_edges("recency", qs["recency"])).cast("int").alias("recency_score"),
        rank_score(RANK, n, q).alias("frequency_score"),
        bin_by_edges("monetary", qs["monetary"]).alias("monetary_score"),
    ).drop(RANK)


def segment_of(recency_score: str = "recency_score", frequency_score: str = "frequency_score"):
    code_to_segment = {f"{r}{f + 1}": name for r, row in SEGMENT_GRID.items() for f, name in enumerate(row)}
    code = F.concat(F.col(recency_score).cast("string"), F.col(frequency_score).cast("string"))
    return lookup(code, code_to_segment)


def rfm_segments(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {
            "rfm_score": F.concat(F.col("recency_score").cast("string"), F.col("frequency_score").cast("string")),
            "segment": segment_of(),
        }
    )


def customer_metrics(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return materialize(rfm_metrics(clean_lines(invoice_lines(spark, data_dir)), as_of))


def rfm_segmentation(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per customer: metrics, quintile scores, two-digit RF code and segment name."""
    seg = rfm_segments(rfm_scores(customer_metrics(spark, data_dir, as_of)))
    return seg.select(
        "customer_id", "recency", "frequency", "monetary",
        "recency_score", "frequency_score", "monetary_score", "rfm_score", "segment",
    )


def segment_summary(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
        F.sum("monetary").alias("total_monetary"),
    )


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_summary(rfm_segmentation(spark, data_dir))


def rfm_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_metrics(clean_lines(invoice_lines(spark, data_dir)))


def rfm_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = rfm_scores(customer_metrics(spark, data_dir), distinct_edges=True)
    return scored.select(
        "customer_id", "recency_score", "frequency_score", "monetary_score",
        F.concat(F.col("recency_score").cast("string"), F.col("frequency_score").cast("string")).alias("rf_code"),
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """RFM scores with recency and monetary cut points from ``percentile_approx``.

    One aggregation pass replaces the range sort for the two cut-point sets.  The
    sketch is asked for the order statistic just below each interpolated percentile,
    which cuts the values at the same place; its rank error is at most n / accuracy.
    The frequency score stays rank-based.
    """
    metrics = customer_metrics(spark, data_dir)
    n = metrics.count()
    probs = [(math.floor((n - 1) * q / 5) + 0.5) / max(n, 1) for q in range(1, 5)] if n else [0.2, 0.4, 0.6, 0.8]
    row = metrics.agg(
        F.percentile_approx("recency", probs, accuracy).alias("r"),
        F.percentile_approx("monetary", probs, accuracy).alias("m"),
    ).first()
    r_edges = [float(x) for x in (row["r"] or [])]
    m_edges = [float(x) for x in (row["m"] or [])]
    ranked = global_rank(metrics, ["frequency", "customer_id"], tie_breaker=False)
    scored = ranked.select(
        "customer_id",
        (F.lit(6) - bin_by_edges("recency", r_edges)).cast("int").alias("recency_score"),
        rank_score(RANK, n, 5).alias("frequency_score"),
        bin_by_edges("monetary", m_edges).alias("monetary_score"),
    )
    return scored.withColumn(
        "rf_code", F.concat(F.col("recency_score").cast("string"), F.col("frequency_score").cast("string"))
    )


def clean_transactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(invoice_lines(spark, data_dir), cap=True)


def top_selling_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with the largest sold quantity (a top-k report)."""
    per_code = clean_lines(invoice_lines(spark, data_dir)).groupBy("stock_code").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        F.count_distinct("invoice").alias("invoices"),
    )
    top = per_code.orderBy(F.desc("total_quantity"), F.asc("stock_code")).limit(k)
    w = Window.orderBy(F.desc("total_quantity"), F.asc("stock_code"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "stock_code", "total_quantity", "revenue",
        F.col("invoices").cast("long"),
    )


def description_lookup(lines: DataFrame) -> DataFrame:
    """First recorded description per stock code, and how many spellings it has."""
    return (
        lines.where(F.col("description").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.min_by("description", F.struct("loaded_at", "invoice_date", "description")).alias("description"),
            F.count_distinct("description").alias("variants"),
        )
    )


def product_description_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return description_lookup(invoice_lines(spark, data_dir))


MIGRATION_FROM = "2023-12-11 00:00:00"


def segments_at_both(lines: DataFrame, first: str = MIGRATION_FROM, second: str = AS_OF) -> DataFrame:
    """Each customer's segment at two dates, known from earlier lines only, and the spend between them."""
    clean = clean_lines(lines)
    sides = []
    for date, name in ((first, "from_segment"), (second, "to_segment")):
        metrics = materialize(rfm_metrics(clean.where(F.col("invoice_date") < ntz(date)), date))
        if metrics.isEmpty():
            sides.append(metrics.select("customer_id", F.lit("none").alias(name)))
        else:
            sides.append(rfm_segments(rfm_scores(metrics)).select("customer_id", F.col("segment").alias(name)))
    between = clean.where((F.col("invoice_date") >= ntz(first)) & (F.col("invoice_date") < ntz(second)))
    spend = between.groupBy("customer_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("spend"))
    both = sides[1].join(sides[0], "customer_id", "left").join(spend, "customer_id", "left")
    return both.select("customer_id", F.coalesce("from_segment", F.lit("none")).alias("from_segment"), "to_segment", F.coalesce("spend", F.lit(0.0)).alias("spend"))


def segment_migration(customers: DataFrame) -> DataFrame:
    """Customers and spend of each pair of segments, and the share of those who started alike."""
    pairs = customers.groupBy("from_segment", "to_segment").agg(F.count("*").alias("customers"), F.sum("spend").alias("spend"))
    alike = F.sum("customers").over(Window.partitionBy("from_segment"))
    return pairs.select("from_segment", "to_segment", "customers", (F.col("customers") / alike).alias("share"), "spend")


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who became loyal within a year, who slipped, and what they spent."""
    return segment_migration(segments_at_both(invoice_lines(spark, data_dir)))


def approx_product_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct buyers and exact line count per stock code and country."""
    return (
        clean_lines(invoice_lines(spark, data_dir))
        .groupBy("stock_code", "country")
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("long").alias("buyers"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


# Reference SQL (DuckDB) for the exact retail queries, over tables registered as views.
_CLEAN_SQL = """
clean AS (
  SELECT * FROM invoice_lines
  WHERE customer_id IS NOT NULL AND description IS NOT NULL AND strpos(invoice, 'C') = 0
    AND quantity > 0 AND price > 0
)"""

RFM_METRICS_SQL = f"""
WITH {_CLEAN_SQL}
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '2024-12-11 00:00:00') - epoch_us(max(invoice_date))) / 86400000000.0) AS BIGINT) AS recency,
       CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
       CAST(sum(quantity * price) AS DOUBLE) AS monetary
FROM clean GROUP BY customer_id HAVING sum(quantity * price) > 0
"""

_RFM_SCORED_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
e AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS rq,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mq, count(*) AS n FROM m),
s AS (
  SELECT m.*,
    CAST(6 - (1 + (recency > rq[1])::INT + (recency > rq[2])::INT + (recency > rq[3])::INT + (recency > rq[4])::INT) AS INTEGER) AS recency_score,
    CAST(1 + (monetary > mq[1])::INT + (monetary > mq[2])::INT + (monetary > mq[3])::INT + (monetary > mq[4])::INT AS INTEGER) AS monetary_score,
    row_number() OVER (ORDER BY frequency, customer_id) AS r, n
  FROM m, e
),
f AS (
  SELECT *, CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (r - 1) / (n - 1))) END AS INTEGER) AS frequency_score
  FROM s
),
g AS (
  SELECT *, recency_score::VARCHAR || frequency_score::VARCHAR AS rfm_score,
    CASE
      WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating'
      WHEN recency_score <= 2 AND frequency_score <= 4 THEN 'at_Risk'
      WHEN recency_score <= 2 THEN 'cant_loose'
      WHEN recency_score = 3 AND frequency_score <= 2 THEN 'about_to_sleep'
      WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
      WHEN recency_score = 3 THEN 'loyal_customers'
      WHEN recency_score = 4 AND frequency_score = 1 THEN 'promising'
      WHEN recency_score = 4 AND frequency_score <= 3 THEN 'potential_loyalists'
      WHEN recency_score = 4 THEN 'loyal_customers'
      WHEN frequency_score = 1 THEN 'new_customers'
      WHEN frequency_score <= 3 THEN 'potential_loyalists'
      ELSE 'champions'
    END AS segment
  FROM f
)"""

RFM_SEGMENTATION_SQL = _RFM_SCORED_SQL + """
SELECT customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score, rfm_score, segment FROM g
"""

RFM_SCORES_SQL = _RFM_SCORED_SQL + """
SELECT customer_id, recency_score, frequency_score, monetary_score, rfm_score AS rf_code FROM g
"""

RFM_SEGMENT_SUMMARY_SQL = _RFM_SCORED_SQL + """
SELECT segment, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       avg(monetary) AS mean_monetary, sum(monetary) AS total_monetary
FROM g GROUP BY segment
"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH {_CLEAN_SQL},
q AS (SELECT quantile_cont(quantity, 0.01) AS q1, quantile_cont(quantity, 0.99) AS q9,
             quantile_cont(price, 0.01) AS p1, quantile_cont(price, 0.99) AS p9 FROM clean),
f AS (SELECT q1 - 1.5 * (q9 - q1) AS qlo, q9 + 1.5 * (q9 - q1) AS qhi,
             p1 - 1.5 * (p9 - p1) AS plo, p9 + 1.5 * (p9 - p1) AS phi FROM q),
c AS (
  SELECT invoice, stock_code, description,
         CASE WHEN quantity < qlo THEN qlo WHEN quantity > qhi THEN qhi ELSE quantity END::DOUBLE AS quantity,
         invoice_date,
         CASE WHEN price < plo THEN plo WHEN price > phi THEN phi ELSE price END::DOUBLE AS price,
         customer_id, country
  FROM clean, f
)
SELECT *, quantity * price AS total_price FROM c
"""

TOP_SELLING_PRODUCTS_SQL = f"""
WITH {_CLEAN_SQL},
p AS (SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(quantity * price) AS revenue,
             CAST(count(DISTINCT invoice) AS BIGINT) AS invoices FROM clean GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, stock_code) AS INTEGER) AS rank,
       stock_code, total_quantity, revenue, invoices
FROM p ORDER BY total_quantity DESC, stock_code LIMIT 20
"""

PRODUCT_DESCRIPTION_LOOKUP_SQL = """
SELECT stock_code,
       first(description ORDER BY loaded_at, invoice_date, description) AS description,
       CAST(count(DISTINCT description) AS BIGINT) AS variants
FROM invoice_lines WHERE description IS NOT NULL GROUP BY stock_code
"""


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Buyers and spend per month of first purchase and months since then, months without buyers included."""
    active = lines.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum(F.col("quantity") * F.col("price")).alias("spend")
    )
    dated = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cells = materialize(dated.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend")))
    last = F.lit(cells.agg(F.max("month")).first()[0]).cast("date")
    months = F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))).alias("month")
    grid = cells.where("cohort = month").select("cohort", F.col("customers").alias("cohort_size"), months)
    customers = F.coalesce("customers", F.lit(0))
    return grid.join(cells, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size",
        customers.alias("customers"), (customers / F.col("cohort_size")).alias("retention"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(clean_lines(invoice_lines(spark, data_dir)))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH l AS (SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, quantity * price AS spend
           FROM invoice_lines
           WHERE customer_id IS NOT NULL AND description IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0 AND price > 0),
f AS (SELECT customer_id, min(month) AS cohort FROM l GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
m AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM l), (SELECT max(month) FROM l), INTERVAL 1 MONTH)) AS DATE) AS month),
b AS (SELECT cohort, month, count(DISTINCT customer_id) AS customers, sum(spend) AS spend FROM l JOIN f USING (customer_id) GROUP BY ALL)
SELECT s.cohort, CAST(datediff('month', s.cohort, m.month) AS INTEGER) AS months_since, cohort_size,
       coalesce(customers, 0) AS customers, coalesce(customers, 0) / cohort_size AS retention, coalesce(spend, 0) AS spend
FROM s JOIN m ON m.month >= s.cohort LEFT JOIN b ON b.cohort = s.cohort AND b.month = m.month
"""
