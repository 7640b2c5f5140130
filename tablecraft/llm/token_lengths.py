"""Exact token counts of a corpus for every context limit.

Documents are encoded once and aggregated by their encoded length.  All totals,
quantiles and truncated totals then come from sums over that histogram, which has
one row for each distinct length and not for each document.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.batches import add_columns, read_table, stored
from tablecraft.llm.tokens import encoding, read_ranks

BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of documents (`n_documents`) for each encoded length (`n_tokens`); null and empty texts have length 0."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def count(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        encode = encoding(ranks.value).encode_ordinary
        return {"n_tokens": pa.array([len(encode(t.as_py() or "")) for t in batch.column("text")], pa.int64())}

    return add_columns(docs.select("text"), count, {"n_tokens": "long"}, drop=("text",)).groupBy("n_tokens").agg(F.count("*").alias("n_documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, for every limit equal to a length that occurs.

    Returns `context_limit`, `n_documents` of exactly that length, `n_longer`
    documents that would be cut, `n_tokens_kept` when every document is cut at the
    limit, `n_tokens_lost`, and `quantile`, the share of documents that fit.  Between
    two rows the kept total grows by the lower row's `n_longer` with each token.
    Sums run within blocks of lengths, then over the blocks.
    """
    h = histogram.select(F.col("n_tokens").alias("context_limit"), "n_documents").withColumn("block", F.floor(F.col("context_limit") / BLOCK))
    h = h.withColumn("tokens", F.col("context_limit") * F.col("n_documents"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = h.groupBy("block").agg(F.sum("n_documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select("block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_after") for c in "dt"])
    within = Window.partitionBy("block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("n_documents").over(within), F.lit(0)) + F.col("d_after")
    beyond = F.coalesce(F.sum("tokens").over(within), F.lit(0)) + F.col("t_after")
    total = h.agg(F.sum("n_documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    rows = h.join(blocks, "block").select("context_limit", "n_documents", longer.alias("n_longer"), (beyond - longer * F.col("context_limit")).alias("n_tokens_lost"))
    return rows.join(F.broadcast(total)).select(
        "context_limit",
        "n_documents",
        "n_longer",
        (F.col("all_tokens") - F.col("n_tokens_lost")).alias("n_tokens_kept"),
        "n_tokens_lost",
        (1 - F.col("n_longer") / F.col("all_documents")).alias("quantile"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens that every context limit keeps, over the whole corpus."""
    return context_limits(stored(length_histogram(read_table(spark, sf_dir, "documents"))))
