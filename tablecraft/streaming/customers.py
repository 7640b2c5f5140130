"""Per-customer purchase metrics kept current from a stream of invoice lines.

Each micro-batch is reduced to one row per (customer, invoice) -- first and
last time, line count and spend -- and merged into two versioned tables: the
(customer, invoice) pairs seen so far, which make ``frequency`` an exact
distinct count even when an invoice's lines arrive in different batches, and
the customer table itself.  Lines are never dropped as late: no watermark is
needed because the merge is by key, not by event-time window.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.retail import clean_condition
from ..session import scratch_dir
from ..sources.tables import stream_path, table_schema
from .versioned import VersionedTable

CUSTOMER_COLUMNS = ["customer_id", "first_purchase", "last_purchase", "frequency", "lines", "monetary"]


def merge_customers(spark: SparkSession, batch: DataFrame, batch_id: int, pairs: VersionedTable, customers: VersionedTable) -> None:
    clean = batch.where(clean_condition())
    per_invoice = clean.groupBy("customer_id", "invoice").agg(
        F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * F.col("price")).alias("monetary"),
    )
    seen = pairs.read_before(batch_id)
    new_pairs = per_invoice.select("customer_id", "invoice")
    if seen is not None:
        new_pairs = new_pairs.join(seen, ["customer_id", "invoice"], "left_anti")
        all_pairs = seen.unionByName(new_pairs)
    else:
        all_pairs = new_pairs
    pairs.write(all_pairs, batch_id)
    fresh = new_pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_invoices"))
    delta = per_invoice.groupBy("customer_id").agg(
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
        F.sum("lines").alias("lines"), F.sum("monetary").alias("monetary"),
    ).join(fresh, "customer_id", "left")
    old = customers.read_before(batch_id)
    if old is None:
        merged = delta.select(
            "customer_id", "first_purchase", "last_purchase",
            F.coalesce("new_invoices", F.lit(0)).cast("long").alias("frequency"), F.col("lines").cast("long"), "monetary",
        )
    else:
        o = old.alias("o")
        d = delta.alias("d")
        merged = o.join(d, "customer_id", "full").select(
            "customer_id",
            F.least("o.first_purchase", "d.first_purchase").alias("first_purchase"),
            F.greatest("o.last_purchase", "d.last_purchase").alias("last_purchase"),
            (F.coalesce("o.frequency", F.lit(0)) + F.coalesce("d.new_invoices", F.lit(0))).cast("long").alias("frequency"),
            (F.coalesce("o.lines", F.lit(0)) + F.coalesce("d.lines", F.lit(0))).cast("long").alias("lines"),
            (F.coalesce("o.monetary", F.lit(0.0)) + F.coalesce("d.monetary", F.lit(0.0))).alias("monetary"),
        )
    customers.write(merged.select(*CUSTOMER_COLUMNS), batch_id)


def run_customer_upsert(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every available file of ``source``, a file, a folder or a glob pattern, (declared schema) and return the customer table."""
    reader = spark.readStream.schema(table_schema("invoice_lines"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    pairs = VersionedTable(spark, f"{table_dir}/pairs")
    customers = VersionedTable(spark, f"{table_dir}/customers")
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_customers(spark, df, bid, pairs, customers))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = customers.latest()
    if latest is None:
        return spark.createDataFrame([], "customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, frequency bigint, lines bigint, monetary double")
    return latest


def invoice_stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the invoice table into a fresh folder under the checkpoint directory."""
    run = scratch_dir(spark, f"customer-upsert-{uuid.uuid4().hex}")
    return run_customer_upsert(spark, stream_path(data_dir, "invoice_lines"), f"{run}/table", f"{run}/checkpoint")


def customer_metrics_batch(lines: DataFrame) -> DataFrame:
    """The batch answer the stream must reproduce."""
    clean = lines.where(clean_condition())
    return clean.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice").alias("frequency"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("price")).alias("monetary"),
    )


INVOICE_STREAM_CUSTOMER_UPSERT_SQL = """
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       CAST(count(DISTINCT invoice) AS BIGINT) AS frequency, count(*) AS lines, sum(quantity * price) AS monetary
FROM invoice_lines
WHERE customer_id IS NOT NULL AND description IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0 AND price > 0
GROUP BY customer_id
"""
