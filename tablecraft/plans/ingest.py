"""Invoice ingestion: declared-schema read, rule tagging, valid and quarantine outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, table_columns

INPUT_COLUMNS = table_columns("invoice_lines")


def _rules():
    """Validation rules in the order they are checked; the first failing rule names the status."""
    return [
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_description", F.col("description").isNull()),
        ("credit_note", F.col("invoice").contains("C")),
        ("adjustment", F.col("invoice").startswith("A")),
        ("bad_quantity", F.col("quantity") <= 0),
        ("bad_price", F.col("price") <= 0),
    ]


def tag_lines(lines: DataFrame) -> DataFrame:
    """Every input line with ``status``: the first failed rule, ``repeat`` or ``valid``.

    Identical lines are counted with one aggregate on all columns (map-side
    combined), then expanded back to one row per copy; only the first copy of
    an otherwise valid group is ``valid``.
    """
    groups = lines.groupBy(*INPUT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    rows = groups.select(*INPUT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    status = None
    for name, cond in _rules():
        status = F.when(cond, F.lit(name)) if status is None else status.when(cond, F.lit(name))
    status = status.when(F.col("_copy") > 1, F.lit("repeat")).otherwise(F.lit("valid"))
    return rows.select(*INPUT_COLUMNS, status.alias("status"))


def invoice_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_lines(read_table(spark, data_dir, "invoice_lines", strict=True))


def write_ingest(tagged: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Valid lines partitioned by invoice month; everything else with its status."""
    valid = tagged.where(F.col("status") == "valid").drop("status").withColumn(
        "invoice_month", F.date_format("invoice_date", "yyyy-MM")
    )
    valid.write.mode("errorifexists").partitionBy("invoice_month").parquet(valid_path)
    tagged.where(F.col("status") != "valid").write.mode("errorifexists").parquet(quarantine_path)


_PART = ", ".join(INPUT_COLUMNS)
INVOICE_INGEST_VALIDATION_SQL = f"""
SELECT {_PART},
  CASE WHEN customer_id IS NULL THEN 'missing_customer'
       WHEN description IS NULL THEN 'missing_description'
       WHEN strpos(invoice, 'C') > 0 THEN 'credit_note'
       WHEN starts_with(invoice, 'A') THEN 'adjustment'
       WHEN quantity <= 0 THEN 'bad_quantity'
       WHEN price <= 0 THEN 'bad_price'
       WHEN row_number() OVER (PARTITION BY {_PART}) > 1 THEN 'repeat'
       ELSE 'valid' END AS status
FROM invoice_lines
"""
