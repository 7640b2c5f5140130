"""File and database sources and sinks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Header CSV; empty fields are missing.  Without a schema, types are inferred."""
    reader = spark.read.option("header", True).option("emptyValue", None).option("nullValue", "")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def segment_export(df: DataFrame, id_col: str, segment_col: str, path: str, only=None) -> None:
    """One CSV folder of ids per segment (``<path>/<segment_col>=<name>/``)."""
    out = df.select(id_col, segment_col)
    if only:
        out = out.where(F.col(segment_col).isin(list(only)))
    out.write.mode("errorifexists").partitionBy(segment_col).option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write a parquet table to a new path; an existing path is an error, never replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def jdbc_scan(
    spark: SparkSession, url: str, table_or_query: str, properties: Mapping[str, str] | None = None,
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None, partitions: int = 8,
) -> DataFrame:
    """A database table (parallel by ``partition_column`` ranges when given) or a pass-through query."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if table_or_query.lstrip().lower().startswith("select"):
        return reader.option("query", table_or_query).load()
    reader = reader.option("dbtable", table_or_query)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", partitions)
        )
    return reader.load()


def jdbc_sink(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace a database table with ``df`` (no index column); the caller names the table to replace."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
