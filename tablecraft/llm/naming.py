"""Exact de-duplication by deterministic block naming.

Each text is cut into blocks of fixed size.  Equal blocks get equal integer names,
different blocks different ones.  Neighbouring names are then paired and the pairs
named in the same way, until one name is left for each text: texts are equal
exactly if their block counts and names are.

A name is a 64-bit bucket number, shifted, plus the content's place among the
distinct contents of its bucket in sort order.  Places above zero need different
contents in one bucket, so almost every name follows from the content alone.
All of it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import identified, read_table, stored

BLOCK_CHARS = 4096
SHIFT = 1 << 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else; a null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _name(bucket: Column, place: Column) -> Column:
    return (bucket.cast("decimal(19,0)") * F.lit(SHIFT).cast("decimal(10,0)") + place).cast("decimal(32,0)")


def _named(rows: DataFrame, keys: list[str], bucket: Callable[[Column], Column]) -> DataFrame:
    """Turn each row's array `parts` into the array `names` of their integer names."""
    parts = rows.select(*keys, F.posexplode("parts").alias("at", "part")).withColumn("bucket", bucket(F.col("part")))
    contents = parts.groupBy("bucket").agg(F.sort_array(F.collect_set("part")).alias("ordered"))
    places = stored(contents.where(F.size("ordered") > 1).select("bucket", F.posexplode("ordered").alias("place", "part")))
    if places.isEmpty():
        return rows.withColumn("names", F.transform("parts", lambda part: _name(bucket(part), F.lit(0)))).drop("parts")
    settled = parts.join(places, ["bucket", "part"], "left").withColumn("name", _name(F.col("bucket"), F.coalesce("place", F.lit(0))))
    arrays = settled.groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct("at", "name"))).alias("named"))
    return rows.drop("parts").join(arrays, keys).withColumn("names", F.col("named.name")).drop("named")


def duplicate_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS, bucket: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal but for the case of A to Z; the largest id of a group stays.

    Returns doc_id, `keep_id` (the id that stays), `group_size`, `kept` and
    `text_sha256` of the lower-cased text, one row for each row with an id.  A null
    text counts as empty; rows that share id and text both count and are both kept.
    `bucket` spreads contents over buckets; any function gives the same groups.
    """
    text = lower_ascii(F.col("text"))
    digest = F.sha2(text.cast("binary"), 256).alias("text_sha256")
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}+"), F.lit(0)))
    keys = ["doc_id", "text_sha256", "n_blocks"]
    rows = identified(docs).select(F.col("doc_id").cast("long").alias("doc_id"), digest, blocks.alias("parts")).withColumn("n_blocks", F.size("parts"))
    rows = stored(_named(rows, keys, bucket))
    done = rows.where("n_blocks = 1")
    while not (rows := rows.where(F.size("names") > 1)).isEmpty():
        pairs = F.transform(F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2)), lambda i: F.struct(F.get("names", 2 * i).alias("left"), F.get("names", 2 * i + 1).alias("right")))
        rows = stored(_named(rows.withColumn("parts", pairs).drop("names"), keys, bucket))
        done = done.unionByName(rows.where(F.size("names") == 1))
    done = done.select("doc_id", "text_sha256", "n_blocks", F.get("names", F.lit(0)).alias("name"))
    groups = done.groupBy("n_blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return done.join(groups, ["n_blocks", "name"]).select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return duplicate_groups(read_table(spark, sf_dir, "documents"))
