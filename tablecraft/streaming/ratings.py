"""Per-film rating statistics kept current from a stream of ratings with re-ratings.

The upserted state is one row per (user, film): the rating with the latest
``rated_at`` (ties: the larger rating), merged per micro-batch into a
versioned table.  Film statistics are an aggregate over that current table,
so arrival order and batch boundaries do not change them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import stream_path, table_schema
from .versioned import VersionedTable


def latest_per_pair(df: DataFrame) -> DataFrame:
    pick = F.max_by(F.struct("rated_at", "rating"), F.struct("rated_at", "rating"))
    return df.groupBy("user_id", "movie_id").agg(pick.alias("p")).select("user_id", "movie_id", "p.rated_at", "p.rating")


def merge_ratings(batch: DataFrame, batch_id: int, current: VersionedTable) -> None:
    fresh = latest_per_pair(batch.select("user_id", "movie_id", "rating", "rated_at"))
    old = current.read_before(batch_id)
    merged = fresh if old is None else latest_per_pair(old.unionByName(fresh))
    current.write(merged, batch_id)


def movie_stats(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("mean_rating"), F.max("rated_at").alias("last_rated_at")
    )


def run_rating_upsert(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(table_schema("movie_ratings"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    current = VersionedTable(spark, f"{table_dir}/current")
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, bid: merge_ratings(df, bid, current))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = current.latest()
    if latest is None:
        return spark.createDataFrame([], "movie_id bigint, raters bigint, mean_rating double, last_rated_at timestamp_ntz")
    return movie_stats(latest)


def rating_stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, f"rating-upsert-{uuid.uuid4().hex}")
    return run_rating_upsert(spark, stream_path(data_dir, "movie_ratings"), f"{run}/table", f"{run}/checkpoint")


RATING_STREAM_MOVIE_STATS_SQL = """
WITH c AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
           FROM movie_ratings GROUP BY user_id, movie_id)
SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at FROM c GROUP BY movie_id
"""
