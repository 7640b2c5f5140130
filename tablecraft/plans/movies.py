"""Collaborative filtering over film ratings: user-based, item-based and hybrid picks.

Nothing is pivoted into a user-by-film matrix.  Ratings stay a long table;
popular films are found with one count and a semi-join; target users' films
are joined to other raters on the film key, and similarity statistics are
aggregated per (target, neighbour) or, for film pairs, via per-task Gram sums
(``operators.similarity``).  Top-n lists use ``row_number() <= n`` per group,
which Spark evaluates as a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.materialize import materialize
from ..operators.ranking import top_n_per_group
from ..operators.similarity import item_correlations
from ..sources.tables import read_table

MIN_RATINGS = 1000
SAMPLE_SEED = 0
SAMPLE_USERS = 10
OVERLAP_SHARE = 0.8
MIN_CORR = 0.4
TOP_N = 5


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def movies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def popular_ratings(ratings: DataFrame, movies: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Mean rating per (user, film) for films of the catalogue with more than ``min_count`` rating rows."""
    counts = ratings.groupBy("movie_id").count().where(F.col("count") > min_count)
    popular = counts.join(movies, "movie_id", "left_semi").select("movie_id")
    kept = ratings.join(broadcast_if_small(popular), "movie_id", "left_semi")
    return kept.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))


def sample_users(matrix: DataFrame, n: int = SAMPLE_USERS, seed: int = SAMPLE_SEED) -> DataFrame:
    """``n`` users chosen by the md5 of ``'<seed>:<user_id>'``: reproducible and partition-independent."""
    watched = matrix.groupBy("user_id").agg(F.count(F.lit(1)).alias("watched"))
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    return watched.orderBy(key).limit(n)


def overlap_neighbours(matrix: DataFrame, targets: DataFrame, share: float = OVERLAP_SHARE) -> DataFrame:
    target_items = matrix.join(broadcast_if_small(targets.select("user_id")), "user_id", "left_semi").select(
        F.col("user_id").alias("target_user"), "movie_id"
    )
    sizes = target_items.groupBy("target_user").agg(F.count(F.lit(1)).alias("w"))
    others = matrix.select(F.col("user_id").alias("neighbour"), "movie_id")
    common = (
        others.join(broadcast_if_small(target_items), "movie_id")
        .where(F.col("neighbour") != F.col("target_user"))
        .groupBy("target_user", "neighbour")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    return (
        common.join(F.broadcast(sizes), "target_user")
        .where(F.col("common") > F.lit(share) * F.col("w"))
        .select("target_user", "neighbour", "common", (F.col("common") / F.col("w")).alias("share"))
    )


def similar_users(matrix: DataFrame, neighbours: DataFrame, min_corr: float = MIN_CORR) -> DataFrame:
    pairs = broadcast_if_small(neighbours.select("target_user", "neighbour"))
    t = matrix.select(F.col("user_id").alias("target_user"), "movie_id", F.col("rating").alias("rt"))
    v = matrix.select(F.col("user_id").alias("neighbour"), "movie_id", F.col("rating").alias("rv"))
    t = t.join(pairs.select("target_user").distinct(), "target_user", "left_semi")
    joined = t.join(pairs, "target_user").join(v, ["neighbour", "movie_id"])
    den = F.stddev_samp("rt") * F.stddev_samp("rv")
    corr = F.try_divide(F.covar_samp("rt", "rv"), F.nullif(den, F.lit(0.0)))
    stats = joined.groupBy("target_user", "neighbour").agg(corr.alias("corr"))
    return stats.where(F.col("corr").isNotNull() & (F.round("corr", 10) >= min_corr))


def user_based(ratings: DataFrame, movies: DataFrame, similar: DataFrame, n: int = TOP_N) -> DataFrame:
    """Mean of correlation x rating over every rating row of a target's similar users."""
    sim = broadcast_if_small(similar.select("target_user", F.col("neighbour").alias("user_id"), "corr"))
    weighted = ratings.join(sim, "user_id").select("target_user", "movie_id", (F.col("corr") * F.col("rating")).alias("w"))
    scores = weighted.groupBy("target_user", "movie_id").agg(F.avg("w").alias("score"))
    top = top_n_per_group(scores, ["target_user"], [F.desc(F.round("score", 10)), F.asc("movie_id")], n)
    return top.join(movies.select("movie_id", "title"), "movie_id").select(
        "target_user", "rank", "movie_id", "title", "score"
    )


def latest_top_rated(ratings: DataFrame, value: float = 5.0) -> DataFrame:
    """Each user's most recent film rated ``value`` (ties: smaller film id), as one aggregate."""
    top = ratings.where(F.col("rating") == value)
    order = F.struct(F.col("rated_at"), (-F.col("movie_id")).alias("neg_id"))
    pick = F.max_by(F.struct("movie_id", "rated_at"), order)
    return top.groupBy("user_id").agg(pick.alias("p")).select("user_id", "p.movie_id", "p.rated_at")


def item_based(matrix: DataFrame, movies: DataFrame, n: int = TOP_N) -> DataFrame:
    corr = item_correlations(matrix, "user_id", "movie_id", "rating").where(F.col("corr").isNotNull())
    cand = corr.select(F.col("item_a").alias("seed_movie"), F.col("item_b").alias("movie_id"), "corr")
    top = top_n_per_group(cand, ["seed_movie"], [F.desc(F.round("corr", 10)), F.asc("movie_id")], n)
    return top.join(movies.select("movie_id", "title"), "movie_id").select("seed_movie", "rank", "movie_id", "title", "corr")


def hybrid(user_picks: DataFrame, item_picks: DataFrame, seeds: DataFrame, targets: DataFrame, movies: DataFrame) -> DataFrame:
    seeded = (
        seeds.join(targets.select("user_id"), "user_id", "left_semi")
        .select(F.col("user_id").alias("target_user"), F.col("movie_id").alias("seed_movie"))
        .join(item_picks.select("seed_movie", "movie_id"), "seed_movie")
        .select("target_user", "movie_id", F.lit(False).alias("u"), F.lit(True).alias("i"))
    )
    users = user_picks.join(targets.select(F.col("user_id").alias("target_user")), "target_user", "left_semi").select(
        "target_user", "movie_id", F.lit(True).alias("u"), F.lit(False).alias("i")
    )
    both = users.unionByName(seeded).groupBy("target_user", "movie_id").agg(
        F.bool_or("u").alias("from_user_based"), F.bool_or("i").alias("from_item_based")
    )
    return both.join(movies.select("movie_id", "title"), "movie_id").select(
        "target_user", "movie_id", "title", "from_user_based", "from_item_based"
    )


def rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    agg = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("raters"), F.avg("rating").alias("mean_rating")
    )
    return movies.join(agg, "movie_id", "left").select(
        "movie_id", "title", "genres",
        F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
        F.coalesce("raters", F.lit(0)).cast("long").alias("raters"),
        "mean_rating",
    )


# -- query bindings ------------------------------------------------------------


class Recommender:
    """The shared intermediate tables of one recommendation run.

    Each is checkpointed when first needed, so the later steps (and their
    size checks before broadcasting) reuse it instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, min_count: int = MIN_RATINGS):
        self.ratings = ratings_table(spark, data_dir)
        self.movies = movies_table(spark, data_dir)
        self.means = materialize(popular_ratings(self.ratings, self.movies, min_count))
        self._targets = None
        self._neighbours = None
        self._similar = None

    @property
    def matrix(self) -> DataFrame:
        """The mean ratings with the films' titles, which are not written with every rating."""
        titles = self.movies.select("movie_id", "title")
        return self.means.join(titles, "movie_id").select("user_id", "movie_id", "title", "rating")

    @property
    def targets(self) -> DataFrame:
        if self._targets is None:
            self._targets = materialize(sample_users(self.means))
        return self._targets

    @property
    def neighbours(self) -> DataFrame:
        if self._neighbours is None:
            self._neighbours = materialize(overlap_neighbours(self.means, self.targets))
        return self._neighbours

    @property
    def similar(self) -> DataFrame:
        if self._similar is None:
            self._similar = materialize(similar_users(self.means, self.neighbours))
        return self._similar

    def user_based(self) -> DataFrame:
        return user_based(self.ratings, self.movies, self.similar)

    def item_based(self) -> DataFrame:
        return item_based(self.means, self.movies)

    def hybrid(self) -> DataFrame:
        return hybrid(self.user_based(), self.item_based(), latest_top_rated(self.ratings), self.targets, self.movies)


def popular_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).matrix


def sample_target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).targets


def overlap_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).neighbours


def similar_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).similar


def user_based_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).user_based()


def item_based_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).item_based()


def hybrid_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).hybrid()


def latest_top_rated_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_top_rated(ratings_table(spark, data_dir))


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_counts(ratings_table(spark, data_dir), movies_table(spark, data_dir))


# Reference SQL (DuckDB), parameterised by the popularity threshold.
def popular_sql(min_count: int = MIN_RATINGS) -> str:
    return f"""
p AS (SELECT movie_id FROM movie_ratings GROUP BY movie_id HAVING count(*) > {min_count}),
pm AS (SELECT r.user_id, r.movie_id, m.title, avg(r.rating) AS rating FROM movie_ratings r
       JOIN p USING (movie_id) JOIN movies m USING (movie_id) GROUP BY r.user_id, r.movie_id, m.title),
tg AS (SELECT user_id, count(*) AS watched FROM pm GROUP BY user_id ORDER BY md5('0:' || user_id::VARCHAR) LIMIT 10),
tw AS (SELECT pm.user_id AS target_user, movie_id, rating FROM pm JOIN tg USING (user_id)),
ov AS (SELECT tw.target_user, pm.user_id AS neighbour, count(*) AS common,
              count(*) / (SELECT count(*) FROM tw t2 WHERE t2.target_user = tw.target_user) AS share
       FROM tw JOIN pm USING (movie_id) WHERE pm.user_id != tw.target_user GROUP BY tw.target_user, pm.user_id
       HAVING count(*) > 0.8 * (SELECT count(*) FROM tw t2 WHERE t2.target_user = tw.target_user)),
sm AS (SELECT ov.target_user, ov.neighbour,
              CASE WHEN count(*) < 2 OR stddev_samp(tw.rating) = 0 OR stddev_samp(pm.rating) = 0 THEN NULL
                   ELSE corr(tw.rating, pm.rating) END AS corr
       FROM ov JOIN tw ON tw.target_user = ov.target_user JOIN pm ON pm.user_id = ov.neighbour AND pm.movie_id = tw.movie_id
       GROUP BY ov.target_user, ov.neighbour),
su AS (SELECT * FROM sm WHERE corr IS NOT NULL AND round(corr, 10) >= 0.4),
ub AS (SELECT su.target_user, r.movie_id, avg(su.corr * r.rating) AS score FROM su JOIN movie_ratings r ON r.user_id = su.neighbour
       GROUP BY su.target_user, r.movie_id),
ubr AS (SELECT target_user, CAST(row_number() OVER (PARTITION BY target_user ORDER BY round(score, 10) DESC, movie_id) AS INTEGER) AS rank,
               movie_id, score FROM ub),
ic AS (SELECT a.movie_id AS seed_movie, b.movie_id,
              CASE WHEN count(*) < 2 OR stddev_samp(a.rating) = 0 OR stddev_samp(b.rating) = 0 THEN NULL
                   ELSE corr(a.rating, b.rating) END AS corr
       FROM pm a JOIN pm b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY a.movie_id, b.movie_id),
ir AS (SELECT seed_movie, CAST(row_number() OVER (PARTITION BY seed_movie ORDER BY round(corr, 10) DESC, movie_id) AS INTEGER) AS rank,
              movie_id, corr FROM ic WHERE corr IS NOT NULL),
lt AS (SELECT user_id, arg_max(movie_id, (rated_at, -movie_id)) AS movie_id FROM movie_ratings WHERE rating = 5.0 GROUP BY user_id)"""


def _with(min_count: int, body: str) -> str:
    return "WITH " + popular_sql(min_count) + "\n" + body


def popular_movie_ratings_sql(m: int = MIN_RATINGS) -> str:
    return _with(m, "SELECT user_id, movie_id, title, rating FROM pm")


def sample_target_users_sql(m: int = MIN_RATINGS) -> str:
    return _with(m, "SELECT user_id, watched FROM tg")


def overlap_neighbours_sql(m: int = MIN_RATINGS) -> str:
    return _with(m, "SELECT target_user, neighbour, common, share FROM ov")


def similar_users_sql(m: int = MIN_RATINGS) -> str:
    return _with(m, "SELECT target_user, neighbour, corr FROM su")


def user_based_sql(m: int = MIN_RATINGS) -> str:
    return _with(m, "SELECT target_user, rank, movie_id, title, score FROM ubr JOIN movies USING (movie_id) WHERE rank <= 5")


def item_based_sql(m: int = MIN_RATINGS) -> str:
    return _with(m, "SELECT seed_movie, rank, movie_id, title, corr FROM ir JOIN movies USING (movie_id) WHERE rank <= 5")


def hybrid_sql(m: int = MIN_RATINGS) -> str:
    return "WITH " + popular_sql(m) + """,
u AS (SELECT target_user, movie_id FROM ubr WHERE rank <= 5),
i AS (SELECT tg.user_id AS target_user, ir.movie_id FROM tg JOIN lt USING (user_id)
      JOIN ir ON ir.seed_movie = lt.movie_id WHERE ir.rank <= 5),
a AS (SELECT target_user, movie_id, true AS fu, false AS fi FROM u
      UNION ALL SELECT target_user, movie_id, false, true FROM i)
SELECT target_user, movie_id, title, bool_or(fu) AS from_user_based, bool_or(fi) AS from_item_based
FROM a JOIN movies USING (movie_id) GROUP BY target_user, movie_id, title"""


POPULAR_MOVIE_RATINGS_SQL = popular_movie_ratings_sql()
SAMPLE_TARGET_USERS_SQL = sample_target_users_sql()
OVERLAP_NEIGHBOURS_SQL = overlap_neighbours_sql()
SIMILAR_USERS_SQL = similar_users_sql()
USER_BASED_MOVIE_RECOMMENDATIONS_SQL = user_based_sql()
ITEM_BASED_MOVIE_RECOMMENDATIONS_SQL = item_based_sql()
HYBRID_MOVIE_RECOMMENDATIONS_SQL = hybrid_sql()

LATEST_TOP_RATED_MOVIE_SQL = """
SELECT user_id, arg_max(movie_id, (rated_at, -movie_id)) AS movie_id, max(rated_at) AS rated_at
FROM movie_ratings WHERE rating = 5.0 GROUP BY user_id
"""

MOVIE_RATING_COUNTS_SQL = """
SELECT m.movie_id, m.title, m.genres, CAST(count(r.user_id) AS BIGINT) AS ratings,
       CAST(count(DISTINCT r.user_id) AS BIGINT) AS raters, avg(r.rating) AS mean_rating
FROM movies m LEFT JOIN movie_ratings r USING (movie_id) GROUP BY m.movie_id, m.title, m.genres
"""
