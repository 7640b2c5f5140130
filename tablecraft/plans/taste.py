"""Every user's taste from all ratings: a rating forecast for any film, and films to see next.

A forecast is the overall mean, plus how much better a film is rated than others, plus how
generous the user is, plus what the user's and the film's latent factors add.  Offsets are
pulled towards 0 where there are few ratings.  Factors are fitted by alternating least
squares on what the offsets leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from ..operators.ranking import RANK, global_rank
from ..sources.tables import read_table

RANK_OF_FACTORS = 8
PULL = 4.0
PENALTY = 0.3
SEED = 3
LOWEST, HIGHEST = 0.5, 5.0
MOST_FILMS = 200_000
USERS_AT_ONCE = 256


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating of each user and film; of several at one time the largest."""
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    return ratings.groupBy("user_id", "movie_id").agg(latest).select("user_id", "movie_id", "latest.rating", "latest.rated_at")


def latest_of_each_user(current: DataFrame) -> DataFrame:
    """The last film that each user of two films or more rated; of several at one time the smallest id."""
    last = F.max(F.struct("rated_at", (-F.col("movie_id")).alias("back"), "rating")).alias("last")
    found = current.groupBy("user_id").agg(F.count("*").alias("n"), last).where("n > 1")
    return found.select("user_id", (-F.col("last.back")).alias("movie_id"), "last.rating")


@dataclass(frozen=True)
class TasteModel:
    """Offsets and factors: `users` by user_id, `films` by movie_id."""

    mean: float
    users: DataFrame
    films: DataFrame

    def forecast(self, pairs: DataFrame) -> DataFrame:
        """Add `prediction` to pairs of user_id and movie_id; what the model doesn't know adds nothing."""
        known = pairs.join(self.films, "movie_id", "left").join(self.users, "user_id", "left")
        total: Column = F.lit(self.mean) + F.coalesce("film_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0))
        for i in range(RANK_OF_FACTORS):
            total += F.coalesce(F.col("film_factors")[i] * F.col("user_factors")[i], F.lit(0.0))
        return known.select(*pairs.columns, F.least(F.greatest(total, F.lit(LOWEST)), F.lit(HIGHEST)).alias("prediction"))


def _offsets(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.groupBy(key).agg((F.sum("left") / (F.count("*") + PULL)).alias(name))


def fit_taste(train: DataFrame) -> TasteModel:
    """Fit offsets and factors to ratings with one row per user and film."""
    mean = train.agg(F.avg("rating")).first()[0]
    if mean is None:
        mean = (LOWEST + HIGHEST) / 2
    left = train.select("user_id", "movie_id", (F.col("rating") - mean).alias("left"))
    films = materialize(_offsets(left, "movie_id", "film_offset"))
    left = left.join(films, "movie_id").withColumn("left", F.col("left") - F.col("film_offset"))
    users = materialize(_offsets(left, "user_id", "user_offset"))

    # the solver wants 32-bit ids without gaps
    users = materialize(global_rank(users, ["user_id"], tie_breaker=False).withColumn("user", F.col(RANK).cast("int")).drop(RANK))
    films = materialize(global_rank(films, ["movie_id"], tie_breaker=False).withColumn("film", F.col(RANK).cast("int")).drop(RANK))
    rest = materialize(left.drop("film_offset").join(films, "movie_id").join(users, "user_id").select("user", "film", (F.col("left") - F.col("user_offset")).cast("float").alias("left")))
    if rest.isEmpty():
        none = F.lit(None).cast("array<float>")
        return TasteModel(mean, users.withColumn("user_factors", none).drop("user"), films.withColumn("film_factors", none).drop("film"))
    solver = ALS(rank=RANK_OF_FACTORS, maxIter=8, regParam=PENALTY, userCol="user", itemCol="film", ratingCol="left", seed=SEED)
    factors = solver.fit(rest)
    users = users.join(factors.userFactors.select(F.col("id").alias("user"), F.col("features").alias("user_factors")), "user", "left").drop("user")
    films = films.join(factors.itemFactors.select(F.col("id").alias("film"), F.col("features").alias("film_factors")), "film", "left").drop("film")
    return TasteModel(mean, materialize(users), materialize(films))


def unseen_picks(model: TasteModel, ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The `n` films with the highest forecast that each user has never rated; ties to the smaller id.

    The catalogue's offsets and factors go to every task, so it may hold `MOST_FILMS` films at most.
    """
    catalogue = movies.select("movie_id").distinct().join(model.films, "movie_id", "left").orderBy("movie_id").limit(MOST_FILMS + 1).toPandas()
    if len(catalogue) > MOST_FILMS:
        raise ValueError(f"the catalogue has more than {MOST_FILMS} films")
    ids, offsets = catalogue["movie_id"].to_numpy(), catalogue["film_offset"].fillna(0).to_numpy(float)
    factors = _matrix(catalogue["film_factors"])

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), USERS_AT_ONCE):
                some = batch.iloc[start : start + USERS_AT_ONCE]
                scores = _matrix(some["user_factors"]) @ factors.T + offsets
                for row, seen in enumerate(some["seen"]):
                    at = np.searchsorted(ids, seen)
                    at = np.minimum(at, len(ids) - 1)
                    scores[row, at[ids[at] == seen]] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                best = np.take_along_axis(scores, order, axis=1)
                row, rank = np.nonzero(np.isfinite(best))
                forecast = model_mean + some["user_offset"].fillna(0).to_numpy(float)[row] + best[row, rank]
                yield pd.DataFrame({"user_id": some["user_id"].to_numpy()[row], "rank": rank + 1, "movie_id": ids[order[row, rank]], "prediction": forecast.clip(LOWEST, HIGHEST)})

    model_mean = model.mean
    seen = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    return seen.join(model.users, "user_id", "left").mapInPandas(pick, "user_id long, rank int, movie_id long, prediction double")


def _matrix(factors: pd.Series) -> np.ndarray:
    none = np.zeros(RANK_OF_FACTORS)
    return np.array([none if f is None or np.ndim(f) == 0 else f for f in factors], float).reshape(len(factors), RANK_OF_FACTORS)


@dataclass(frozen=True)
class TasteTest:
    predictions: DataFrame
    model: TasteModel
    train: DataFrame

    def errors(self) -> dict[str, float | None]:
        """Root mean squared error of the forecasts, and of each film's mean rating in their place."""
        means = self.train.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
        plain = self.predictions.join(means, "movie_id", "left").withColumn("mean", F.coalesce("mean", F.lit(self.model.mean)))
        return plain.agg(*[F.sqrt(F.avg((F.col(c) - F.col("rating")) ** 2)).alias(name) for c, name in (("prediction", "model"), ("mean", "film_means"))]).first().asDict()


def rating_test(ratings: DataFrame) -> TasteTest:
    """Hold out each user's latest rating and forecast it from all others.

    Only current ratings are learned from, so an older rating of a held-out film plays no part.
    """
    current = materialize(current_ratings(ratings))
    held = materialize(latest_of_each_user(current))
    train = materialize(current.join(held, ["user_id", "movie_id"], "left_anti"))
    model = fit_taste(train)
    return TasteTest(model.forecast(held.select("user_id", "movie_id", "rating")), model, train)


def movie_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating beside its forecast from all other ratings."""
    return rating_test(read_table(spark, data_dir, "movie_ratings")).predictions
