"""Churn probabilities from models that have not seen the subscriber."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import recipes
from ..operators.logistic import LogisticModel, fit_logistic
from ..operators.materialize import materialize, sized
from ..operators.prep import OneHotEncoder
from ..sources.tables import read_table
from .evaluation import hash_unit

FOLDS = 5
SEED = 11
KEYS = ["customer_id", "churn"]


def churn_inputs(subscribers: DataFrame, levels: OneHotEncoder | None = None) -> tuple[DataFrame, OneHotEncoder]:
    """Numbers for every input, with one indicator per text value.

    Nothing is learned from the rows but which text values exist; a subscriber who was
    never charged has a total of 0.
    """
    total = F.coalesce(recipes.parsed_total_charges(), F.lit(0.0))
    rows = recipes.subscriber_features(subscribers.withColumn("total", total)).drop("total_charges")
    text = [name for name, kind in rows.dtypes if kind == "string" and name not in KEYS]
    levels = levels or OneHotEncoder.fit(rows, text, drop_first=False)
    rows = levels.transform(rows)
    return rows.fillna(0, subset=[c for c in rows.columns if c not in KEYS]), levels


def model_features(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in (*KEYS, "fold")]


def out_of_fold(subscribers: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """`churn`, `fold` and `probability` per subscriber, each fold scored by a model of the others."""
    rows, _ = churn_inputs(subscribers)
    features = model_features(rows)
    fold = F.least(F.floor(hash_unit("customer_id", seed) * folds), F.lit(folds - 1)) + 1
    # model features may be named like an SQL expression, so they get plain names
    plain = [F.col(f"`{c}`").alias(f"x{i}") for i, c in enumerate(features)]
    rows = materialize(sized(rows.select("customer_id", (F.col("churn") == "Yes").cast("int").alias("churn"), fold.cast("int").alias("fold"), *plain)))
    models = fit_logistic(rows, [f"x{i}" for i in range(len(features))], "churn", "fold", range(1, folds + 1), standardize=True)
    own = reduce(lambda found, f: found.when(F.col("fold") == f + 1, models[f].probability()), range(folds), F.when(F.lit(False), 0.0))
    return rows.select("customer_id", "churn", "fold", own.alias("probability"))


def fit_churn_model(subscribers: DataFrame) -> LogisticModel:
    """A model of all subscribers, for scoring new ones."""
    rows, _ = churn_inputs(subscribers)
    rows = materialize(sized(rows.withColumn("churn", (F.col("churn") == "Yes").cast("int"))))
    return fit_logistic(rows, model_features(rows), "churn", standardize=True)[0]


def score_churn(subscribers: DataFrame, model: LogisticModel) -> DataFrame:
    """Churn probability of subscribers by a kept model; a text value that it doesn't know counts as none."""
    rows, _ = churn_inputs(subscribers)
    missing = {c: F.lit(0) for c in model.features if c not in rows.columns}
    return rows.withColumns(missing).select("customer_id", model.probability().alias("probability"))


def subscriber_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber's churn probability, the likeliest leavers being the ones to call first."""
    return out_of_fold(read_table(spark, data_dir, "subscribers"))
