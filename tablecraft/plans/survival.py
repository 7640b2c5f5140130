"""What decides survival: coefficients of the logistic model, and its quality side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.logistic import fit_logistic
from ..operators.materialize import materialize, sized
from ..operators.prep import ColumnScaler, LabelEncoder, OneHotEncoder, RareEncoder
from .evaluation import confusion_counts, roc_auc
from .models import PASSENGER_SEED, filled_passengers, passenger_design, stratified_folds

RARE_SHARE = 0.01
MOST_LEVELS = 10


def encoded(df: DataFrame, label: str) -> tuple[DataFrame, list[str]]:
    """Turn every column but the label into numbers; returns the features too.

    Two-valued text becomes 0/1 and rare values of other text one level.  Columns of 3 to
    10 values become indicators without the first.  Near-constant columns go, and columns
    of more values are scaled by median and interquartile range.
    """
    text = [name for name, kind in df.dtypes if kind == "string"]
    binary = LabelEncoder.fit_binary(df, text)
    df = binary.transform(df)
    text = [c for c in text if c not in binary.vocab]
    df = materialize(RareEncoder.fit(df, text, RARE_SHARE).transform(df))

    columns = [c for c in df.columns if c != label]
    distinct = df.agg(*[F.count_distinct(c).alias(c) for c in columns]).first().asDict()
    # text that grouping left with one or two levels has no numbers of its own
    levels = [c for c in columns if 3 <= distinct[c] <= MOST_LEVELS or c in text]
    onehot = OneHotEncoder.fit(df, levels, drop_first=True)
    scaler = ColumnScaler.fit_robust(df, [c for c in columns if c not in levels and distinct[c] > MOST_LEVELS])
    df = scaler.transform(onehot.transform(df))

    two_valued = [c for c in columns if c not in levels and distinct[c] <= 2] + onehot.output_columns()
    upper = df.agg(F.count("*").alias("n"), *[F.avg((F.col(c) == top).cast("double")).alias(c) for c, top in _tops(df, two_valued)]).first().asDict()
    useless = {c for c in two_valued if min(upper[c], 1 - upper[c]) < RARE_SHARE}
    return df.drop(*useless), [c for c in df.columns if c != label and c not in useless]


def _tops(df: DataFrame, columns: list[str]) -> list[tuple[str, object]]:
    row = df.agg(F.lit(0).alias("none"), *[F.max(c).alias(c) for c in columns]).first()
    return [(c, row[c]) for c in columns]


def survival_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of survival, from all passengers; positive ones raise the odds."""
    rows = filled_passengers(spark, data_dir).drop("passenger_id", "name", "ticket", "cabin")
    rows, features = encoded(rows, "survived")
    model = fit_logistic(materialize(sized(rows)), features, "survived")[0]
    return model.to_table(spark).select("feature", F.col("weight").alias("coefficient"))


def quality(scored: DataFrame, label: str, probability: str) -> dict[str, float]:
    """Accuracy, precision, recall, F1 and AUC of probabilities, cut at one half."""
    counts = {(r.actual, r.predicted): r["count"] for r in confusion_counts(scored, F.col(label), F.col(probability) >= 0.5).collect()}
    hit, wrong, missed, rest = counts[1, 1], counts[0, 1], counts[1, 0], counts[0, 0]
    return {
        "rows": hit + wrong + missed + rest,
        "accuracy": (hit + rest) / max(hit + wrong + missed + rest, 1),
        "precision": hit / max(hit + wrong, 1),
        "recall": hit / max(hit + missed, 1),
        "f1": 2 * hit / max(2 * hit + wrong + missed, 1),
        "auc": roc_auc(scored.select(label, probability), label, probability).first().auc,
    }


def survival_model_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Quality on training rows, on held-out rows and as the mean over cross-validation folds.

    The models of all folds, of the training side and of all rows are fitted in two runs of
    shared passes.
    """
    design = passenger_design(spark, data_dir)
    key, label = design.key, design.label
    sides = design.train.withColumn("test", F.lit(0)).unionByName(design.test.withColumn("test", F.lit(1)))
    rows = materialize(sized(stratified_folds(sides.select(key, label, "test", *design.features), key, label, folds, PASSENGER_SEED)))
    whole, *crossed = fit_logistic(rows, design.features, label, "fold", [-1, *range(folds)])
    held = fit_logistic(rows, design.features, label, "test", [1])[0]
    own = reduce(lambda found, f: found.when(F.col("fold") == f, crossed[f].probability()), range(folds), F.when(F.lit(False), 0.0))
    scored = materialize(rows.select(label, "test", "fold", whole.probability().alias("whole"), held.probability().alias("held"), own.alias("crossed")))

    parts = [quality(scored.where(F.col("fold") == f), label, "crossed") for f in range(folds)]
    mean = {name: sum(part[name] for part in parts) / folds for name in parts[0]} | {"rows": sum(part["rows"] for part in parts)}
    found = {"train": quality(scored, label, "whole"), "holdout": quality(scored.where("test = 1"), label, "held"), "cross_validation": mean}
    schema = "evaluation string, rows bigint, accuracy double, precision double, recall double, f1 double, auc double"
    return spark.createDataFrame([(name, *values.values()) for name, values in found.items()], schema)
