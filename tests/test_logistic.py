"""Logistic models against a direct minimiser, and what they are used for."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.operators.logistic import LogisticModel, fit_logistic
from tablecraft.plans import churn, survival


def direct(x, y):
    """Plain Newton steps over all rows in memory."""
    z, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z + np.eye(len(w)), z.T @ (p - y) + w)
    return w


def test_models_equal_a_direct_solve(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 3)) * [1, 5, 0.2]
    y = (rng.random(600) < 1 / (1 + np.exp(-(x @ [1.5, -0.7, 4] - 0.5)))).astype(int)
    fold = np.arange(600) % 3
    rows = spark.createDataFrame([(*map(float, a), int(b), int(c)) for a, b, c in zip(x, y, fold, strict=True)], "a double, b double, c double, y int, fold int").repartition(5)
    models = fit_logistic(rows, ["a", "b", "c"], "y", "fold", [-1, 0, 1, 2])
    for left_out, model in zip([-1, 0, 1, 2], models, strict=True):
        used = fold != left_out
        assert np.allclose([model.intercept, *model.weights], direct(x[used], y[used]), atol=1e-6)
    scaled = fit_logistic(rows, ["a", "b", "c"], "y", "fold", [1], standardize=True)[0]
    used = x[fold != 1]
    assert np.allclose([scaled.intercept, *scaled.weights], direct((used - used.mean(0)) / used.std(0), y[fold != 1]), atol=1e-6)


def test_survival_coefficients(spark, sf001):
    found = {r.feature: r.coefficient for r in survival.survival_model_coefficients(spark, sf001).collect()}
    rows, features = survival.encoded(survival.filled_passengers(spark, sf001).drop("passenger_id", "name", "ticket", "cabin"), "survived")
    table = rows.select("survived", *features).toPandas().astype(float)
    want = direct(table[features].to_numpy(), table["survived"].to_numpy())
    assert set(found) == {"intercept", *features}
    assert np.allclose([found["intercept"], *(found[f] for f in features)], want, atol=1e-5)
    assert {"sex", "pclass_3", "age", "is_alone"} <= set(found)
    assert not {"passenger_id", "pclass", "sex_male"} & set(found)


def test_survival_validation(spark, sf001):
    rows = {r.evaluation: r for r in survival.survival_model_validation(spark, sf001).collect()}
    assert rows["train"].rows == rows["cross_validation"].rows > rows["holdout"].rows
    for r in rows.values():
        assert r.accuracy >= 0.75 - 1.5 / r.rows**0.5
        assert r.auc >= 0.80 - 1.5 / r.rows**0.5


def test_churn_scores(spark, sf001):
    subscribers = spark.read.parquet(f"{sf001}/subscribers.parquet")
    scores = churn.out_of_fold(subscribers).toPandas().sort_values("probability")
    n = len(scores)
    assert n == subscribers.count()
    assert sorted(scores["fold"].unique()) == [1, 2, 3, 4, 5]
    rank = scores["probability"].rank()
    left = scores["churn"] == 1
    auc = (rank[left].sum() - left.sum() * (left.sum() + 1) / 2) / (left.sum() * (~left).sum())
    assert auc >= 0.78 - 1.5 / n**0.5
    for tenth in np.array_split(np.arange(n), 10):
        part = scores.iloc[tenth]
        assert abs(part["probability"].mean() - part["churn"].mean()) <= 0.03 + 5 / n**0.5

    one = scores.iloc[0]
    flipped = F.when(F.col("customer_id") == one["customer_id"], F.lit("No" if one["churn"] else "Yes")).otherwise(F.col("churn"))
    again = churn.out_of_fold(subscribers.withColumn("churn", flipped)).where(F.col("customer_id") == one["customer_id"]).first()
    assert again.probability == pytest.approx(one["probability"], abs=1e-12)


def test_kept_churn_model_scores_new_rows(spark, sf0001, tmp_path):
    subscribers = spark.read.parquet(f"{sf0001}/subscribers.parquet")
    model = churn.fit_churn_model(subscribers)
    model.to_table(spark).write.parquet(f"{tmp_path}/model")
    loaded = LogisticModel.from_table(spark.read.parquet(f"{tmp_path}/model"))
    few = subscribers.limit(3)
    want = {r.customer_id: r.probability for r in churn.score_churn(subscribers, model).collect()}
    got = churn.score_churn(few, loaded).collect()
    assert len(got) == 3
    assert all(r.probability == pytest.approx(want[r.customer_id]) for r in got)
