"""Statistics against brute force, fit optimality, restartable streams and schema checks."""

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F


def _arms(sf001):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT * FROM '{sf001}/experiment_days.parquet'"
    ).df()
    return rows[rows["purchase"].notna()]


def test_t_and_welch_statistics(spark, sf001):
    from tablecraft.plans import experiments as ex

    got_t = {r.experiment_id: r for r in ex.experiment_t_test(spark, sf001).collect()}
    got_w = {r.experiment_id: r for r in ex.experiment_welch_test(spark, sf001).collect()}
    for e, g in _arms(sf001).groupby("experiment_id"):
        a = g[g.arm == "control"].purchase.to_numpy()
        b = g[g.arm == "test"].purchase.to_numpy()
        n1, n2 = len(a), len(b)
        sp = ((n1 - 1) * a.var(ddof=1) + (n2 - 1) * b.var(ddof=1)) / (n1 + n2 - 2)
        t = (a.mean() - b.mean()) / math.sqrt(sp * (1 / n1 + 1 / n2))
        assert got_t[e].t == pytest.approx(t)
        se = a.var(ddof=1) / n1 + b.var(ddof=1) / n2
        assert got_w[e].t == pytest.approx((a.mean() - b.mean()) / math.sqrt(se))
        assert 0 <= got_t[e].p_value <= 1


def test_levene_and_rank_statistics(spark, sf001):
    from tablecraft.plans import experiments as ex

    lev = {r.experiment_id: r for r in ex.experiment_variance_test(spark, sf001).collect()}
    mw = {r.experiment_id: r for r in ex.experiment_rank_test(spark, sf001).collect()}
    for e, g in _arms(sf001).groupby("experiment_id"):
        a = g[g.arm == "control"].purchase.to_numpy()
        b = g[g.arm == "test"].purchase.to_numpy()
        za, zb = np.abs(a - np.median(a)), np.abs(b - np.median(b))
        z = np.concatenate([za, zb])
        between = len(za) * (za.mean() - z.mean()) ** 2 + len(zb) * (zb.mean() - z.mean()) ** 2
        within = ((za - za.mean()) ** 2).sum() + ((zb - zb.mean()) ** 2).sum()
        assert lev[e].statistic == pytest.approx(between / (within / (len(z) - 2)))
        ranks = pd.Series(np.concatenate([a, b])).rank(method="average").to_numpy()
        assert mw[e].u == pytest.approx(ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2)


def test_p_value_tables():
    from tablecraft.functions.distributions import f_sf, shapiro_wilk, t_two_sided_p

    assert t_two_sided_p([2.228], [10])[0] == pytest.approx(0.05, abs=2e-4)
    assert f_sf([4.35], [1], [20])[0] == pytest.approx(0.05, abs=2e-3)
    rng = np.random.default_rng(0)
    assert shapiro_wilk(rng.normal(size=200))[1] > 0.01
    assert shapiro_wilk(rng.exponential(size=200))[1] < 1e-4


def test_penalized_regressions_solve_their_objectives(spark, sf001):
    from tablecraft.plans import regression as rg

    got = {(r.model, r.term): r.value for r in rg.penalized_salary_regression(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/players.parquet")
    pdf = pdf[pdf.salary.notna()]
    z = ((pdf[rg.PLAYER_STATS] - pdf[rg.PLAYER_STATS].mean()) / pdf[rg.PLAYER_STATS].std(ddof=0)).to_numpy()
    y = pdf.salary.to_numpy()
    a = np.hstack([np.ones((len(y), 1)), z])
    pen = np.eye(a.shape[1])
    pen[0, 0] = 0
    beta = np.linalg.solve(a.T @ a + pen, a.T @ y)
    assert got[("ridge", "intercept")] == pytest.approx(beta[0])
    assert [got[("ridge", c)] for c in rg.PLAYER_STATS] == pytest.approx(beta[1:].tolist())


def test_customer_stream_survives_restarts(spark, sf0001):
    """Files arrive in several runs of the same query; the result equals the batch answer."""
    from tablecraft.streaming.customers import customer_metrics_batch, run_customer_upsert

    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "src")
    chunks = lines.withColumn("_c", F.pmod(F.hash("loaded_at"), F.lit(4))).cache()
    for c in range(4):
        chunks.where(F.col("_c") == c).drop("_c").coalesce(1).write.parquet(os.path.join(src, f"part{c}"))
        # a restart after each arrival: the same checkpoint, a new run
        os.makedirs(os.path.join(src, "all"), exist_ok=True)
        for f in os.listdir(os.path.join(src, f"part{c}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f"part{c}", f), os.path.join(src, "all", f"{c}-{f}"))
        got = run_customer_upsert(spark, os.path.join(src, "all"), os.path.join(work, "table"), os.path.join(work, "ckpt"), max_files_per_trigger=1)
    want = customer_metrics_batch(lines)
    g = {r.customer_id: tuple(r)[1:] for r in got.collect()}
    w = {r.customer_id: tuple(r)[1:] for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][:4] == w[k][:4]
        assert g[k][4] == pytest.approx(w[k][4])


def test_declared_schema_mismatch_fails(spark):
    from tablecraft.sources.tables import SchemaMismatch, read_table

    work = tempfile.mkdtemp(prefix="schema-test-")
    # a made-up table whose quantity column has the wrong type
    spark.createDataFrame([("1", "x", "d", "2", None, 1.0, 1, "UK", None)],
                          "invoice string, stock_code string, description string, quantity string, invoice_date timestamp_ntz, price double, customer_id long, country string, loaded_at timestamp_ntz"
                          ).write.parquet(os.path.join(work, "invoice_lines.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, work, "invoice_lines")


def test_rating_stream_survives_restarts(spark, sf0001):
    """Ratings arrive in three runs on one checkpoint; re-ratings across runs keep the latest."""
    from tablecraft.streaming.ratings import latest_per_pair, movie_stats, run_rating_upsert

    ratings = spark.read.parquet(f"{sf0001}/movie_ratings.parquet")
    work = tempfile.mkdtemp(prefix="rating-stream-")
    src = os.path.join(work, "all")
    os.makedirs(src)
    parts = ratings.withColumn("_c", F.pmod(F.hash("user_id", "rated_at"), F.lit(3))).cache()
    for c in range(3):
        part = os.path.join(work, f"part{c}")
        parts.where(F.col("_c") == c).drop("_c").coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(src, f"{c}-{f}"))
        got = run_rating_upsert(spark, src, os.path.join(work, "table"), os.path.join(work, "ckpt"), max_files_per_trigger=1)
    want = movie_stats(latest_per_pair(ratings))
    g = {r.movie_id: (r.raters, r.mean_rating, r.last_rated_at) for r in got.collect()}
    w = {r.movie_id: (r.raters, r.mean_rating, r.last_rated_at) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0] and g[k][2] == w[k][2]
        assert g[k][1] == pytest.approx(w[k][1])
