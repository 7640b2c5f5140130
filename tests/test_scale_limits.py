"""Results at sizes and shapes where tasks split their input, and with repeated or empty values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tablecraft.operators.similarity import item_correlations
from tablecraft.plans import retail
from tablecraft.streaming import customers, ratings


@pytest.mark.parametrize("tile", [16, 2048])
def test_item_correlations_keep_users_whole(spark, tile):
    rng = np.random.default_rng(4)
    n_users, n_items = 2600, 90
    rated = rng.random((n_users, n_items)) < 0.5
    values = rng.integers(1, 11, (n_users, n_items)) / 2
    user, item = np.nonzero(rated)
    order = rng.permutation(len(user))
    assert len(order) > 100_000
    table = pd.DataFrame({"u": user[order], "m": item[order] * 7, "r": values[user, item][order]})
    got = item_correlations(spark.createDataFrame(table).coalesce(1), "u", "m", "r", tile=tile, chunk=5000).collect()
    assert len(got) == n_items * (n_items - 1)
    wide = np.where(rated, values, np.nan)
    for r in got[::97]:
        a, b = wide[:, r.item_a // 7], wide[:, r.item_b // 7]
        both = ~np.isnan(a) & ~np.isnan(b)
        assert r.n == both.sum()
        assert r.corr == pytest.approx(np.corrcoef(a[both], b[both])[0, 1], abs=1e-9)


def test_item_correlations_shuffle_no_sums_of_many_items(spark):
    rows = [(u, (u * 7 + i * i) % 200, float(i % 5 + 1)) for u in range(100) for i in range(9)]
    table = spark.createDataFrame(rows, "u long, m long, r double").dropDuplicates(["u", "m"])
    found = item_correlations(table, "u", "m", "r", tile=64)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item_a" not in plan
    pairs = table.alias("a").join(table.alias("b"), "u").where("a.m != b.m").groupBy("a.m", "b.m").count()
    assert sorted((r.item_a, r.item_b, r.n) for r in found.collect()) == sorted(map(tuple, pairs.collect()))


@pytest.mark.parametrize(("run", "table", "key"), [(customers.invoice_stream_customer_upsert, "invoice_lines", "customer_id"), (ratings.rating_stream_movie_stats, "movie_ratings", "movie_id")])
def test_streams_read_files_and_folders(spark, data_root, tmp_path, run, table, key):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/{table}.parquet").repartition(5).write.parquet(str(tmp_path / f"{table}.parquet"))
    from_file, from_folder = (sorted(map(tuple, run(spark, path).select(key).collect())) for path in (source, str(tmp_path)))
    assert from_file == from_folder
    assert from_file


def test_scores_with_repeated_edges(spark):
    rows = [(i, 3 if i < 45 else 9, i % 7 + 1, 10.0 if i < 40 else float(i)) for i in range(50)]
    metrics = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double")
    scored = {r.customer_id: r for r in retail.rfm_scores(metrics).collect()}
    assert {scored[i].recency_score for i in range(45)} == {5}
    assert {scored[i].recency_score for i in range(45, 50)} == {1}
    with pytest.raises(retail.RepeatedEdges):
        retail.rfm_scores(metrics, distinct_edges=True)


def test_approximate_scores_equal_exact_ones_on_small_tables(spark, sf001):
    columns = ["customer_id", "recency_score", "frequency_score", "monetary_score"]
    exact = retail.rfm_segmentation(spark, sf001).select(columns)
    assert retail.approx_rfm_scores(spark, sf001).select(columns).exceptAll(exact).isEmpty()
