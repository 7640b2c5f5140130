"""Operator properties on small tables built here, checked against pandas / numpy / brute force."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecraft.functions.expressions import elapsed_days, fixed_bins, ntz, split_count, wilson_lower_bound
from tablecraft.operators.ranking import (
    RANK,
    RepeatedEdges,
    bin_by_edges,
    cumulative_sums,
    exact_quantiles,
    exact_quantiles_grouped,
    global_rank,
    quantile_edges,
)


def test_global_rank_is_a_permutation_in_key_order(spark):
    rng = random.Random(3)
    # a third of the rows share one value, as a hot key would
    rows = [(i, 7 if i % 3 == 0 else rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long")
    ranked = global_rank(df, ["v", "id"], buckets=16, tie_breaker=False).collect()
    got = sorted((r[RANK], r["v"], r["id"]) for r in ranked)
    want = sorted(rows, key=lambda t: (t[1], t[0]))
    assert [g[0] for g in got] == list(range(1, 3001))
    assert [(g[1], g[2]) for g in got] == [(v, i) for i, v in want]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.exponential(10, 997)
    b = np.where(rng.random(997) < 0.2, np.nan, rng.integers(0, 5, 997).astype(float))
    pdf = pd.DataFrame({"a": a, "b": b})
    df = spark.createDataFrame(pdf).withColumn("b", F.when(F.isnan("b"), None).otherwise(F.col("b")))
    probs = [0, 0.01, 0.2, 0.5, 0.77, 0.99, 1]
    got = exact_quantiles(df, ["a", "b"], probs)
    assert np.allclose(got["a"], np.quantile(a, probs))
    assert np.allclose(got["b"], np.nanquantile(b, probs))


def test_grouped_quantiles_match_pandas(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"g": rng.choice(["x", "y", "z"], 600, p=[0.7, 0.2, 0.1]), "v": rng.normal(size=600)})
    got = {r["g"]: (r["q0"], r["q1"]) for r in exact_quantiles_grouped(spark.createDataFrame(pdf), "g", "v", [0.25, 0.5]).collect()}
    for g, part in pdf.groupby("g"):
        assert got[g][0] == pytest.approx(part["v"].quantile(0.25))
        assert got[g][1] == pytest.approx(part["v"].median())


def test_quantile_bins_known_answers(spark):
    df = spark.createDataFrame([(float(i),) for i in range(7)], "v double")
    edges = quantile_edges(df, "v", 5)
    bins = [r[0] for r in df.select(bin_by_edges("v", edges)).orderBy("v").collect()]
    assert bins == [1, 1, 2, 3, 4, 5, 5]
    with pytest.raises(RepeatedEdges):
        quantile_edges(spark.createDataFrame([(1.0,), (1.0,), (1.0,), (1.0,), (2.0,)], "v double"), "v", 5)


def test_cumulative_sums_match_pandas(spark):
    pdf = pd.DataFrame({"s": np.arange(500), "x": np.random.default_rng(1).integers(0, 9, 500).astype(float)})
    out = cumulative_sums(spark.createDataFrame(pdf), "s", ["x"], descending=True, buckets=7).toPandas().sort_values("s")
    assert np.allclose(out["cum_x"].to_numpy(), pdf["x"][::-1].cumsum()[::-1].to_numpy())


def test_whole_days_and_bins(spark):
    df = spark.createDataFrame([("2011-12-09 12:50:00",)], "s string").select(F.to_timestamp_ntz("s").alias("t"))
    assert df.select(elapsed_days("t", ntz("2011-12-11 00:00:00"))).first()[0] == 1
    ages = spark.createDataFrame([(a,) for a in [14, 15, 25, 26, 66, 67]], "age long")
    labels = [r[0] for r in ages.select(fixed_bins("age", [14, 25, 35, 45, 55, 66], ["15_25", "26_35", "36_45", "46_55", "56_66"])).collect()]
    assert labels == [None, "15_25", "15_25", "26_35", "56_66", None]
    assert spark.createDataFrame([("a  b ",)], "s string").select(split_count("s")).first()[0] == 4


def test_wilson_known_values(spark):
    df = spark.createDataFrame([(1952, 68), (1, 0), (5, 5), (0, 0)], "up long, down long")
    got = [r[0] for r in df.select(wilson_lower_bound("up", "down")).collect()]
    assert got == pytest.approx([0.957544, 0.206549, 0.236593, 0.0], abs=1e-6)


def _first(out):
    return out.orderBy("x").first()[0]


def test_fences_and_scalers_known_values(spark):
    from tablecraft.operators.prep import ColumnScaler, Fences

    df = spark.createDataFrame([(float(v),) for v in list(range(1, 21)) + [1000]], "x double")
    fences = Fences.fit(df, ["x"], 0.05, 0.95)
    assert fences.bounds["x"] == pytest.approx((-25.0, 47.0))
    assert max(r[0] for r in fences.cap(df).collect()) == 47.0
    small = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    assert _first(ColumnScaler.fit_standard(small, ["x"]).transform(small)) == pytest.approx(-0.930949, abs=1e-6)
    assert _first(ColumnScaler.fit_robust(small, ["x"]).transform(small)) == pytest.approx(-0.533333, abs=1e-6)


def test_rules_of_one_basket(spark):
    from tablecraft.plans.baskets import bounded_itemsets, fp_growth_itemsets, rules_from_itemsets

    baskets = spark.createDataFrame([("1", "X", ["a", "b", "c"])], "invoice string, country string, items array<string>")
    items = fp_growth_itemsets(baskets, 0.01)
    assert items.count() == 7
    assert rules_from_itemsets(items).count() == 12
    assert bounded_itemsets(baskets, 0.01, 3).count() == 7


def test_bounded_itemsets_equal_brute_force(spark):
    from itertools import combinations

    from tablecraft.plans.baskets import bounded_itemsets

    rng = random.Random(9)
    codes = [f"c{i}" for i in range(12)]
    rows = [(str(i), "X", sorted(rng.sample(codes, rng.randint(1, 6)))) for i in range(80)]
    got = {tuple(r.itemset): r.baskets for r in bounded_itemsets(spark.createDataFrame(rows, "invoice string, country string, items array<string>"), 0.05, 3).collect()}
    want = {}
    for _, _, items in rows:
        for k in (1, 2, 3):
            for c in combinations(items, k):
                want[c] = want.get(c, 0) + 1
    want = {c: v for c, v in want.items() if v >= math.ceil(0.05 * 80)}
    assert got == want


def test_item_correlations_equal_pandas(spark):
    from tablecraft.operators.similarity import item_correlations

    rng = np.random.default_rng(2)
    rows = [(u, m, float(rng.integers(1, 11)) / 2) for u in range(60) for m in range(8) if rng.random() < 0.6]
    pdf = pd.DataFrame(rows, columns=["u", "m", "r"])
    got = {(r.item_a, r.item_b): r.corr for r in item_correlations(spark.createDataFrame(pdf), "u", "m", "r").collect()}
    wide = pdf.pivot(index="u", columns="m", values="r")
    for (a, b), c in got.items():
        both = wide[[a, b]].dropna()
        want = both[a].corr(both[b]) if len(both) >= 2 and both[a].std() > 0 and both[b].std() > 0 else None
        if want is None or math.isnan(want):
            assert c is None
        else:
            assert c == pytest.approx(want, abs=1e-9)


def test_kneedle_picks_the_knee():
    from tablecraft.plans.clustering import kneedle

    ks = list(range(2, 12))
    assert kneedle(ks, [100, 60, 30, 25, 22, 20, 19, 18, 17, 16]) == 4


def test_relational_helpers(spark):
    from tablecraft.operators import relational as rel

    # made-up invoice numbers; "C" marks a credit note
    df = spark.createDataFrame(
        [(1, "C123", "x", 5.0), (2, "555", None, 3.0), (3, None, "y", None), (4, "777", "y", 1.0)],
        "id long, invoice string, label string, v double",
    )
    assert sorted(r.id for r in rel.exclude_matching(df, "invoice", "C").collect()) == [2, 3, 4]
    assert [r.id for r in rel.slice_rows(df, ["id"], 1, 3).collect()] == [2, 3]
    assert rel.sample_rows(df, 2, "id", 0).count() == 2
    assert sorted(r.id for r in rel.sample_rows(df, 2, "id", 0).collect()) == sorted(
        r.id for r in rel.sample_rows(df.repartition(3), 2, "id", 0).collect()
    )
    first = rel.lookup_label(df.withColumn("k", F.lit(1)), "k", "label", ["id"]).first()
    assert first.label == "x"
    ranked = {r.id: r["rank"] for r in rel.rank_first(df, ["v", "id"]).collect()}
    assert ranked == {3: 1, 4: 2, 2: 3, 1: 4}
    assert rel.coerce_numeric(spark.createDataFrame([(" ",), ("2.5",)], "t string"), "t").collect()[0][0] is None
    wide = rel.pivot_wide(df.where(F.col("label").isNotNull()), ["invoice"], "label", "v", "sum", fill=0)
    assert set(wide.columns) == {"invoice", "x", "y"}


def test_regex_recode_first_match_wins(spark):
    from tablecraft.functions.expressions import regex_recode

    df = spark.createDataFrame([("EU-007",), ("EU-9",), ("US-1",), ("eu-1",), ("",)], "parcel string")
    rules = [(r"EU-0\d+", "express"), (r"EU-\d+", "europe"), (r"[A-Z]{2}-\d+", "abroad")]
    assert [r[0] for r in df.select(regex_recode("parcel", rules)).collect()] == ["express", "europe", "abroad", None, None]


def test_grouped_histogram_counts_every_value(spark):
    from tablecraft.operators.profiling import histogram

    rng = np.random.default_rng(6)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b"], 400), "x": rng.normal(size=400)})
    out = histogram(spark.createDataFrame(pdf), ["x"], 10, by="g").toPandas()
    for g, part in pdf.groupby("g"):
        mine = out[out.g == g].sort_values("bin")
        assert mine["count"].sum() == len(part) and len(mine) == 10
        want, _ = np.histogram(part.x, bins=10)
        assert mine["count"].tolist() == want.tolist()
        assert (mine["density"] * (mine["upper"] - mine["lower"])).sum() == pytest.approx(1.0)


def test_inverse_scaling_and_ordered_dedup(spark):
    from tablecraft.operators import relational as rel
    from tablecraft.operators.prep import ColumnScaler

    df = spark.createDataFrame([(1, 3.0), (2, 7.0), (3, 7.0), (4, -2.0)], "id long, x double")
    for fit in (ColumnScaler.fit_standard, ColumnScaler.fit_minmax, ColumnScaler.fit_robust):
        scaler = fit(df, ["x"])
        back = scaler.inverse(scaler.transform(df)).orderBy("id").collect()
        assert [r.x for r in back] == pytest.approx([3.0, 7.0, 7.0, -2.0])
    dup = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5)], "k string, t long")
    assert sorted((r.k, r.t) for r in rel.deduplicate(dup, ["k"], ["t"]).collect()) == [("a", 1), ("b", 5)]
    ht = rel.head_tail(df, 1, ["id"]).collect()
    assert sorted((r.part, r.id) for r in ht) == [("head", 1), ("tail", 4)]


def test_model_input_is_spread_over_cores(spark):
    from tablecraft.operators.materialize import sized

    assert sized(spark.range(240_000)).rdd.getNumPartitions() >= 12
