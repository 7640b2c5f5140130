"""Queries whose answer SQL cannot state exactly: brute force, tolerances and held-out quality."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F


def test_approx_buyers_within_tolerance(spark, sf001):
    from tablecraft.plans import retail

    approx = retail.approx_product_buyers(spark, sf001)
    exact = retail.clean_lines(retail.invoice_lines(spark, sf001)).groupBy("stock_code", "country").agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("exact_lines")
    )
    rows = approx.join(exact, ["stock_code", "country"], "full").collect()
    assert all(r.buyers is not None and r.exact is not None for r in rows)
    rel = [abs(r.buyers - r.exact) / r.exact for r in rows]
    assert sum(x <= 0.05 for x in rel) >= 0.95 * len(rel) and max(rel) <= 0.10
    assert all(r.lines == r.exact_lines for r in rows)


def test_approx_rfm_scores_close_to_exact(spark, sf001):
    from tablecraft.plans import retail

    cols = ["recency_score", "frequency_score", "monetary_score"]
    a = retail.approx_rfm_scores(spark, sf001).select("customer_id", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = retail.rfm_scores_query(spark, sf001).select("customer_id", *[F.col(c).alias(f"b_{c}") for c in cols])
    j = a.join(b, "customer_id").collect()
    n = len(j)
    assert n == b.count()
    for col in ("recency_score", "frequency_score", "monetary_score"):
        differ = [r for r in j if r[f"a_{col}"] != r[f"b_{col}"]]
        assert all(abs(r[f"a_{col}"] - r[f"b_{col}"]) <= 1 for r in differ)
        assert len(differ) <= 4 * max(1, math.floor(0.002 * n))


def test_frequent_itemsets_and_rules_match_brute_force(spark, sf001):
    from tablecraft.plans import baskets

    bs = [set(r.items) for r in baskets.invoice_baskets(spark, sf001).collect()]
    need = math.ceil(0.01 * len(bs) - 1e-9)
    counts = {}
    for b in bs:
        for k in (1, 2, 3):
            for c in combinations(sorted(b), k):
                counts[c] = counts.get(c, 0) + 1
    brute = {c: v for c, v in counts.items() if v >= need}
    got = {tuple(r.itemset): r.baskets for r in baskets.frequent_itemsets(spark, sf001).collect()}
    assert {c: v for c, v in got.items() if len(c) <= 3} == brute
    for c, v in got.items():
        if len(c) > 3:
            assert sum(set(c) <= b for b in bs) == v
    rules = baskets.association_rules(spark, sf001).collect()
    assert len(rules) == sum(2 ** len(c) - 2 for c in got if len(c) >= 2)
    support = {c: v / len(bs) for c, v in got.items()}
    for r in rules[:50]:
        s = support[tuple(sorted(r.antecedent + r.consequent))]
        assert r.support == pytest.approx(s)
        assert r.confidence == pytest.approx(s / support[tuple(r.antecedent)])


def test_ab_decision_follows_its_checks(spark, sf001):
    from tablecraft.plans import experiments as ex

    dec = {r.experiment_id: r for r in ex.ab_test_decision(spark, sf001).collect()}
    sw = {}
    for r in ex.experiment_normality(spark, sf001).collect():
        sw.setdefault(r.experiment_id, []).append(r.p_value)
    lev = {r.experiment_id: r.p_value for r in ex.experiment_variance_test(spark, sf001).collect()}
    st = {r.experiment_id: r for r in ex.experiment_t_test(spark, sf001).collect()}
    we = {r.experiment_id: r for r in ex.experiment_welch_test(spark, sf001).collect()}
    mw = {r.experiment_id: r for r in ex.experiment_rank_test(spark, sf001).collect()}
    for e, d in dec.items():
        if len(sw.get(e, [])) < 2 or min(sw[e]) < 0.05:
            assert d.test == "mann_whitney" and d.statistic == pytest.approx(mw[e].u)
        elif lev[e] < 0.05:
            assert d.test == "welch" and d.statistic == pytest.approx(we[e].t)
        else:
            assert d.test == "student" and d.statistic == pytest.approx(st[e].t)
        assert d.reject == (d.p_value < 0.05)


def test_area_segments_assign_nearest_centres(spark, sf001):
    from tablecraft.plans import clustering as cl
    from tablecraft.plans.features import AREA_INDICATORS

    seg = cl.area_segmentation(spark, sf001)
    pdf = seg.labels.toPandas()
    z = (pdf[AREA_INDICATORS] - pdf[AREA_INDICATORS].mean()) / pdf[AREA_INDICATORS].std(ddof=0)
    cents = z.groupby(pdf["cluster"]).mean()
    d2 = ((z.to_numpy()[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    nearest = cents.index.to_numpy()[d2.argmin(axis=1)]
    assert (nearest == pdf["cluster"].to_numpy()).mean() >= 0.98
    inertia = {r.k: r.inertia for r in seg.inertia.collect()}
    assert d2.min(axis=1).sum() == pytest.approx(inertia[seg.chosen_k], rel=0.02)
    means = cents[AREA_INDICATORS[0]]
    child_mort = pdf.groupby("cluster")["child_mort"].mean()
    assert list(child_mort.sort_values().index) == sorted(child_mort.index)
    assert len(means) == seg.chosen_k
