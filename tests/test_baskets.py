"""Frequent itemsets of any size."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np

from tablecraft.plans import baskets


def test_itemsets_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    made = [sorted({f"p{i}" for i in rng.zipf(1.4, rng.integers(1, 12)) if i < 40}) for _ in range(700)]
    counts = Counter(s for items in made for k in range(1, len(items) + 1) for s in combinations(items, k))
    expected = {s: c for s, c in counts.items() if 100 * c >= 2 * len(made)}
    assert max(map(len, expected)) >= 4
    table = spark.createDataFrame([(items,) for items in made], "items array<string>").repartition(3)
    got = {tuple(r.itemset): (r.size, r.baskets, r.support) for r in baskets.frequent_sets(table, 0.02).collect()}
    assert got == {s: (len(s), c, c / len(made)) for s, c in expected.items()}


def test_itemsets_exactly_at_the_threshold_are_frequent(spark):
    # 0.01 * 700 is a little more than 7 in floating point
    table = spark.createDataFrame([(["a", "b"] if i < 7 else ["c"],) for i in range(700)], "items array<string>")
    got = {tuple(r.itemset): r.baskets for r in baskets.frequent_sets(table, 0.01).collect()}
    assert got == {("a",): 7, ("b",): 7, ("a", "b"): 7, ("c",): 693}


def test_no_baskets_have_no_itemsets(spark):
    assert baskets.frequent_sets(spark.createDataFrame([], "items array<string>")).count() == 0


def test_lines_are_shuffled_once_into_baskets(spark):
    lines = spark.createDataFrame([("1", "a", 1, "X"), ("1", "a", 2, "X"), ("1", "b", 1, "X"), ("2", "b", -1, "X")], "invoice string, stock_code string, quantity int, country string")
    found = baskets.baskets_of(lines)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r["invoice"], r["items"]) for r in found.collect()] == [("1", ["a", "b"])]
