"""Rating forecasts against film means, and campaign offers against brute force."""

import os
import random

from tablecraft.plans import baskets, offers, retail, taste


def test_forecasts_beat_film_means(spark, data_root):
    errors = taste.rating_test(spark.read.parquet(os.path.join(data_root, "sf0.1", "movie_ratings.parquet"))).errors()
    assert errors["model"] <= 0.97 * errors["film_means"]


def test_factors_learn_a_shared_taste(spark):
    """Made-up users who like either the even or the odd films; offsets alone can't tell."""
    rng = random.Random(1)
    rows = [(u, m, 5.0 if (u + m) % 2 else 1.0, str(rng.random())) for u in range(60) for m in rng.sample(range(40), 25)]
    errors = taste.rating_test(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at string")).errors()
    assert errors["model"] < 0.7 < 1.5 < errors["film_means"]


def test_forecasts_and_unseen_picks(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    test = taste.rating_test(ratings)
    rows = test.predictions.collect()
    every = ratings.select("user_id", "movie_id", "rated_at").collect()
    films = {}
    for r in every:
        films.setdefault(r.user_id, set()).add(r.movie_id)
    assert {r.user_id for r in rows} == {user for user, seen in films.items() if len(seen) > 1}
    assert len(rows) == len({r.user_id for r in rows})
    assert all(0.5 <= r.prediction <= 5 for r in rows)

    picks = {}
    for r in taste.unseen_picks(test.model, ratings, movies).collect():
        picks.setdefault(r.user_id, []).append((r["rank"], r.movie_id, r.prediction))
    assert set(picks) == set(films)
    for user, own in picks.items():
        own.sort()
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert not films[user] & {film for _, film, _ in own}
        assert [p for _, _, p in own] == sorted((p for _, _, p in own), reverse=True)
    user = next(iter(picks))
    pairs = spark.createDataFrame([(user, film) for _, film, _ in picks[user]], "user_id long, movie_id long")
    again = {r.movie_id: r.prediction for r in test.model.forecast(pairs).collect()}
    assert all(abs(again[film] - p) < 1e-5 for _, film, p in picks[user])


def test_held_out_films_are_not_learned(spark):
    rows = [(1, 10, 1.0, "2020-01-01"), (1, 10, 4.0, "2020-03-01"), (1, 20, 3.0, "2020-02-01"), (1, 30, 3.0, "2020-03-01"), (2, 20, 5.0, "2020-01-01")]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at string")
    test = taste.rating_test(ratings)
    assert [(r.user_id, r.movie_id, r.rating) for r in test.predictions.collect()] == [(1, 10, 4.0)]
    assert sorted((r.user_id, r.movie_id) for r in test.train.collect()) == [(1, 20), (1, 30), (2, 20)]


def brute_force(customers, bought, rules, n=3):
    out = set()
    for customer in customers:
        own, best = bought.get(customer, set()), {}
        for antecedent, consequent, lift in rules:
            if len(consequent) == 1 and set(antecedent) <= own and consequent[0] not in own:
                best[consequent[0]] = max(best.get(consequent[0], 0), round(lift, 10))
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:n]
        out |= {(customer, rank, code, lift) for rank, (code, lift) in enumerate(ranked, 1)}
    return out


def test_offers_equal_brute_force(spark):
    rng, codes = random.Random(2), list("abcdefgh")
    bought = {c: set(rng.sample(codes, rng.randint(1, 6))) for c in range(40)}
    rules = {(tuple(sorted(rng.sample(codes[:5], rng.randint(1, 3)))), (rng.choice(codes[3:]),)): rng.choice([1.1, 2.0, 2.5]) for _ in range(40)}
    rules = [(list(a), list(c), lift) for (a, c), lift in rules.items() if c[0] not in a] + [(["a"], ["b", "c"], 9.0)]
    lines = [(c, code) for c, own in bought.items() for code in own for _ in range(rng.randint(1, 2))]
    found = offers.best_offers(
        spark.createDataFrame([(c,) for c in range(0, 40, 2)], "customer_id long"),
        spark.createDataFrame(lines, "customer_id long, stock_code string"),
        spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>, lift double"),
    )
    got = {(r.customer_id, r["rank"], r.stock_code, r.lift) for r in found.collect()}
    assert got == brute_force(range(0, 40, 2), bought, rules)
    assert len(got) > 10


def test_offers_of_the_invoices(spark, sf001):
    rows = offers.segment_product_offers(spark, sf001).collect()
    segments = {r.customer_id: r.segment for r in retail.rfm_segmentation(spark, sf001).collect() if r.segment in offers.SEGMENTS}
    bought = {}
    for r in retail.clean_lines(retail.invoice_lines(spark, sf001)).select("customer_id", "stock_code").distinct().collect():
        bought.setdefault(r.customer_id, set()).add(r.stock_code)
    rules = [(r.antecedent, r.consequent, r.lift) for r in baskets.association_rules(spark, sf001).collect()]
    assert {(r.customer_id, r["rank"], r.stock_code, r.lift) for r in rows} == brute_force(segments, bought, rules)
    assert all(r.segment == segments[r.customer_id] for r in rows)
