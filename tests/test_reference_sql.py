"""Every query that SQL can state exactly, compared with DuckDB over the same files."""

import importlib

import pytest

from oracle import assert_same, duck


@pytest.mark.parametrize("threshold", [300])
def test_recommenders_match_brute_force(spark, sf001, threshold):
    from tablecraft.plans import movies as mv

    con = duck(sf001)
    rec = mv.Recommender(spark, sf001, threshold)
    assert_same(rec.matrix, con, mv.popular_movie_ratings_sql(threshold))
    assert_same(rec.targets, con, mv.sample_target_users_sql(threshold))
    assert_same(rec.neighbours, con, mv.overlap_neighbours_sql(threshold))
    assert_same(rec.similar, con, mv.similar_users_sql(threshold))
    assert_same(rec.user_based(), con, mv.user_based_sql(threshold))
    assert_same(rec.item_based(), con, mv.item_based_sql(threshold))
    assert_same(rec.hybrid(), con, mv.hybrid_sql(threshold))


def test_streams_match_batch(spark, sf001):
    from tablecraft.streaming import customers, ratings

    con = duck(sf001)
    assert_same(customers.invoice_stream_customer_upsert(spark, sf001), con, customers.INVOICE_STREAM_CUSTOMER_UPSERT_SQL)
    assert_same(ratings.rating_stream_movie_stats(spark, sf001), con, ratings.RATING_STREAM_MOVIE_STATS_SQL)
