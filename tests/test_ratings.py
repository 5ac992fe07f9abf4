"""Ratings, catalog and similarity operators against DuckDB and hand-made edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tests.conftest import assert_same_rows, duckdb_frame

RATINGS_DDL = "user_id long, item_id long, rating int, rated_at long"


def _load(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("op,sql,needs_titles", [
    (R.popular_items, R.POPULAR_ITEMS_SQL, True),
    (R.popular_items_top_k, R.POPULAR_ITEMS_TOP_K_SQL, True),
    (R.rated_item_titles, R.ATTACH_TITLES_SQL, True),
    (R.item_rating_stats, R.ITEM_RATING_STATS_SQL, False),
    (R.user_activity, R.USER_ACTIVITY_SQL, False),
    (R.rating_distribution, R.RATING_DISTRIBUTION_SQL, False),
    (R.popular_items_by_year, R.POPULAR_ITEMS_BY_YEAR_SQL, False),
    (R.unrated_titles, R.UNRATED_TITLES_SQL, True),
    (R.unknown_rated_items, R.UNKNOWN_RATED_ITEMS_SQL, True),
    (R.latest_ratings, R.LATEST_RATINGS_SQL, False),
])
def test_against_duckdb(spark, folder, op, sql, needs_titles):
    ratings = _load(spark, folder, "ratings")
    args = (ratings, _load(spark, folder, "titles")) if needs_titles else (ratings,)
    assert_same_rows(op(*args), duckdb_frame(sql, folder))


def test_duplicate_titles(spark, folder):
    assert_same_rows(R.duplicate_titles(_load(spark, folder, "titles")),
                     duckdb_frame(R.DUPLICATE_TITLES_SQL, folder))


def test_quarantine_matches_sql(spark, folder):
    classified = R.classify_ratings(_load(spark, folder, "ratings"), _load(spark, folder, "titles"))
    failing = classified.filter(F.col("reason").isNotNull())
    assert_same_rows(failing, duckdb_frame(R.RATINGS_QUARANTINE_SQL, folder))
    assert classified.count() == _load(spark, folder, "ratings").count()


def test_popular_items_counts_every_row_of_a_user(spark):
    ratings = spark.createDataFrame(
        [(8, 40, 2, 7), (8, 40, 1, 9), (8, 41, 5, 7), (9, 40, 3, 8)], RATINGS_DDL)
    titles = spark.createDataFrame(
        [(40, "Harbour"), (41, "The Kite"), (42, "Unseen")],
        "item_id long, title string")
    rows = [tuple(r) for r in R.popular_items(ratings, titles).collect()]
    assert rows == [(40, 3, "Harbour"), (41, 1, "The Kite")]


def test_popular_items_duplicate_catalog_ids_never_multiply(spark):
    ratings = spark.createDataFrame([(1, 7, 5, 1), (2, 7, None, 2), (3, 9, 0, 3)], RATINGS_DDL)
    titles = spark.createDataFrame([(7, "Alpha"), (7, "ALPHA"), (7, None)], "item_id long, title string")
    rows = sorted(tuple(r) for r in R.popular_items(ratings, titles).collect())
    assert rows == [(7, 2, "Alpha"), (9, 1, None)]


def test_latest_ratings_prefers_time_then_real_rating(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 2, 50), (1, 1, 4, 10), (1, 1, None, 50), (2, 1, None, 5), (2, 1, None, 5)], RATINGS_DDL)
    rows = sorted(tuple(r) for r in R.latest_ratings(ratings).collect())
    assert rows == [(1, 1, 2, 50, 3), (2, 1, None, 5, 2)]


SIM_ROWS = [(1, 1, 3, 0), (1, 2, 4, 0), (2, 1, 4, 0), (2, 2, 3, 0), (3, 1, 5, 0)]


def test_approx_distinct_raters_within_bounds(spark, folder):
    got = {r.item_id: r.approx_users for r in R.approx_distinct_raters(_load(spark, folder, "ratings")).collect()}
    exact = duckdb_frame("SELECT item_id, count(DISTINCT user_id) AS n FROM ratings GROUP BY item_id", folder)
    assert set(got) == set(exact.item_id)
    for item_id, n in zip(exact.item_id, exact.n):
        assert abs(got[item_id] - n) <= (2 if n < 40 else 0.05 * n), (item_id, n, got[item_id])


def test_approx_rating_median_rank_within_one_percent(spark, folder):
    got = {r.item_id: r.median_rating for r in R.approx_rating_median(_load(spark, folder, "ratings")).collect()}
    values = duckdb_frame("SELECT item_id, list(rating ORDER BY rating) AS v FROM ratings "
                          "WHERE rating IS NOT NULL GROUP BY item_id", folder)
    assert set(got) == set(values.item_id)
    for item_id, v in zip(values.item_id, values.v):
        v = list(v)
        n = len(v)
        target = math.ceil(n / 2)
        slack = max(1, math.floor(0.01 * n))
        ranks = [i + 1 for i, x in enumerate(v) if x == got[item_id]]
        assert any(abs(r - target) <= slack for r in ranks), (item_id, n, got[item_id])
