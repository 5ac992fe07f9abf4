"""Word and hashtag operators against DuckDB, Python's ``re`` and the approximation bounds."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import text as X
from tests.conftest import assert_same_rows, duckdb_frame


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("op,sql", [
    (X.word_count, X.WORD_COUNT_SQL),
    (X.word_count_top_k, X.WORD_COUNT_TOP_K_SQL),
])
def test_words_against_duckdb(spark, folder, op, sql):
    assert_same_rows(op(spark.read.parquet(f"{folder}/book_lines.parquet")), duckdb_frame(sql, folder))


@pytest.mark.parametrize("op,sql", [
    (X.extract_hashtags, X.EXTRACT_HASHTAGS_SQL),
    (X.count_hashtags, X.COUNT_HASHTAGS_SQL),
    (X.hashtag_counts, X.HASHTAG_COUNTS_SQL),
    (X.hashtag_cooccurrence, X.HASHTAG_COOCCURRENCE_SQL),
    (X.repost_groups, X.REPOST_GROUPS_SQL),
])
def test_posts_against_duckdb(spark, folder, op, sql):
    assert_same_rows(op(spark.read.parquet(f"{folder}/posts.parquet")), duckdb_frame(sql, folder))


def test_hashtags_sql_lateral(spark, folder):
    posts = spark.read.parquet(f"{folder}/posts.parquet")
    result = X.hashtags_sql(spark, posts)
    assert_same_rows(result, duckdb_frame(X.HASHTAGS_SQL_SQL, folder))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    literal = spark.sql("SELECT * FROM extract_hashtags('Rain in #Lisbon, sun in #Porto_2')")
    assert [r.hashtag for r in literal.collect()] == ["#Lisbon", "#Porto_2"]
    assert spark.sql("SELECT count_hashtags('#tea or #coffee?') AS n").first().n == 2


def test_hashtags_match_python_unicode_word_class(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/posts.parquet").select("post_id", "text").collect()
    expected = sorted((r.post_id, t) for r in rows if r.text for t in re.findall(r"#\w+", r.text))
    got = sorted(tuple(r) for r in X.extract_hashtags(spark.read.parquet(f"{sf_dir}/posts.parquet")).collect())
    assert got == expected


def test_hashtag_edge_cases(spark):
    df = spark.createDataFrame([(1, "#café a#b ##c #c #"), (2, ""), (3, None), (4, "#café, x")],
                               "post_id long, text string")
    assert sorted(tuple(r) for r in X.extract_hashtags(df).collect()) == sorted(
        [(1, "#café"), (1, "#b"), (1, "#c"), (1, "#c"), (4, "#café")])
    assert sorted(tuple(r)[::2] for r in X.count_hashtags(df).collect()) == [(1, 4), (2, 0), (3, 0), (4, 1)]


def test_word_split_is_ascii(spark):
    df = spark.createDataFrame([("Don't café a_b 42 DON",), ("Ελληνικά кириллица",)], "value string")
    assert sorted(tuple(r) for r in X.word_count(df).collect()) == sorted(
        [("don", 2), ("t", 1), ("caf", 1), ("a_b", 1), ("42", 1)])


def test_approx_distinct_words_within_three_percent(spark, folder):
    exact = len(duckdb_frame(X.WORD_COUNT_SQL, folder))
    approx = X.approx_distinct_words(spark.read.parquet(f"{folder}/book_lines.parquet")).first()[0]
    assert abs(approx - exact) <= 0.03 * exact


def _assert_frequent(got: dict[str, int], exact: dict[str, int]) -> None:
    n = sum(exact.values())
    assert {tag for tag, count in exact.items() if count > n / 1000} <= set(got)
    for tag, approx in got.items():
        assert exact[tag] >= n / 2000 and exact[tag] <= approx <= exact[tag] + n / 2000


def test_approx_hashtag_counts_bounds(spark, folder):
    posts = spark.read.parquet(f"{folder}/posts.parquet").repartition(4)
    exact = {r.hashtag: r.mentions for r in duckdb_frame(X.HASHTAG_COUNTS_SQL, folder).itertuples()}
    _assert_frequent({r.hashtag: r.approx_mentions for r in X.approx_hashtag_counts(posts).collect()}, exact)


def test_approx_hashtag_counts_with_more_tags_than_the_sketch_tracks(spark):
    # Made-up posts: 300,000 tags used once among 40 used 100 to 4,000 times.
    often = spark.range(1, 41).select(F.explode(F.sequence(F.lit(1), F.col("id") * 100)), F.concat(F.lit("#often"), "id"))
    posts = often.toDF("at", "text").select("text").union(spark.range(300_000).select(F.concat(F.lit("#once"), "id")))
    exact = {f"#often{i}": 100 * i for i in range(1, 41)} | {f"#once{i}": 1 for i in range(300_000)}
    got = {r.hashtag: r.approx_mentions for r in X.approx_hashtag_counts(posts.withColumn("post_id", F.lit(1)).repartition(6)).collect()}
    _assert_frequent(got, exact)
