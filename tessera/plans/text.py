"""Text jobs over a data folder holding ``book_lines`` and ``posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as X
from tessera.plans.tables import load


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.word_count(load(spark, data_dir, "book_lines"))


def word_count_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return X.word_count_top_k(load(spark, data_dir, "book_lines"), k)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_distinct_words(load(spark, data_dir, "book_lines"))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_hashtags(load(spark, data_dir, "posts"))


def count_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.count_hashtags(load(spark, data_dir, "posts"))


def hashtags_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.hashtags_sql(spark, load(spark, data_dir, "posts"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.hashtag_counts(load(spark, data_dir, "posts"))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.hashtag_cooccurrence(load(spark, data_dir, "posts"))


def approx_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_hashtag_counts(load(spark, data_dir, "posts"))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.repost_groups(load(spark, data_dir, "posts"))
