"""Ratings and recommendation jobs over a data folder holding ``ratings`` and ``titles``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
keep a table write it under ``out_dir`` (by default a fresh folder under the
session's shared checkpoint folder) and return the table as read back.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import audiences, backtest, factors, recommendations, ratings as R, similarity as S
from tessera.plans import current_table
from tessera.plans.tables import QUARANTINE, load, read_outcome, table_path, write_checked, write_table
from tessera.sources.readers import read_catalog, read_ratings, read_table
from tessera.workspace import new_output_dir, shuffles_in


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ratings(spark, table_path(data_dir, "ratings"), file_format="parquet")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "titles")


def load_config(config: str | Mapping[str, Any]) -> Mapping[str, Any]:
    """A job configuration given as a mapping or as the path of a JSON or YAML file."""
    if isinstance(config, Mapping):
        return config
    with open(config, encoding="utf-8") as handle:
        text = handle.read()
    if config.endswith((".yaml", ".yml")):
        import yaml  # optional dependency, only for YAML configurations
        return yaml.safe_load(text)
    return json.loads(text)


def run_popular_items(spark: SparkSession, config: str | Mapping[str, Any]) -> DataFrame:
    """The configured popular-items batch job.

    Configuration keys: ``data_paths.ratings`` and ``data_paths.titles``
    (locations), optional ``format`` of both (``delimited``, the default, or
    ``parquet``), ``encoding`` (for a delimited catalog), ``top_k`` and
    ``spark_config`` (SQL settings, for example
    ``spark.sql.shuffle.partitions``).  The settings hold for this job's own
    session; the caller's stays as it is.  Ratings are read with the fixed
    schema user, item, rating, time.  Result order: ``num_ratings`` descending, then ``item_id``.
    """
    conf = load_config(config)
    settings = conf.get("spark_config") or {}
    spark = spark.newSession() if settings else spark
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    paths = conf["data_paths"]
    file_format = conf.get("format", "delimited")
    ratings = read_ratings(spark, paths["ratings"], file_format=file_format)
    titles = (read_table(spark, paths["titles"]) if file_format == "parquet"
              else read_catalog(spark, paths["titles"], conf.get("encoding", "ISO-8859-1")))
    top_k = conf.get("top_k")
    if top_k:
        return R.popular_items_top_k(ratings, titles, int(top_k))
    return R.popular_items(ratings, titles)


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured job on the tables of ``data_dir``."""
    config = {"data_paths": {"ratings": table_path(data_dir, "ratings"),
                             "titles": table_path(data_dir, "titles")},
              "format": "parquet"}
    return run_popular_items(spark, config)


def popular_items_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.popular_items_top_k(_ratings(spark, data_dir), _titles(spark, data_dir), k)


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rated_item_titles(_ratings(spark, data_dir), _titles(spark, data_dir))


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.co_ratings(_ratings(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-pairs similarity, written once and kept for repeated anchor lookups.

    Besides the ``(item1, item2)`` table returned here, a two-direction copy
    sorted by ``item_id`` is written to ``<out_dir>/by_item`` for
    :func:`tessera.operators.similarity.lookup_similar`.
    """
    out_dir = out_dir or new_output_dir(spark, "item_similarity")
    ratings = _ratings(spark, data_dir)
    # Both tables have rows by the number of pairs, which outgrows the ratings.
    with shuffles_in(spark, max(S.sum_tasks(ratings), int(spark.conf.get("spark.sql.shuffle.partitions")))):
        pairs = write_table(S.item_similarity(ratings), f"{out_dir}/pairs")
        table = spark.read.parquet(pairs)
        write_table(S.both_directions(table), f"{out_dir}/by_item", sort_by=["item_id"])
    return table


def similar_items(spark: SparkSession, data_dir: str, anchor: int | None = None,
                  min_score: float = 0.97, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` items most similar to ``anchor`` (by default the most-rated item)."""
    ratings = _ratings(spark, data_dir)
    if anchor is None:
        anchor = S.most_rated_item(ratings)
    return S.similar_items(ratings, _titles(spark, data_dir), anchor, min_score, min_pairs, k)


def item_similarity_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The items most similar to each listed anchor, answered from the stored two-direction table."""
    out_dir = out_dir or new_output_dir(spark, "item_similarity_lookup")
    item_similarity(spark, data_dir, out_dir)
    return S.lookup_similar_items(spark.read.parquet(f"{out_dir}/by_item"), _titles(spark, data_dir),
                                  load(spark, data_dir, "anchor_items"))


def similar_items_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch recommendation table, written keyed (range-partitioned and sorted) by ``item_id``."""
    out_dir = out_dir or new_output_dir(spark, "similar_items_all")
    result = S.similar_items_all(S.item_similarity(S.ratings_of_supported_items(_ratings(spark, data_dir)), min_pairs=S.MIN_PAIRS))
    return spark.read.parquet(write_table(result, out_dir, sort_by=["item_id", "rank"]))


def recommended_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten unrated items for every user; the item links they come from are written to ``out_dir`` first."""
    return _recommended(_ratings(spark, data_dir), out_dir)


def _recommended(ratings: DataFrame, out_dir: str | None = None) -> DataFrame:
    spark = ratings.sparkSession
    links = recommendations.similar_links(S.item_similarity(S.ratings_of_supported_items(ratings), min_pairs=S.MIN_PAIRS))
    path = write_table(links, out_dir or new_output_dir(spark, "item_links"))
    return recommendations.recommended_items(ratings, spark.read.parquet(path))


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: int = 1704067200) -> DataFrame:
    """How often users later rated what was recommended from the ratings before ``cutoff`` (epoch seconds).

    ``similar`` are the recommended items, ``popular`` the most-rated ones that a user had not rated.
    """
    ratings = _ratings(spark, data_dir)
    known, later = ratings.filter(F.col("rated_at") < cutoff), ratings.filter(F.col("rated_at") >= cutoff)
    similar = spark.read.parquet(write_table(_recommended(known), new_output_dir(spark, "backtest")))
    return backtest.recommendation_hits({"similar": similar, "popular": backtest.popular_unrated_items(known)}, later, counted="similar")


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought this item also bought: ten other items for every item."""
    return S.also_bought(load(spark, data_dir, "purchases"))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about an item just before each of its ratings."""
    return R.rating_history(_ratings(spark, data_dir))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_rating_stats(_ratings(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_activity(_ratings(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_distribution(_ratings(spark, data_dir))


def popular_items_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.popular_items_by_year(_ratings(spark, data_dir))


def unrated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unrated_titles(_ratings(spark, data_dir), _titles(spark, data_dir))


def unknown_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unknown_rated_items(_ratings(spark, data_dir), _titles(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_titles(_titles(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_raters(_ratings(spark, data_dir))


def load_audiences(spark: SparkSession, data_dir: str, table: str) -> None:
    """Add the monthly audience sketches of the ratings to ``table``; loading the same input again changes no answer."""
    load_id = current_table.input_load_id(spark, "audiences", table_path(data_dir, "ratings"))
    current_table.write_part(audiences.monthly_audiences(_ratings(spark, data_dir)), table, load_id)


def audiences_over(spark: SparkSession, table: str, months: int) -> DataFrame:
    """Distinct users of each item over every run of ``months`` months, from the stored sketches alone."""
    stored = audiences.merge_audiences(current_table.read_parts(spark, table).drop("load"))
    return audiences.audiences_over(stored, months)


def item_audiences(spark: SparkSession, data_dir: str, table: str | None = None, months: int = 12) -> DataFrame:
    """How many different users each item reached in the year up to each month."""
    table = table or new_output_dir(spark, "item_audiences")
    load_audiences(spark, data_dir, table)
    return audiences_over(spark, table, months)


def approx_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_rating_median(_ratings(spark, data_dir))


def ratings_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate ratings: clean and failing rows written apart in one pass; returns the failing rows."""
    out_dir = out_dir or new_output_dir(spark, "ratings_quarantine")
    classified = R.classify_ratings(_ratings(spark, data_dir), _titles(spark, data_dir))
    return read_outcome(spark, write_checked(classified, out_dir), QUARANTINE)


def latest_ratings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the ratings table into the current-ratings table and return the table.

    The load id is derived from the input location, so running the job again
    on the same input changes nothing, and on an input that has grown replaces
    its own earlier load.
    """
    table = table or new_output_dir(spark, "latest_ratings")
    source = table_path(data_dir, "ratings")
    load_id = current_table.input_load_id(spark, "ratings", source)
    current_table.merge_latest_ratings(spark, table, _ratings(spark, data_dir), load_id)
    return current_table.current_ratings(spark, table)


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's best unrated items, by a factor model of all current ratings."""
    return factors.recommend_items(_ratings(spark, data_dir))
