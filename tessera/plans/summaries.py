"""Keyed-summary jobs over a data folder holding ``people``, ``weather``, ``purchases`` and ``titles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import summaries as M
from tessera.plans.tables import load
from tessera.sources.readers import read_people


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.friends_by_age(load(spark, data_dir, "people"))


def friends_by_age_of(spark: SparkSession, path: str | None = None, people: DataFrame | None = None) -> DataFrame:
    """Friends by age of profiles in a CSV file with a header line, or of a loaded table, which wins if both are given."""
    return M.friends_by_age(read_people(spark, path, people))


def friends_stats_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.friends_stats_by_age(load(spark, data_dir, "people"))


def station_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.station_minimum(load(spark, data_dir, "weather"))


def station_minimum_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.station_minimum_fahrenheit(load(spark, data_dir, "weather"))


def station_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.station_maximum(load(spark, data_dir, "weather"))


def total_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.total_spent(load(spark, data_dir, "purchases"))


def customer_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.customer_spend_stats(load(spark, data_dir, "purchases"))


def item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.item_revenue(load(spark, data_dir, "purchases"), load(spark, data_dir, "titles"))
