"""Keyed summaries against DuckDB and the hand-made edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tessera.operators import summaries as M
from tests.conftest import assert_same_rows, duckdb_frame


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("table,op,sql", [
    ("people", M.friends_by_age, M.FRIENDS_BY_AGE_SQL),
    ("people", M.friends_stats_by_age, M.FRIENDS_STATS_BY_AGE_SQL),
    ("weather", M.station_minimum, M.STATION_MINIMUM_SQL),
    ("weather", M.station_minimum_fahrenheit, M.STATION_MINIMUM_FAHRENHEIT_SQL),
    ("weather", M.station_maximum, M.STATION_MAXIMUM_SQL),
    ("purchases", M.total_spent, M.TOTAL_SPENT_SQL),
    ("purchases", M.customer_spend_stats, M.CUSTOMER_SPEND_STATS_SQL),
])
def test_against_duckdb(spark, folder, table, op, sql):
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    assert_same_rows(op(df), duckdb_frame(sql, folder))


def test_item_revenue(spark, folder):
    purchases = spark.read.parquet(f"{folder}/purchases.parquet")
    titles = spark.read.parquet(f"{folder}/titles.parquet")
    assert_same_rows(M.item_revenue(purchases, titles), duckdb_frame(M.ITEM_REVENUE_SQL, folder))


def test_friends_by_age_nulls_and_missing_columns(spark):
    df = spark.createDataFrame([(20, 1), (20, 2), (20, None), (30, None)], "age int, friends int")
    assert [tuple(r) for r in M.friends_by_age(df).collect()] == [(20, 1.5), (30, None)]
    with pytest.raises(ValueError, match="friends"):
        M.friends_by_age(df.drop("friends"))


def test_station_minimum_case_and_units(spark):
    df = spark.createDataFrame(
        [("a", 1, "TMIN", -148.0), ("a", 2, "TMIN", -75.0), ("a", 3, "TMAX", -200.0),
         ("a", 4, "tmin", -999.0), ("b", 1, "TMAX", 5.0)],
        "station_id string, obs_date int, measure_type string, temperature double")
    assert [tuple(r) for r in M.station_minimum(df).collect()] == [("a", -148.0)]
    assert [tuple(r) for r in M.station_minimum_fahrenheit(df).collect()] == [("a", 5.36)]


def test_total_spent_is_exact(spark):
    df = spark.createDataFrame(
        [(1, 1, Decimal("473274.17")), (1, 2, Decimal("0.01")), (2, 1, Decimal("5.00")), (3, 1, None)],
        "customer_id long, item_id long, amount_spent decimal(18,2)")
    assert [tuple(r) for r in M.total_spent(df).collect()] == [
        (3, None), (2, Decimal("5.00")), (1, Decimal("473274.18"))]


def test_profiles_come_from_a_file_or_a_table(spark, tmp_path):
    from tessera.plans.summaries import friends_by_age_of

    people = spark.createDataFrame([(7, 30, "b"), (1, 30, "c, d"), (None, 41, None)], "friends int, age int, name string")
    people.write.option("header", True).csv(str(tmp_path / "people"))
    expected = [(30, 4.0), (41, None)]
    assert [tuple(r) for r in friends_by_age_of(spark, path=str(tmp_path / "people")).collect()] == expected
    assert [tuple(r) for r in friends_by_age_of(spark, path="/no/such/file", people=people).collect()] == expected
    with pytest.raises(ValueError, match="either"):
        friends_by_age_of(spark)
    with pytest.raises(ValueError, match="friends"):
        friends_by_age_of(spark, people=people.drop("friends"))
