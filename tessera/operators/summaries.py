"""Keyed summaries: friends by age, station temperatures, customer spending, item revenue.

Each is one grouped aggregate with map-side partial aggregation.  Money stays
``DECIMAL(18,2)`` end to end, so sums are exact; ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import require_columns
from tessera.operators.ratings import one_title_per_item

MONEY = "decimal(18,2)"


def friends_by_age(people: DataFrame, key: str = "age", value: str = "friends") -> DataFrame:
    """Mean of the non-NULL ``value`` per ``key``, every row weighted once; key ascending, NULL first.

    A missing column is a ``ValueError`` naming it.
    """
    require_columns(people, [key, value])
    return (
        people.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(f"{value}_avg"))
        .orderBy(F.asc_nulls_first(key))
    )


FRIENDS_BY_AGE_SQL = """
SELECT age, avg(friends::DOUBLE) AS friends_avg FROM people GROUP BY age ORDER BY age NULLS FIRST
"""


def friends_stats_by_age(people: DataFrame) -> DataFrame:
    """Per age: distinct people and the min, max and mean friend count, each person counted once.

    Rows sharing a ``person_id`` are copies, so one row per (age, person) is
    kept by a first aggregation before the per-age statistics.
    """
    require_columns(people, ["person_id", "age", "friends"])
    per_person = people.groupBy("age", "person_id").agg(F.max("friends").alias("friends"))
    return per_person.groupBy("age").agg(
        F.count(F.lit(1)).alias("num_people"),
        F.min("friends").alias("min_friends"),
        F.max("friends").alias("max_friends"),
        F.avg(F.col("friends").cast("double")).alias("avg_friends"),
    )


FRIENDS_STATS_BY_AGE_SQL = """
SELECT age, count(*) AS num_people, min(friends) AS min_friends, max(friends) AS max_friends,
       avg(friends::DOUBLE) AS avg_friends
FROM (SELECT DISTINCT person_id, name, age, friends FROM people) GROUP BY age
"""


def _fahrenheit(tenths_celsius: F.Column) -> F.Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, rounded half away from zero to 2 places."""
    return F.round(tenths_celsius * 0.1 * 1.8 + 32, 2)


def station_minimum(weather: DataFrame, measure: str = "TMIN") -> DataFrame:
    """Lowest reading of each station among rows whose measure is exactly ``measure``."""
    return weather.filter(F.col("measure_type") == measure).groupBy("station_id").agg(
        F.min("temperature").cast("double").alias("min_temperature"))


STATION_MINIMUM_SQL = """
SELECT station_id, min(temperature) AS min_temperature FROM weather
WHERE measure_type = 'TMIN' GROUP BY station_id
"""


def station_minimum_fahrenheit(weather: DataFrame) -> DataFrame:
    """Each station's minimum in degrees Fahrenheit, coldest first (NULL first), then station."""
    return (
        station_minimum(weather)
        .select("station_id", _fahrenheit(F.col("min_temperature")).alias("temperature"))
        .orderBy(F.asc_nulls_first("temperature"), "station_id")
    )


STATION_MINIMUM_FAHRENHEIT_SQL = """
SELECT station_id, round(min(temperature) * 0.1 * 1.8 + 32, 2) AS temperature FROM weather
WHERE measure_type = 'TMIN' GROUP BY station_id
"""


def station_maximum(weather: DataFrame, measure: str = "TMAX") -> DataFrame:
    """Highest reading of each station among ``measure`` rows, in tenths of °C and in °F."""
    return (
        weather.filter(F.col("measure_type") == measure).groupBy("station_id")
        .agg(F.max("temperature").cast("double").alias("max_temperature"))
        .withColumn("max_fahrenheit", _fahrenheit(F.col("max_temperature")))
    )


STATION_MAXIMUM_SQL = """
SELECT station_id, max(temperature) AS max_temperature,
       round(max(temperature) * 0.1 * 1.8 + 32, 2) AS max_fahrenheit
FROM weather WHERE measure_type = 'TMAX' GROUP BY station_id
"""


def total_spent(purchases: DataFrame) -> DataFrame:
    """Exact total of each customer's non-NULL amounts, refunds included; smallest first."""
    return (
        purchases.groupBy("customer_id")
        .agg(F.sum("amount_spent").cast(MONEY).alias("total_spent"))
        .orderBy(F.asc_nulls_first("total_spent"), "customer_id")
    )


TOTAL_SPENT_SQL = """
SELECT customer_id, sum(amount_spent)::DECIMAL(18,2) AS total_spent FROM purchases GROUP BY customer_id
"""


def customer_spend_stats(purchases: DataFrame) -> DataFrame:
    """Per customer: order lines, refunds, largest amount and mean amount (as a double)."""
    amount = F.col("amount_spent")
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.count_if(amount < 0).alias("num_refunds"),
        F.max(amount).cast(MONEY).alias("max_amount"),
        (F.sum(amount).cast("double") / F.count(amount)).alias("avg_amount"),
    )


CUSTOMER_SPEND_STATS_SQL = """
SELECT customer_id, count(*) AS num_lines, count(*) FILTER (WHERE amount_spent < 0) AS num_refunds,
       max(amount_spent) AS max_amount, sum(amount_spent)::DOUBLE / count(amount_spent) AS avg_amount
FROM purchases GROUP BY customer_id
"""


def item_revenue(purchases: DataFrame, titles: DataFrame) -> DataFrame:
    """Per purchased item: order lines, distinct customers, exact revenue and catalog title."""
    per_item = purchases.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.countDistinct("customer_id").alias("num_customers"),
        F.sum("amount_spent").cast(MONEY).alias("revenue"),
    )
    return per_item.join(one_title_per_item(titles), "item_id", "left").select(
        "item_id", "title", "num_lines", "num_customers", "revenue")


ITEM_REVENUE_SQL = """
SELECT p.item_id, t.title, p.num_lines, p.num_customers, p.revenue
FROM (SELECT item_id, count(*) AS num_lines, count(DISTINCT customer_id) AS num_customers,
             sum(amount_spent)::DECIMAL(18,2) AS revenue FROM purchases GROUP BY item_id) p
LEFT JOIN (SELECT item_id, max(title) AS title FROM titles GROUP BY item_id) t USING (item_id)
"""
