"""Item popularity, catalog checks and per-user / per-item rating summaries.

Inputs are a ratings table ``(user_id, item_id, rating, rated_at)`` and an item
catalog ``(item_id, title, ...)``.  Every operator is a grouped aggregate, so
Spark combines partial results on the map side before the shuffle: a hot item
holding a large share of all rows costs one partial row per task, not a hot
reducer.  Catalog titles are reduced to one per id before any join, so an id
listed twice never multiplies rows, and the join side that is small at run
time is broadcast by adaptive execution from its measured size.

The ``*_SQL`` constants state each result in DuckDB SQL over tables named
``ratings`` and ``titles``; the tests compare the operators with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import greatest_name_per_id, safe_ratio, utc_year_of_epoch


def one_title_per_item(titles: DataFrame) -> DataFrame:
    """``(item_id, title)`` with the greatest non-NULL title of each catalog id."""
    return greatest_name_per_id(titles, "item_id", "title")


def item_counts(ratings: DataFrame) -> DataFrame:
    """``(item_id, num_ratings)``: rating rows per item, whatever the rating value."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("num_ratings"))


ITEM_COUNTS_SQL = "SELECT item_id, count(*) AS num_ratings FROM ratings GROUP BY item_id"


def popular_items(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rating rows per rated item with its catalog title, most-rated first.

    NULL or zero ratings, repeated rows and re-ratings all count.  Unrated
    catalog items are absent; a rated item missing from the catalog has a NULL
    title.  Order: ``num_ratings`` descending, then ``item_id``.
    """
    return (
        item_counts(ratings)
        .join(one_title_per_item(titles), "item_id", "left")
        .select("item_id", "num_ratings", "title")
        .orderBy(F.desc("num_ratings"), F.asc("item_id"))
    )


POPULAR_ITEMS_SQL = """
SELECT r.item_id, r.num_ratings, t.title
FROM (SELECT item_id, count(*) AS num_ratings FROM ratings GROUP BY item_id) r
LEFT JOIN (SELECT item_id, max(title) AS title FROM titles GROUP BY item_id) t USING (item_id)
ORDER BY num_ratings DESC, item_id
"""


def popular_items_top_k(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated items with titles and ``rank`` 1..k; ties go to the smaller id.

    The top ``k`` is taken before the catalog join (a distributed
    take-ordered), so only ``k`` rows meet the catalog, as one side of
    proven size.
    """
    top = item_counts(ratings).orderBy(F.desc("num_ratings"), F.asc("item_id")).limit(k)
    named = one_title_per_item(titles).join(top, "item_id", "right")
    order = Window.orderBy(F.desc("num_ratings"), F.asc("item_id"))
    return named.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "item_id", "num_ratings", "title",
    ).orderBy("rank")


POPULAR_ITEMS_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, item_id) AS INTEGER) AS rank,
       item_id, num_ratings, title
FROM (SELECT r.item_id, r.num_ratings, t.title
      FROM (SELECT item_id, count(*) AS num_ratings FROM ratings GROUP BY item_id) r
      LEFT JOIN (SELECT item_id, max(title) AS title FROM titles GROUP BY item_id) t USING (item_id))
ORDER BY rank LIMIT 10
"""


def attach_titles(ids: DataFrame, titles: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Decorate ``ids`` with one catalog title each; NULL when the catalog lacks the id."""
    return ids.join(one_title_per_item(titles).withColumnRenamed("item_id", id_col), id_col, "left")


def rated_item_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """``(item_id, title)`` for every distinct rated item."""
    return attach_titles(ratings.select("item_id").distinct(), titles).select("item_id", "title")


ATTACH_TITLES_SQL = """
SELECT r.item_id, t.title
FROM (SELECT DISTINCT item_id FROM ratings) r
LEFT JOIN (SELECT item_id, max(title) AS title FROM titles GROUP BY item_id) t USING (item_id)
"""


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per item: rating rows, distinct raters, mean of non-NULL ratings, NULL ratings."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.countDistinct("user_id").alias("num_users"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.count_if(F.col("rating").isNull()).alias("num_null_ratings"),
    )


ITEM_RATING_STATS_SQL = """
SELECT item_id, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users,
       avg(rating::DOUBLE) AS avg_rating, count(*) FILTER (WHERE rating IS NULL) AS num_null_ratings
FROM ratings GROUP BY item_id
"""


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, distinct items, first and last ``rated_at``, mean rating."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.countDistinct("item_id").alias("num_items"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
    )


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS num_ratings, count(DISTINCT item_id) AS num_items,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at, avg(rating::DOUBLE) AS avg_rating
FROM ratings GROUP BY user_id
"""


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per stored rating value (NULL its own row) and their share of all rows.

    The total is an uncorrelated scalar subquery, computed once, not a join.
    """
    total = ratings.agg(F.count(F.lit(1))).scalar()
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("num_rows")).select(
        "rating", "num_rows", safe_ratio(F.col("num_rows"), total).alias("share")
    )


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS num_rows, count(*)::DOUBLE / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""


def popular_items_by_year(ratings: DataFrame) -> DataFrame:
    """Rating rows per UTC calendar year of ``rated_at`` and item."""
    return ratings.groupBy(
        utc_year_of_epoch(F.col("rated_at")).alias("year"), "item_id"
    ).agg(F.count(F.lit(1)).alias("num_ratings"))


POPULAR_ITEMS_BY_YEAR_SQL = """
SELECT CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS year, item_id, count(*) AS num_ratings
FROM ratings GROUP BY ALL
"""


def unrated_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Catalog items nobody has rated, with their greatest non-NULL title.

    Rated ids are reduced to distinct values before the anti-join, so the
    shuffle carries one row per item, not one per rating.
    """
    rated = ratings.select("item_id").distinct()
    return one_title_per_item(titles).join(rated, "item_id", "left_anti")


UNRATED_TITLES_SQL = """
SELECT item_id, max(title) AS title FROM titles
WHERE item_id NOT IN (SELECT item_id FROM ratings)
GROUP BY item_id
"""


def unknown_rated_items(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rated item ids with no catalog row: their rating rows and distinct raters.

    Ratings are aggregated to one row per item first; only then are catalog ids
    subtracted.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.countDistinct("user_id").alias("num_users"),
    )
    return per_item.join(titles.select("item_id").distinct(), "item_id", "left_anti")


UNKNOWN_RATED_ITEMS_SQL = """
SELECT item_id, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users
FROM ratings WHERE item_id NOT IN (SELECT item_id FROM titles)
GROUP BY item_id
"""


def duplicate_titles(titles: DataFrame) -> DataFrame:
    """Catalog ids listed more than once: rows and distinct non-NULL titles."""
    return (
        titles.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("num_rows"),
             F.countDistinct("title").alias("num_distinct_titles"))
        .filter(F.col("num_rows") >= 2)
    )


DUPLICATE_TITLES_SQL = """
SELECT item_id, count(*) AS num_rows, count(DISTINCT title) AS num_distinct_titles
FROM titles GROUP BY item_id HAVING count(*) >= 2
"""


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per item from one HyperLogLog sketch per item.

    Sketches of ``2**lg_config_k`` registers (relative standard error about
    0.8% by default; small sets are kept exactly) merge across tasks, so memory
    per item is fixed however many ratings it has, and repeated rows never add
    users.
    """
    return ratings.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("bigint").alias("approx_users")
    )


def approx_rating_median(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of each item's non-NULL ratings (rank error about n / ``accuracy``).

    Uses mergeable quantile summaries, so a hot item never gathers its values
    in one place.  Items with only NULL ratings are absent.
    """
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("item_id")
        .agg(F.percentile_approx("rating", 0.5, accuracy).cast("int").alias("median_rating"))
    )


QUARANTINE_REASONS = ("null_rating", "rating_out_of_range", "unknown_item")


def classify_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings with a ``reason`` column: the first failed check, NULL for a clean row.

    Checks, in order: the rating is NULL; it is outside 1-5; its item is not in
    the catalog.  Catalog ids are reduced to distinct values before the join.
    """
    known = titles.select("item_id").distinct().withColumn("_known", F.lit(True))
    rating = F.col("rating")
    reason = (
        F.when(rating.isNull(), F.lit("null_rating"))
        .when(~rating.between(1, 5), F.lit("rating_out_of_range"))
        .when(F.col("_known").isNull(), F.lit("unknown_item"))
    )
    return (
        ratings.join(known, "item_id", "left")
        .select("user_id", "item_id", "rating", "rated_at", reason.alias("reason"))
    )


RATINGS_QUARANTINE_SQL = """
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
            ELSE 'unknown_item' END AS reason
FROM ratings
WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
   OR item_id NOT IN (SELECT item_id FROM titles)
"""


def latest_version_struct() -> F.Column:
    """Ordering key for the current version of a rating: latest time, then highest rating.

    A NULL rating ranks below every value, so a tie on time goes to a real rating.
    """
    return F.struct(
        F.col("rated_at").alias("rated_at"),
        F.col("rating").isNotNull().alias("has_rating"),
        F.col("rating").alias("rating"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): the current rating, its time and how many versions arrived.

    File order never matters: the current version is the greatest
    ``(rated_at, rating)``, so a late row with an older time never wins.
    """
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(F.max(latest_version_struct()).alias("v"), F.count(F.lit(1)).alias("num_versions"))
        .select("user_id", "item_id", F.col("v.rating").alias("rating"),
                F.col("v.rated_at").alias("rated_at"), "num_versions")
    )


LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, num_versions
FROM (SELECT user_id, item_id, rating, rated_at,
             row_number() OVER (PARTITION BY user_id, item_id
                                ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY user_id, item_id) AS num_versions
      FROM ratings)
WHERE rn = 1
"""


def rating_history(ratings: DataFrame, block_days: int = 30) -> DataFrame:
    """Every ratings row with its item's number of rows and mean rating strictly before that row's time.

    Rows are summed by item and time, then by item and block of ``block_days``.
    Sums run over an item's blocks, and within each block over its times, so
    an item's whole history is never in one task; rows of equal time share
    one sum that excludes them all.
    """
    block = F.floor(F.col("rated_at") / (86400 * block_days))
    times = ratings.groupBy("item_id", "rated_at").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("given"), F.coalesce(F.sum("rating"), F.lit(0)).alias("total")).withColumn("block", block)
    sums = ("n", "given", "total")

    def before(df: DataFrame, keys: list[str], order: str, prefix: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select(*df.columns, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(prefix + c) for c in sums))

    blocks = before(times.groupBy("item_id", "block").agg(*(F.sum(c).alias(c) for c in sums)), ["item_id"], "block", "past_").drop(*sums)
    known = before(times, ["item_id", "block"], "rated_at", "own_").join(blocks, ["item_id", "block"])
    n, given, total = (F.col("past_" + c) + F.col("own_" + c) for c in sums)
    history = known.select("item_id", "rated_at", n.alias("num_before"), F.try_divide(total.cast("double"), given).alias("avg_before"))
    return ratings.join(history, ["item_id", "rated_at"]).select("user_id", "item_id", "rating", "rated_at", "num_before", "avg_before")


RATING_HISTORY_SQL = """
SELECT user_id, item_id, rating, rated_at, count(*) OVER w AS num_before, avg(rating::DOUBLE) OVER w AS avg_before
FROM ratings WINDOW w AS (PARTITION BY item_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
