"""How good recommendations were, judged by what users rated later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ratings import item_counts
from tessera.workspace import checkpoint_root


def popularity_places(ratings: DataFrame) -> DataFrame:
    """``(item_id, place)``: items numbered 1, 2, ... by rating rows, most first, then by id.

    Items are put in order range by range; only one count a range is summed in one place.
    """
    checkpoint_root(ratings.sparkSession)
    order = [F.desc("num_ratings"), F.col("item_id")]
    ranged = (item_counts(ratings).repartitionByRange(*order)
              .withColumn("range", F.spark_partition_id()).checkpoint(eager=True))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranged.withColumn("within", within).join(F.broadcast(offsets), "range").select("item_id", (F.col("offset") + F.col("within")).alias("place"))


def popular_unrated_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, item_id)``: the ``k`` most-rated items that each user has no row for.

    A user's j-th unrated place is j plus the number of rated items that have
    fewer than j unrated ones before them, so users never meet all items.
    """
    places = popularity_places(ratings).checkpoint(eager=True)
    rated = ratings.select("user_id", "item_id").distinct().join(places, "item_id")
    skipped = F.col("place") - F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    free = (rated.withColumn("skipped", skipped).groupBy("user_id")
            .agg(F.array(*(F.count_if(F.col("skipped") < j) + j for j in range(1, k + 1))).alias("free"))
            .select("user_id", F.posexplode("free").alias("at", "place")))
    return free.join(places, "place").select("user_id", (F.col("at") + 1).alias("rank"), "item_id")


def recommendation_hits(recommended: dict[str, DataFrame], later: DataFrame, counted: str) -> DataFrame:
    """``(method, rank, num_users, num_hits, hit_rate)`` of lists ``(user_id, rank, item_id)`` by method.

    A hit is an item that the user has a row for in ``later``, whatever the
    rating.  All methods are judged on the same users: those with later rows and
    at least one item by the method ``counted``.
    """
    users = recommended[counted].select("user_id").distinct().join(later, "user_id", "left_semi")
    listed = reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("method"), "rank", "user_id", "item_id") for name, df in recommended.items()))
    hits = later.select("user_id", "item_id").distinct().withColumn("hit", F.lit(1))
    return (listed.join(users, "user_id", "left_semi").join(hits, ["user_id", "item_id"], "left")
            .groupBy("method", "rank").agg(F.count(F.lit(1)).alias("num_users"), F.count("hit").alias("num_hits"))
            .withColumn("hit_rate", F.col("num_hits") / F.col("num_users")))
