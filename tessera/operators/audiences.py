"""Distinct users of an item over any run of months, from mergeable monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LG_REGISTERS = 14  # 2**14 registers a sketch: a standard error of about 0.8%


def monthly_audiences(ratings: DataFrame, lg_registers: int = LG_REGISTERS) -> DataFrame:
    """``(item_id, month, users)``: a sketch of the users who rated each item in each UTC month.

    ``month`` is its first day.  Every row counts, whatever its rating; a NULL
    user adds nobody.  Sketches merge on the map side and have a fixed size.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    return ratings.groupBy("item_id", F.trunc(day, "month").alias("month")).agg(
        F.hll_sketch_agg("user_id", lg_registers).alias("users"))


def merge_audiences(summaries: DataFrame) -> DataFrame:
    """One sketch per item and month from those of several loads; users of more than one load count once."""
    return summaries.groupBy("item_id", "month").agg(F.hll_union_agg("users").alias("users"))


def audiences_over(summaries: DataFrame, months: int) -> DataFrame:
    """``(item_id, month, approx_users)``: users in the ``months`` calendar months that end with each month.

    ``summaries`` has one sketch per item and month.  Only sketches are read and
    moved, once each; an item has no more of them than there are months.
    """
    number = F.year("month") * 12 + F.month("month")
    run = Window.partitionBy("item_id").orderBy("number").rangeBetween(1 - months, 0)
    sketches = summaries.withColumn("number", number).select("item_id", "month", F.collect_list("users").over(run).alias("run"))
    joined = F.aggregate(F.slice("run", 2, months), F.get("run", F.lit(0)), lambda a, b: F.hll_union(a, b))
    return sketches.select("item_id", "month", F.hll_sketch_estimate(joined).cast("bigint").alias("approx_users"))
