"""Structured Streaming jobs that keep running counts and the current-ratings table up to date.

Input files land in a folder and are read as a file stream.  Each micro-batch
is summarised on its own (a grouped aggregate of just that batch) and written
through ``foreachBatch`` as the part of its batch id in a result table (see
``tessera.plans.current_table``); readers merge the parts per key.

* Exactly once: the checkpoint records which files each batch id covered; a
  batch replayed after a failure or restart has the same id and the same
  files, and readers take one committed attempt per batch id, so nothing is
  lost or counted twice.
* Late data: no watermark discards anything.  A line for an old hour simply
  adds to that hour's key in a later part, however far behind it arrives.
* State: no state store grows with the key space; per-batch work is
  proportional to the batch, and the table lives in the shared file system.
  Every ``COMPACT_EVERY`` batches the earlier batch parts are folded into one,
  so reads stay proportional to the keys, not to the number of batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import hashtags
from tessera.operators import ads
from tessera.operators.ratings import item_counts
from tessera.operators.sessions import event_sessions, merge_sessions
from tessera.operators.text import word_occurrences
from tessera.plans.current_table import (
    batch_load_id,
    compact,
    current_ratings,
    latest_merge,
    latest_summary,
    read_parts,
    sum_merge,
    sum_parts,
    write_part,
)

# Batches between compactions of a result table, and files that one batch takes at most.
COMPACT_EVERY = 20
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the Parquet files landing in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when its checkpoint was new."""
    metadata = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()["value"]
    return json.loads(metadata)["id"].replace("-", "")


def run_into_parts(stream: DataFrame, summarize: Callable[[DataFrame], DataFrame], table: str,
                   checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None,
                   merge: Callable[[DataFrame], DataFrame] | None = None,
                   compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start a query writing ``summarize(batch)`` as the part of each batch id of ``table``.

    With ``available_now`` the query processes every file present and stops
    (call ``awaitTermination()``); otherwise it runs on ``processing_time``.
    With ``merge``, every ``compact_every`` batches the earlier batch parts are
    folded into one (see :func:`tessera.plans.current_table.compact`).
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = _stream_id(batch.sparkSession, checkpoint)
        write_part(summarize(batch), table, batch_load_id(batch_id, stream_id))
        if merge is not None and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, table, merge, stream_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# Campaign delivery per hour -------------------------------------------------------------

HOURLY_KEYS = ["campaign", "site", "hour"]
HOURLY_VALUES = ["impressions", "clicks", "spend"]


def start_campaign_hourly(spark: SparkSession, landing_dir: str, schema: T.StructType, table: str,
                          checkpoint: str, files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Hourly impressions, clicks and spend per campaign and site from streamed report lines."""
    return run_into_parts(file_stream(spark, landing_dir, schema, files_per_batch), ads.campaign_hourly,
                          table, checkpoint, merge=sum_merge(HOURLY_KEYS, HOURLY_VALUES), **trigger)


def campaign_hourly_table(spark: SparkSession, table: str) -> DataFrame:
    return sum_parts(spark, table, HOURLY_KEYS, HOURLY_VALUES)


# Rating counts per item -----------------------------------------------------------------

def start_popular_items(spark: SparkSession, landing_dir: str, schema: T.StructType, table: str,
                        checkpoint: str, files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Running rating rows per item from streamed ratings."""
    return run_into_parts(file_stream(spark, landing_dir, schema, files_per_batch), item_counts, table, checkpoint,
                          merge=sum_merge(["item_id"], ["num_ratings"]), **trigger)


def popular_items_table(spark: SparkSession, table: str) -> DataFrame:
    return sum_parts(spark, table, ["item_id"], ["num_ratings"])


# Word counts ----------------------------------------------------------------------------

def _batch_word_counts(lines: DataFrame) -> DataFrame:
    return word_occurrences(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_count(spark: SparkSession, landing_dir: str, schema: T.StructType, table: str,
                     checkpoint: str, files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Running word frequencies from streamed text lines."""
    return run_into_parts(file_stream(spark, landing_dir, schema, files_per_batch), _batch_word_counts, table,
                          checkpoint, merge=sum_merge(["word"], ["count"]), **trigger)


def word_count_table(spark: SparkSession, table: str) -> DataFrame:
    return sum_parts(spark, table, ["word"], ["count"])


# Hashtag mentions per hour --------------------------------------------------------------

def _batch_hourly_hashtags(posts: DataFrame) -> DataFrame:
    tags = posts.select("posted_at", F.explode(hashtags("text")).alias("hashtag"))
    return tags.groupBy(F.window("posted_at", "1 hour").start.alias("window_start"), "hashtag").agg(
        F.count(F.lit(1)).alias("mentions"))


def start_trending_hashtags(spark: SparkSession, landing_dir: str, schema: T.StructType, table: str,
                            checkpoint: str, files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Hashtag mentions per one-hour window of posting time from streamed posts."""
    return run_into_parts(file_stream(spark, landing_dir, schema, files_per_batch), _batch_hourly_hashtags, table,
                          checkpoint, merge=sum_merge(["window_start", "hashtag"], ["mentions"]),
                          **trigger)


def trending_hashtags_table(spark: SparkSession, table: str) -> DataFrame:
    return sum_parts(spark, table, ["window_start", "hashtag"], ["mentions"])


# Current ratings ------------------------------------------------------------------------

def start_latest_ratings(spark: SparkSession, landing_dir: str, schema: T.StructType, table: str,
                         checkpoint: str, files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Merge streamed ratings into the current-ratings table keyed by (user_id, item_id)."""
    return run_into_parts(file_stream(spark, landing_dir, schema, files_per_batch), latest_summary, table, checkpoint,
                          merge=latest_merge, **trigger)


def latest_ratings_table(spark: SparkSession, table: str) -> DataFrame:
    return current_ratings(spark, table)


# User sessions --------------------------------------------------------------------------

def start_user_sessions(spark: SparkSession, landing_dir: str, schema: T.StructType, table: str,
                        checkpoint: str, files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Sessions of each user from streamed events; a late event extends or joins sessions when the table is read."""
    return run_into_parts(file_stream(spark, landing_dir, schema, files_per_batch), event_sessions, table, checkpoint,
                          merge=merge_sessions, **trigger)


def user_sessions_table(spark: SparkSession, table: str) -> DataFrame:
    return merge_sessions(read_parts(spark, table).drop("load"))
