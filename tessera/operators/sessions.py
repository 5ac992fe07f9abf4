"""User sessions: runs of events without a long pause, which merge when later events fill a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_HOURS = 4
BLOCK_HOURS = 24


def event_sessions(events: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """``(user_id, session_start, session_end, num_events)`` of every session in ``events (user_id, ts)``.

    An event more than ``gap_hours`` after the user's last one begins a new
    session.  Repeated rows count; rows without a user or a time are left out.
    Events are first joined within blocks of ``BLOCK_HOURS``, so a user with very
    many events is spread over tasks, and only their few sessions a block meet.
    """
    known = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    moments = known.groupBy("user_id", F.col("ts").alias("session_start")).agg(F.count(F.lit(1)).alias("num_events"))
    hours = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("session_start").cast("timestamp_ntz"))
    blocks = moments.withColumn("session_end", F.col("session_start")).withColumn("block", F.floor(hours / BLOCK_HOURS))
    return merge_sessions(_joined(blocks, ["user_id", "block"], gap_hours), gap_hours)


def merge_sessions(sessions: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Sessions of several loads as those of all their events: what lies within ``gap_hours`` becomes one."""
    return _joined(sessions, ["user_id"], gap_hours)


def _joined(sessions: DataFrame, keys: list[str], gap_hours: int) -> DataFrame:
    ordered = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    # The latest end so far, since a session may lie wholly within an earlier one.
    reached = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("session_start") > reached + F.make_dt_interval(hours=F.lit(gap_hours))
    runs = sessions.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(*keys, "run").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                           F.sum("num_events").alias("num_events"))
            .select("user_id", "session_start", "session_end", "num_events"))


EVENT_SESSIONS_SQL = """
WITH ordered AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS last_ts FROM events
                 WHERE user_id IS NOT NULL AND ts IS NOT NULL),
runs AS (SELECT *, count(*) FILTER (last_ts IS NULL OR ts > last_ts + INTERVAL 4 HOUR)
                   OVER (PARTITION BY user_id ORDER BY ts) AS run FROM ordered)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS num_events FROM runs GROUP BY user_id, run
"""
