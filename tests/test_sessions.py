"""Sessions against DuckDB, and sessions of batches in any order against those of all events at once."""

from __future__ import annotations

import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tessera.operators.sessions import EVENT_SESSIONS_SQL, event_sessions, merge_sessions
from tests.conftest import assert_same_rows, duckdb_frame

SCHEMA = "user_id long, ts timestamp_ntz"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_root, name):
    folder = str(data_root / name)
    assert_same_rows(event_sessions(spark.read.parquet(f"{folder}/events.parquet")), duckdb_frame(EVENT_SESSIONS_SQL, folder))


def test_a_late_event_joins_two_sessions_and_exactly_the_gap_does_not_part_them(spark):
    def at(hour, second=0):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour, seconds=second)

    early = event_sessions(spark.createDataFrame([(1, at(21)), (1, at(28, 1)), (1, at(28, 1)), (None, at(1)), (1, None)], SCHEMA))
    assert early.count() == 2
    late = event_sessions(spark.createDataFrame([(1, at(25)), (2, at(0)), (2, at(4, 1))], SCHEMA))
    assert sorted(tuple(r) for r in merge_sessions(early.unionByName(late)).collect()) == [
        (1, at(21), at(28, 1), 4), (2, at(0), at(0), 1), (2, at(4, 1), at(4, 1), 1)]


def test_batches_in_any_order_give_the_sessions_of_all_events(spark):
    rng = random.Random(3)
    events = [(rng.randrange(4), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(20_000))) for _ in range(400)]
    batches = [event_sessions(spark.createDataFrame(events[i::5], SCHEMA)) for i in range(5)]
    partly = merge_sessions(batches[3].unionByName(batches[1]))
    merged = merge_sessions(reduce(DataFrame.unionByName, [batches[4], partly, batches[0], batches[2]]))
    assert sorted(merged.collect()) == sorted(event_sessions(spark.createDataFrame(events, SCHEMA)).collect())
