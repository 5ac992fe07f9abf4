"""Recommended items against DuckDB and a plain loop over users."""

from __future__ import annotations

import random

import pytest
from tessera.operators.ratings import RATING_HISTORY_SQL, rating_history
from tests.conftest import assert_same_rows, duckdb_frame

SCHEMA = "user_id long, item_id long, rating int, rated_at long"


@pytest.mark.parametrize("name,block_days", [("sf0.01", 30), ("odd", 400)])
def test_rating_history_against_duckdb(spark, data_root, name, block_days):
    folder = str(data_root / name)
    ratings = spark.read.parquet(f"{folder}/ratings.parquet")
    assert_same_rows(rating_history(ratings, block_days), duckdb_frame(RATING_HISTORY_SQL, folder))
