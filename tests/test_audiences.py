"""Audiences over runs of months against exact counts, and repeated loads."""

from __future__ import annotations

import shutil

import pytest

from tessera.plans import ratings as P
from tests.conftest import duckdb_frame

EXACT = """
WITH rows AS (SELECT DISTINCT item_id, user_id, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month FROM ratings),
months AS (SELECT DISTINCT item_id, month FROM rows)
SELECT m.item_id, m.month, count(DISTINCT r.user_id) AS users
FROM months m JOIN rows r ON r.item_id = m.item_id AND r.month <= m.month AND r.month > m.month - INTERVAL {months} MONTH
GROUP BY ALL
"""


def _close(found, folder, months):
    exact = {(r.item_id, r.month.date() if hasattr(r.month, "date") else r.month): r.users
             for r in duckdb_frame(EXACT.format(months=months), folder).itertuples()}
    rows = {(r.item_id, r.month): r.approx_users for r in found.collect()}
    assert rows.keys() == exact.keys()
    assert all(abs(rows[k] - n) <= (2 if n < 40 else 0.05 * n) for k, n in exact.items())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_any_run_of_months_from_the_stored_table(spark, data_root, tmp_path, name):
    folder, table = str(data_root / name), f"{tmp_path}/audiences"
    _close(P.item_audiences(spark, folder, table), folder, 12)
    _close(P.audiences_over(spark, table, 1), folder, 1)
    _close(P.audiences_over(spark, table, 30), folder, 30)


def test_loading_again_changes_nothing(spark, odd_dir, tmp_path):
    table = f"{tmp_path}/audiences"
    once = sorted(P.item_audiences(spark, odd_dir, table).collect())
    P.load_audiences(spark, odd_dir, table)
    copy = tmp_path / "copy"  # the same ratings under another name are another load of the same users
    copy.mkdir()
    shutil.copy(f"{odd_dir}/ratings.parquet", copy / "ratings.parquet")
    P.load_audiences(spark, str(copy), table)
    assert sorted(P.audiences_over(spark, table, 12).collect()) == once
