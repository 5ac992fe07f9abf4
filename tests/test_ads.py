"""Ad delivery reports against DuckDB, the hand-made three-line case, and plan shape."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from tessera.operators import ads as A
from tessera.sources import read_video_metrics
from tessera.workspace import spread
from tests.conftest import assert_same_rows, duckdb_frame


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("op,sql", [
    (A.top_partners, A.TOP_PARTNERS_SQL),
    (A.campaign_metrics, A.CAMPAIGN_METRICS_SQL),
    (A.video_completion, A.VIDEO_COMPLETION_SQL),
    (A.engagement_rate, A.ENGAGEMENT_RATE_SQL),
    (A.campaign_daily_metrics, A.CAMPAIGN_DAILY_METRICS_SQL),
    (A.campaign_flights, A.CAMPAIGN_FLIGHTS_SQL),
    (A.campaign_alerts, A.CAMPAIGN_ALERTS_SQL),
    (A.campaign_rollup, A.CAMPAIGN_ROLLUP_SQL),
    (A.site_share, A.SITE_SHARE_SQL),
    (A.distinct_report_lines, A.VIDEO_METRICS_DISTINCT_SQL),
    (A.campaign_hourly, A.CAMPAIGN_HOURLY_SQL),
])
def test_against_duckdb(spark, folder, op, sql):
    df = read_video_metrics(spark, f"{folder}/video_metrics.parquet")
    assert_same_rows(op(df), duckdb_frame(sql, folder), rel=1e-7)


def test_quarantine_against_duckdb(spark, folder):
    df = read_video_metrics(spark, f"{folder}/video_metrics.parquet")
    failing = A.classify_report_lines(df).filter(F.col("reason").isNotNull()).select(
        "campaign", "site", "device", "channel", "report_hour", "reason")
    assert_same_rows(failing, duckdb_frame(A.VIDEO_METRICS_QUARANTINE_SQL, folder))


HAND_DDL = ("campaign string, site string, device string, channel string, report_hour timestamp, "
            "impressions long, clicks long, video_views long, video_completes long, engagements long, "
            "actualized_spend double")


def test_reports_filter_rows_before_aggregating(spark):
    rows = [("c", "s", "d", "video", None, i, c, v, vc, e, sp) for (i, c, sp, v, vc, e) in
            [(100, 10, 20.0, 50, 25, 5), (100, 0, 5.0, 30, 0, 15), (0, 0, 0.0, 20, 5, 9)]]
    df = spark.createDataFrame(rows, HAND_DDL)
    assert [tuple(r) for r in A.top_partners(df).collect()] == [("s", 2.0, 0.5)]
    assert [tuple(r)[3:] for r in A.campaign_metrics(df).collect()] == [(10.0, 2.0, 100, 10, 20.0)]
    assert [tuple(r)[2:] for r in A.video_completion(df).collect()] == [(30, 100, 30.0, 70.0)]
    assert [tuple(r) for r in A.engagement_rate(df).collect()] == [("video", 0.1)]


def test_schema_check_names_the_column(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "campaign string, clicks long")
    df.write.parquet(str(tmp_path / "vm"))
    with pytest.raises(ValueError, match="site"):
        read_video_metrics(spark, str(tmp_path / "vm"))
    bad = spark.createDataFrame([("a", "s", "d", "c", 1, "x", 1, 1, 1, 1.0)],
                                "campaign string, site string, device string, channel string, "
                                "impressions long, clicks string, video_views long, video_completes long, "
                                "engagements long, actualized_spend double")
    bad.write.parquet(str(tmp_path / "bad"))
    with pytest.raises(ValueError, match="clicks"):
        read_video_metrics(spark, str(tmp_path / "bad"))


def test_reports_prune_columns_and_push_filters(spark, sf_dir):
    df = read_video_metrics(spark, f"{sf_dir}/video_metrics.parquet")
    plan = A.engagement_rate(df)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(impressions), GreaterThan(impressions,0)]" in plan
    assert "ReadSchema: struct<channel:string,impressions:bigint,engagements:bigint>" in plan


def test_batch_job_writes_the_four_reports(spark, sf_dir, tmp_path):
    from tessera.plans import ads as jobs
    out_dir = str(tmp_path / "reports")
    stacked = jobs.video_metrics_reports(spark, sf_dir, out_dir=out_dir)
    df = read_video_metrics(spark, f"{sf_dir}/video_metrics.parquet")
    for name, report in jobs.REPORTS.items():
        written = spark.read.parquet(f"{out_dir}/{name}")
        assert_same_rows(written, report(df).toPandas())
        part = stacked.filter(F.col("report") == name).select(*written.columns)
        assert_same_rows(part, written.toPandas())
    with pytest.raises(Exception):
        jobs.video_metrics_reports(spark, sf_dir, out_dir=out_dir)  # never writes over an existing table


def test_flights_end_where_a_day_is_missing(spark):
    import datetime as dt

    def line(campaign, day, impressions, spend=1.0):
        return (campaign, "s", None, "video", dt.datetime(2024, 2, day, 23, tzinfo=dt.timezone.utc), impressions, 0, 0, 0, 0, spend)

    rows = [line("a", 28, 5), line("a", 29, 7), line("a", 29, 0, -0.5), line("a", 29, None, None), line("a", 26, 1, None),
            line("a", 27, 0, 9.0), line("b", 1, 0), line("b", 2, None)]
    found = A.campaign_flights(spark.createDataFrame(rows, HAND_DDL)).orderBy("first_day").collect()
    assert [tuple(r) for r in found] == [
        ("a", dt.date(2024, 2, 26), dt.date(2024, 2, 26), 1, 1, None),
        ("a", dt.date(2024, 2, 28), dt.date(2024, 2, 29), 2, 12, 1.5)]


def test_alerts_after_an_even_history_and_on_days_without_lines(spark):
    import datetime as dt

    def line(campaign, number, impressions):
        hour = dt.datetime(2024, 1, 1, 23, tzinfo=dt.timezone.utc) + dt.timedelta(days=number)
        return (campaign, "s", None, "video", hour, impressions, 0, 0, 0, 0, 0.0)

    even = [line("a", n, 10) for n in range(30) if n != 28] + [line("b", n, 10) for n in range(27)] + [line("b", 27, 500)]
    found = A.campaign_alerts(spark.createDataFrame(even, HAND_DDL)).collect()
    # The day without lines stands out from 28 equal ones; the next is within its spread; "b" has too short a history.
    assert [tuple(r) for r in found] == [("a", dt.date(2024, 1, 29), 0, 10.0, 0.0)]


@pytest.mark.parametrize("op,sql", [(A.distinct_report_lines, A.VIDEO_METRICS_DISTINCT_SQL), (A.campaign_hourly, A.CAMPAIGN_HOURLY_SQL)])
def test_lines_are_grouped_in_tasks_of_bounded_rows(spark, sf_dir, monkeypatch, op, sql):
    monkeypatch.setattr(A, "spread", partial(spread, rows_per_task=2000))
    lines = read_video_metrics(spark, f"{sf_dir}/video_metrics.parquet")
    grouped = op(lines)
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert f", {-(-lines.count() // 2000)}), REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 1
    assert_same_rows(grouped, duckdb_frame(sql, sf_dir))
