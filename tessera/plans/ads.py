"""Ad delivery jobs over a data folder holding ``video_metrics.parquet``.

Each function takes ``(spark, data_dir)`` and returns the report as a
DataFrame; jobs that keep a table write it under ``out_dir`` (by default a
fresh folder under the session's shared checkpoint folder) and return the
table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ads
from tessera.plans import current_table
from tessera.plans.tables import QUARANTINE, read_outcome, table_path, write_checked, write_table
from tessera.sources.readers import read_video_metrics as _read
from tessera.workspace import new_output_dir


def read_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery report with its stored schema, checked for the report columns."""
    return _read(spark, table_path(data_dir, "video_metrics"))


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.top_partners(read_video_metrics(spark, data_dir))


def campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.campaign_metrics(read_video_metrics(spark, data_dir))


def video_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.video_completion(read_video_metrics(spark, data_dir))


def engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.engagement_rate(read_video_metrics(spark, data_dir))


def campaign_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.campaign_daily_metrics(read_video_metrics(spark, data_dir))


def campaign_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.campaign_flights(read_video_metrics(spark, data_dir))


def campaign_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a campaign's delivery departs sharply from its own last four weeks."""
    return ads.campaign_alerts(read_video_metrics(spark, data_dir))


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.campaign_rollup(read_video_metrics(spark, data_dir))


def site_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.site_share(read_video_metrics(spark, data_dir))


REPORTS = {
    "top_partners": ads.top_partners,
    "campaign_metrics": ads.campaign_metrics,
    "video_completion": ads.video_completion,
    "engagement_rate": ads.engagement_rate,
}


def video_metrics_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ad batch job: write the partner, campaign, completion and channel reports.

    Each report reads only its own columns and pushes its own row filter into
    the Parquet scan, then aggregates to a small result, so the four scans
    together read less than the whole table twice and shuffle almost nothing.
    Each report is written as its own table under ``out_dir``; returned is one
    DataFrame stacking the four written reports, tagged by ``report``, with the
    columns a report does not have left NULL.
    """
    out_dir = out_dir or new_output_dir(spark, "video_metrics_reports")
    source = read_video_metrics(spark, data_dir)
    stacked = None
    for name, report in REPORTS.items():
        path = write_table(report(source), f"{out_dir}/{name}")
        written = spark.read.parquet(path).select(F.lit(name).alias("report"), "*")
        stacked = written if stacked is None else stacked.unionByName(written, allowMissingColumns=True)
    return stacked


def video_metrics_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate report lines: clean and failing lines written apart in one pass.

    Returns the failing lines with their descriptive columns and reason; the
    written quarantine table also keeps every metric.
    """
    out_dir = out_dir or new_output_dir(spark, "video_metrics_quarantine")
    path = write_checked(ads.classify_report_lines(read_video_metrics(spark, data_dir)), out_dir)
    return read_outcome(spark, path, QUARANTINE).select(
        "campaign", "site", "device", "channel", "report_hour", "reason")


def video_metrics_distinct(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the report into ``table`` and return it: each distinct line once, with its number of copies.

    Loading the same input again changes nothing.  Another delivery adds its
    new lines, and its repeats of known lines add to their copies.
    """
    table = table or new_output_dir(spark, "video_metrics_distinct")
    load_id = current_table.input_load_id(spark, "report", table_path(data_dir, "video_metrics"))
    current_table.write_part(ads.distinct_report_lines(read_video_metrics(spark, data_dir)), table, load_id)
    return current_table.sum_parts(spark, table, [*ads.DIMENSIONS, *ads.METRICS], ["copies"])


def campaign_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the hourly campaign totals."""
    return ads.campaign_hourly(read_video_metrics(spark, data_dir))
