"""Ad delivery reports over ``video_metrics``.

One row of input is one report line: ``campaign, site, device, channel,
report_hour`` and the metrics ``impressions, clicks, video_views,
video_completes, engagements, actualized_spend``.  Group keys are taken exactly
as written (case and blanks make different groups; a NULL device is a group).

Each report filters rows *before* aggregating, so the reports cover different
populations; every ratio is a ratio of sums, unrounded, computed with a
guarded division.  All reports are single grouped aggregates with map-side
partial aggregation, so a dominant site or campaign costs one partial row per
task.  The ``*_SQL`` constants state the same results in DuckDB SQL over a
table named ``video_metrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import safe_ratio, utc_date, utc_hour
from tessera.workspace import spread

METRICS = ("impressions", "clicks", "video_views", "video_completes", "engagements",
           "actualized_spend")
DIMENSIONS = ("campaign", "site", "device", "channel", "report_hour")


def top_partners(df: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` sites by VCR, then VTR, over rows with completes and impressions above 0.

    VCR is video views per completed view (the inverse of a completion rate, as
    the partner report defines it); VTR is video views per impression.
    """
    kept = df.filter((F.col("video_completes") > 0) & (F.col("impressions") > 0))
    return (
        kept.groupBy("site")
        .agg(F.sum("video_views").alias("_views"), F.sum("video_completes").alias("_completes"),
             F.sum("impressions").alias("_impressions"))
        .select("site",
                safe_ratio(F.col("_views"), F.col("_completes")).alias("vcr"),
                safe_ratio(F.col("_views"), F.col("_impressions")).alias("vtr"))
        .orderBy(F.desc_nulls_last("vcr"), F.desc_nulls_last("vtr"), F.asc("site"))
        .limit(k)
    )


TOP_PARTNERS_SQL = """
SELECT site, sum(video_views)::DOUBLE / sum(video_completes) AS vcr,
       sum(video_views)::DOUBLE / sum(impressions) AS vtr
FROM video_metrics WHERE video_completes > 0 AND impressions > 0
GROUP BY site ORDER BY vcr DESC NULLS LAST, vtr DESC NULLS LAST, site LIMIT 5
"""


def campaign_metrics(df: DataFrame) -> DataFrame:
    """CTR (percent) and CPC with totals per campaign, site and device.

    Keeps rows with clicks, impressions and spend all above 0.  Order: CTR
    descending, CPC ascending, then the keys.
    """
    kept = df.filter((F.col("clicks") > 0) & (F.col("impressions") > 0)
                     & (F.col("actualized_spend") > 0))
    return (
        kept.groupBy("campaign", "site", "device")
        .agg(F.sum("impressions").alias("total_impressions"),
             F.sum("clicks").alias("total_clicks"),
             F.sum(F.col("actualized_spend").cast("double")).alias("total_spend"))
        .select("campaign", "site", "device",
                (safe_ratio(F.col("total_clicks"), F.col("total_impressions")) * 100).alias("ctr_pct"),
                safe_ratio(F.col("total_spend"), F.col("total_clicks")).alias("cpc"),
                "total_impressions", "total_clicks", "total_spend")
        .orderBy(F.desc("ctr_pct"), F.asc("cpc"), "campaign", "site", "device")
    )


CAMPAIGN_METRICS_SQL = """
SELECT campaign, site, device,
       sum(clicks)::DOUBLE / sum(impressions) * 100 AS ctr_pct,
       sum(actualized_spend) / sum(clicks) AS cpc,
       sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
       sum(actualized_spend) AS total_spend
FROM video_metrics WHERE clicks > 0 AND impressions > 0 AND actualized_spend > 0
GROUP BY campaign, site, device
"""


def video_completion(df: DataFrame) -> DataFrame:
    """Completed and not-completed share of video views per campaign and site (rows with views > 0).

    The share is not clamped: faulty lines may push it above 100.
    """
    kept = df.filter(F.col("video_views") > 0)
    completion = safe_ratio(F.col("total_video_completed"), F.col("total_video_views")) * 100
    return (
        kept.groupBy("campaign", "site")
        .agg(F.sum("video_completes").alias("total_video_completed"),
             F.sum("video_views").alias("total_video_views"))
        .withColumn("completion_percent", completion)
        .withColumn("not_completed_percent", F.lit(100.0) - F.col("completion_percent"))
        .orderBy(F.desc_nulls_last("not_completed_percent"), "campaign", "site")
    )


VIDEO_COMPLETION_SQL = """
SELECT campaign, site, sum(video_completes)::BIGINT AS total_video_completed,
       sum(video_views)::BIGINT AS total_video_views,
       sum(video_completes)::DOUBLE / sum(video_views) * 100 AS completion_percent,
       100.0 - sum(video_completes)::DOUBLE / sum(video_views) * 100 AS not_completed_percent
FROM video_metrics WHERE video_views > 0
GROUP BY campaign, site
"""


def engagement_rate(df: DataFrame) -> DataFrame:
    """Engagements per impression for each channel as written, over rows with impressions > 0."""
    return (
        df.filter(F.col("impressions") > 0)
        .groupBy("channel")
        .agg(safe_ratio(F.sum("engagements"), F.sum("impressions")).alias("engagement_rate"))
        .orderBy(F.desc_nulls_last("engagement_rate"), "channel")
    )


ENGAGEMENT_RATE_SQL = """
SELECT channel, sum(engagements)::DOUBLE / sum(impressions) AS engagement_rate
FROM video_metrics WHERE impressions > 0 GROUP BY channel
"""


def campaign_daily_metrics(df: DataFrame) -> DataFrame:
    """Daily delivery totals per campaign; ``day`` is the UTC date of ``report_hour``."""
    return df.groupBy("campaign", utc_date(F.col("report_hour")).alias("day")).agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("video_views").alias("video_views"),
        F.sum("video_completes").alias("video_completes"),
        F.sum("engagements").alias("engagements"),
        F.sum(F.col("actualized_spend").cast("double")).alias("spend"),
    )


CAMPAIGN_DAILY_METRICS_SQL = """
SELECT campaign, CAST(report_hour AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS num_lines,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(video_views)::BIGINT AS video_views, sum(video_completes)::BIGINT AS video_completes,
       sum(engagements)::BIGINT AS engagements, sum(actualized_spend) AS spend
FROM video_metrics GROUP BY ALL
"""


def campaign_flights(df: DataFrame) -> DataFrame:
    """Each campaign's unbroken runs of delivery days, with what they delivered and cost.

    A campaign delivers on a UTC day if any of its lines has impressions.  Lines
    are summed by campaign and day first, so a campaign's days, not its lines,
    are put in order.  Days of one run are equally far from their rank.
    """
    days = df.groupBy("campaign", utc_date(F.col("report_hour")).alias("day")).agg(
        F.sum("impressions").alias("impressions"), F.sum(F.col("actualized_spend").cast("double")).alias("spend"),
        F.max("impressions").alias("most")).filter("most > 0")
    rank = F.row_number().over(Window.partitionBy("campaign").orderBy("day"))
    return (days.withColumn("run", F.date_sub("day", rank)).groupBy("campaign", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("num_days"),
                 F.sum("impressions").alias("impressions"), F.sum("spend").alias("spend")).drop("run"))


CAMPAIGN_FLIGHTS_SQL = """
WITH days AS (SELECT campaign, CAST(report_hour AT TIME ZONE 'UTC' AS DATE) AS day, sum(impressions)::BIGINT AS impressions,
                     sum(actualized_spend) AS spend
              FROM video_metrics GROUP BY ALL HAVING max(impressions) > 0),
starts AS (SELECT *, lag(day) OVER w IS DISTINCT FROM day - 1 AS begins FROM days WINDOW w AS (PARTITION BY campaign ORDER BY day)),
runs AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY campaign ORDER BY day) AS run FROM starts)
SELECT campaign, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS num_days,
       sum(impressions)::BIGINT AS impressions, sum(spend) AS spend
FROM runs GROUP BY campaign, run
"""


def campaign_alerts(df: DataFrame, days: int = 28, limit: int = 3) -> DataFrame:
    """Days on which a campaign's impressions lie more than ``limit`` deviations off its last ``days`` days.

    Lines are summed by campaign and UTC day first; calendar days without lines
    between a campaign's first and last count as 0.  A day is judged only after
    ``days`` earlier ones.  ``spread`` is their population standard deviation.
    The comparison is made in whole numbers, so an even history flags any change.
    """
    ordered = Window.partitionBy("campaign").orderBy("day")
    daily = df.groupBy("campaign", utc_date(F.col("report_hour")).alias("first")).agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).alias("total"))
    until_next = F.date_sub(F.lead("first").over(Window.partitionBy("campaign").orderBy("first")), 1)
    calendar = (daily.withColumn("last", F.coalesce(until_next, F.col("first")))
                .select("campaign", "first", "total", F.explode(F.sequence("first", "last")).alias("day"))
                .select("campaign", "day", F.when(F.col("day") == F.col("first"), F.col("total")).otherwise(0).alias("impressions")))
    exact = F.col("impressions").cast("decimal(18,0)")
    before = ordered.rowsBetween(-days, -1)
    known = calendar.select("campaign", "day", "impressions", F.count(F.lit(1)).over(before).alias("n"),
                            F.sum(exact).over(before).alias("total"), F.sum(exact * exact).over(before).alias("squares"))
    # Deviation and variance, times the number of days and its square.
    off = exact * days - F.col("total")
    variance = F.col("squares") * days - F.col("total") * F.col("total")
    return known.filter((F.col("n") == days) & (off * off > variance * limit * limit)).select(
        "campaign", "day", "impressions", (F.col("total").cast("double") / days).alias("expected"),
        (F.sqrt(variance.cast("double")) / days).alias("spread"))


CAMPAIGN_ALERTS_SQL = """
WITH totals AS (SELECT campaign, CAST(report_hour AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(sum(impressions), 0) AS impressions
                FROM video_metrics GROUP BY ALL),
spans AS (SELECT campaign, unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM totals GROUP BY campaign),
calendar AS (SELECT campaign, day, coalesce(impressions, 0)::BIGINT AS impressions FROM spans LEFT JOIN totals USING (campaign, day)),
known AS (SELECT *, count(*) OVER w AS n, avg(impressions) OVER w AS expected, stddev_pop(impressions) OVER w AS spread
          FROM calendar WINDOW w AS (PARTITION BY campaign ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT campaign, day, impressions, expected, spread FROM known WHERE n = 28 AND abs(impressions - expected) > 3 * spread
"""


def campaign_rollup(df: DataFrame) -> DataFrame:
    """Impressions, clicks and spend by campaign, site and device with subtotals and a grand total.

    ``level`` is the number of grouped keys: 3 for (campaign, site, device), 2
    for (campaign, site), 1 for campaign, 0 for the grand total; keys not
    grouped at a level are NULL.  One ROLLUP: the expanded rows are
    pre-aggregated on the map side, so the grand-total key never gathers rows.
    """
    level = F.lit(3) - F.bit_count(F.grouping_id())
    return (
        df.rollup("campaign", "site", "device")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
             F.sum(F.col("actualized_spend").cast("double")).alias("spend"),
             level.cast("int").alias("level"))
        .select("level", "campaign", "site", "device", "impressions", "clicks", "spend")
    )


CAMPAIGN_ROLLUP_SQL = """
SELECT (3 - (grouping(campaign) + grouping(site) + grouping(device)))::INTEGER AS level,
       campaign, site, device, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(actualized_spend) AS spend
FROM video_metrics GROUP BY ROLLUP (campaign, site, device)
"""


def site_share(df: DataFrame) -> DataFrame:
    """Each site's lines, impressions and spend, and its share of the all-site totals.

    The totals are a scalar subquery over all columns of the per-site rows, so
    Spark reuses their shuffle and reads the table once.
    """
    per_site = df.groupBy("site").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.sum("impressions").alias("impressions"),
        F.sum(F.col("actualized_spend").cast("double")).alias("spend"),
    )
    totals = per_site.agg(F.struct(*(F.sum(c).alias(c) for c in ("num_lines", "impressions", "spend")))).scalar()
    return per_site.select(
        "site", "num_lines", "impressions", "spend",
        safe_ratio(F.col("impressions"), totals["impressions"]).alias("impression_share"),
        safe_ratio(F.col("spend"), totals["spend"]).alias("spend_share"),
    )


SITE_SHARE_SQL = """
SELECT site, count(*) AS num_lines, sum(impressions)::BIGINT AS impressions, sum(actualized_spend) AS spend,
       sum(impressions)::DOUBLE / (SELECT sum(impressions) FROM video_metrics) AS impression_share,
       sum(actualized_spend) / (SELECT sum(actualized_spend) FROM video_metrics) AS spend_share
FROM video_metrics GROUP BY site
"""


def classify_report_lines(df: DataFrame) -> DataFrame:
    """Every report line with ``reason``: the first failed check, NULL for a clean line.

    Checks in order: a NULL metric; negative spend; clicks above impressions;
    completes above views; views above impressions.
    """
    c = F.col
    null_metric = F.lit(False)
    for m in METRICS:
        null_metric = null_metric | c(m).isNull()
    reason = (
        F.when(null_metric, F.lit("null_metric"))
        .when(c("actualized_spend") < 0, F.lit("negative_spend"))
        .when(c("clicks") > c("impressions"), F.lit("clicks_exceed_impressions"))
        .when(c("video_completes") > c("video_views"), F.lit("completes_exceed_views"))
        .when(c("video_views") > c("impressions"), F.lit("views_exceed_impressions"))
    )
    return df.withColumn("reason", reason)


VIDEO_METRICS_QUARANTINE_SQL = """
SELECT campaign, site, device, channel, report_hour, reason FROM (
  SELECT *, CASE
    WHEN impressions IS NULL OR clicks IS NULL OR video_views IS NULL OR video_completes IS NULL
         OR engagements IS NULL OR actualized_spend IS NULL THEN 'null_metric'
    WHEN actualized_spend < 0 THEN 'negative_spend'
    WHEN clicks > impressions THEN 'clicks_exceed_impressions'
    WHEN video_completes > video_views THEN 'completes_exceed_views'
    WHEN video_views > impressions THEN 'views_exceed_impressions' END AS reason
  FROM video_metrics)
WHERE reason IS NOT NULL
"""


def distinct_report_lines(df: DataFrame) -> DataFrame:
    """Each distinct report line once with ``copies``, the number of input lines equal to it.

    All eleven columns take part and NULL equals NULL, so re-delivered exact
    repeats collapse while lines differing in any value stay apart.
    """
    cols = [*DIMENSIONS, *METRICS]
    return spread(df.select(*cols), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


VIDEO_METRICS_DISTINCT_SQL = """
SELECT campaign, site, device, channel, report_hour, impressions, clicks, video_views,
       video_completes, engagements, actualized_spend, count(*) AS copies
FROM video_metrics GROUP BY ALL
"""


def campaign_hourly(df: DataFrame) -> DataFrame:
    """Impressions, clicks and spend per campaign, site and UTC hour of ``report_hour``."""
    keys = ["campaign", "site", "hour"]
    lines = df.select("campaign", "site", utc_hour(F.col("report_hour")).alias("hour"), "impressions", "clicks", "actualized_spend")
    return spread(lines, *keys).groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.col("actualized_spend").cast("double")).alias("spend"),
    )


CAMPAIGN_HOURLY_SQL = """
SELECT campaign, site, date_trunc('hour', report_hour AT TIME ZONE 'UTC') AS hour,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(actualized_spend) AS spend
FROM video_metrics GROUP BY ALL
"""
