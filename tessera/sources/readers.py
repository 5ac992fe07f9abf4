"""Readers for the inputs of the analytics jobs.

Every delimited reader declares its schema, so Spark neither samples the file
nor guesses types, and reads in PERMISSIVE mode: a field that does not parse
becomes NULL and fields beyond the declared ones are ignored.  Only the profile
reader infers types, because its files carry a header and vary in columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import require_column_kinds

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
])

NODE_NAMES_SCHEMA = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.IntegerType()),
    T.StructField("measure_type", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
])

PURCHASES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("amount_spent", T.DecimalType(18, 2)),
])

# Columns the ad reports need, by kind: names, whole-number metrics and money.
VIDEO_METRICS_KINDS = {
    "campaign": "string",
    "site": "string",
    "device": "string",
    "channel": "string",
    "impressions": "integral",
    "clicks": "integral",
    "video_views": "integral",
    "video_completes": "integral",
    "engagements": "integral",
    "actualized_spend": "numeric",
}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with the schema stored in its files."""
    return spark.read.parquet(path)


def read_video_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The ad delivery report from Parquet, failing early if a report column is missing or mistyped.

    The check reads only the file footers; rows pass through unchanged.
    """
    df = spark.read.parquet(path)
    require_column_kinds(df, VIDEO_METRICS_KINDS)
    return df


def _delimited(spark: SparkSession, schema: T.StructType, sep: str, **options: str):
    reader = spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def read_ratings(spark: SparkSession, path: str, sep: str = "\t", file_format: str = "delimited") -> DataFrame:
    """Headerless ratings lines ``user, item, rating, time`` with a fixed schema.

    An empty field is NULL, a field that does not parse is NULL, surplus fields
    are dropped.  With ``file_format="parquet"`` the files' own columns of these
    names are read, and a missing one is an error.
    """
    if file_format == "parquet":
        return spark.read.parquet(path).select([F.col(f.name).cast(f.dataType) for f in RATINGS_SCHEMA])
    if file_format != "delimited":
        raise ValueError(f"file_format must be 'delimited' or 'parquet': {file_format!r}")
    return _delimited(spark, RATINGS_SCHEMA, sep).csv(path)


def read_catalog(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                 sep: str = "|") -> DataFrame:
    """Item catalog lines ``id|title|...``: the first two fields, decoded with ``encoding``.

    Quoting is off, so a title is taken exactly as the bytes between separators,
    blanks included; an empty title reads as NULL.
    """
    return _delimited(spark, CATALOG_SCHEMA, sep, encoding=encoding, quote="").csv(path)


def read_node_names(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated ``id "name"`` lines; a quoted name keeps its spaces and slashes.

    A missing or empty name reads as NULL.
    """
    df = _delimited(spark, NODE_NAMES_SCHEMA, " ", quote='"', escape='"').csv(path)
    return df.withColumn("name", F.when(F.col("name") != "", F.col("name")))


def read_people(spark: SparkSession, path: str | None = None,
                people: DataFrame | None = None) -> DataFrame:
    """Profiles from a CSV file with a header row and inferred column types.

    A DataFrame given as ``people`` is used as it is and wins over ``path``;
    giving neither is a ``ValueError``.  Whole-number columns that fit in 32 bits
    come back as int.
    """
    if people is not None:
        return people
    if path is None:
        raise ValueError("give either a file path or a people DataFrame")
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Headerless station measurements ``station, date, measure, value`` with a fixed schema."""
    return _delimited(spark, WEATHER_SCHEMA, ",").csv(path)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Headerless order lines ``customer, item, amount`` with exact two-decimal amounts."""
    return _delimited(spark, PURCHASES_SCHEMA, ",").csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as one ``value`` row per line, without the line break."""
    return spark.read.text(path)
