"""Readers for the Parquet, delimited and text files the jobs start from."""

from tessera.sources.readers import (
    CATALOG_SCHEMA,
    NODE_NAMES_SCHEMA,
    PURCHASES_SCHEMA,
    RATINGS_SCHEMA,
    VIDEO_METRICS_KINDS,
    WEATHER_SCHEMA,
    read_catalog,
    read_node_names,
    read_people,
    read_purchases,
    read_ratings,
    read_table,
    read_text_lines,
    read_video_metrics,
    read_weather,
)

__all__ = [
    "CATALOG_SCHEMA",
    "NODE_NAMES_SCHEMA",
    "PURCHASES_SCHEMA",
    "RATINGS_SCHEMA",
    "VIDEO_METRICS_KINDS",
    "WEATHER_SCHEMA",
    "read_catalog",
    "read_node_names",
    "read_people",
    "read_purchases",
    "read_ratings",
    "read_table",
    "read_text_lines",
    "read_video_metrics",
    "read_weather",
]
