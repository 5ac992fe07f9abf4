"""Reading input tables from a data folder and writing result tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Result tables are written with Spark's file committer, so a task lost half-way
is retried and only committed files become visible.  Writers never replace an
existing folder: a table goes to a new location, and writing where data already
exists fails instead of deleting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLEAN, QUARANTINE = "clean", "quarantine"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``, with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new table at ``path``, failing if ``path`` already exists.

    The table is a function of its input, so a re-run into a new location gives
    the same table.

    With ``sort_by``, rows are range-partitioned and sorted on those columns, so
    Parquet row-group statistics let equality filters on them skip most files.
    """
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_checked(classified: DataFrame, path: str, reason: str = "reason") -> str:
    """Write clean and failing rows of one classified input in a single pass.

    Rows are split by an ``outcome`` partition column (``clean`` when
    ``reason`` is NULL, else ``quarantine``), so the input is read once and
    each outcome lands in its own folder with all columns and the reason.
    """
    outcome = F.when(F.col(reason).isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    classified.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return path


def read_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """The ``clean`` or ``quarantine`` rows of a table written by :func:`write_checked`."""
    return spark.read.parquet(path).filter(F.col("outcome") == outcome).drop("outcome")
