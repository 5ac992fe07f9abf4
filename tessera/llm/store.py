"""Intermediate tables in the shared folder, so that a lost executor costs only the tasks that ran on it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import new_output_dir


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a table under the session's shared folder and read it back."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def excerpt(text: Column, chars: int, pieces: int = 8) -> Column:
    """The text, or from one longer than ``chars`` as many characters in ``pieces`` spread evenly over all of it."""
    size, length = chars // pieces, F.length(text)
    starts = [F.floor((length - size) * k / (pieces - 1)).cast("int") + 1 for k in range(pieces)]
    return F.when(length <= chars, text).otherwise(F.concat(*[F.substring(text, start, F.lit(size)) for start in starts]))


def in_one_task(sample: DataFrame, function: Callable[[list[dict]], dict], schema: str) -> dict | None:
    """``function`` of a bounded sample's rows, run in a task, so that only its small result reaches the driver.

    Rows are in no particular order.  None for a sample without rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [row for batch in batches for row in batch.to_pylist()]:
            yield pa.RecordBatch.from_pylist([function(rows)])

    found = sample.repartition(1).mapInArrow(run, schema).collect()
    return found[0].asDict() if found else None
