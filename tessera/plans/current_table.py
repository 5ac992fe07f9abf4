"""Keyed tables kept current from loads that may arrive again.

A table is a folder of parts, one per load id (``<table>/load=<id>``).  Each
part holds the load's own per-key summary; readers merge all parts per key.
Work per load is proportional to the load, not to the table.

Nothing is ever overwritten or deleted.  Every write of a part goes to a fresh
``attempt=<id>`` folder, and only after that write has committed is a small
marker written under ``<table>/_commits``.  Readers take, for each load, the
newest committed attempt, so a load applied twice (a re-run job, or a stream
batch replayed after a failure) counts once, a load whose input has grown
replaces its earlier self, and an attempt that failed half-way is never read.

Streams write one part per micro-batch (``batch-<stream>-<id>``), so several
streams, or one started again with a new checkpoint, add up in one table.  So that reads do not
grow with the number of batches, :func:`compact` folds the batch parts up to
some id ``K`` into one ``compact-upto-<K>`` part; readers then take the newest
compact part and only the batch parts after it (partition pruning on the
attempt), so folded parts are never counted twice.  The newest batch is never
folded, since only it can be replayed; other loads (named by their input) are
never folded, which keeps their re-runs idempotent.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ratings import latest_version_struct
from tessera.workspace import spread

# Load ids start with a letter, so partition discovery always reads them as strings.
_LOAD_ID = re.compile(r"^[A-Za-z][A-Za-z0-9_.-]*$")
BATCH_PREFIX = "batch-"
COMPACT_PREFIX = "compact-upto-"


def batch_load_id(batch_id: int, stream: str = "") -> str:
    """The load id of a micro-batch of ``stream``, an id of letters and digits that its checkpoint keeps."""
    return f"{_named(BATCH_PREFIX, stream)}{batch_id:012d}"


def input_load_id(spark: SparkSession, name: str, path: str) -> str:
    """The load id of a batch input: the same for every spelling of its location."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return f"{name}-{hashlib.sha256(full.encode()).hexdigest()[:32]}"


def _named(prefix: str, stream: str) -> str:
    return f"{prefix}{stream}-" if stream else prefix


_NUMBERED = re.compile(r"(batch-|compact-upto-)(?:([A-Za-z0-9]+)-)?([0-9]{12})")


def _number(load_id: str, prefix: str) -> tuple[str, int] | None:
    """Stream and number of a batch or compact part, None for any other load."""
    found = _NUMBERED.fullmatch(load_id)
    return (found[2] or "", int(found[3])) if found and found[1] == prefix else None


def write_part(summary: DataFrame, table: str, load_id: str) -> None:
    """Store ``summary`` as a new committed attempt of the part of ``load_id``."""
    if not _LOAD_ID.match(load_id):
        raise ValueError(f"load id must start with a letter, then letters, digits, '_', '.' or '-': "
                         f"{load_id!r}")
    root = table.rstrip("/")
    attempt = f"t{time.time_ns():020d}-{uuid.uuid4().hex}"  # later attempts sort after earlier ones
    summary.write.mode("errorifexists").parquet(f"{root}/load={load_id}/attempt={attempt}")
    marker = summary.sparkSession.range(1).select(F.lit(True).alias("committed"))
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_commits/load={load_id}/attempt={attempt}")


_MARKER_PATH = re.compile(r"/load=([^/]+)/attempt=([^/]+)/")


def _committed(spark: SparkSession, table: str) -> dict[str, str]:
    """The newest committed attempt per load id.

    Taken from the file listing of the commit markers, without running a job.
    """
    markers = spark.read.parquet(f"{table.rstrip('/')}/_commits")
    chosen: dict[str, str] = {}
    for path in markers.inputFiles():
        found = _MARKER_PATH.search(path)
        if found:
            load_id, attempt = found.groups()
            if load_id not in chosen or attempt > chosen[load_id]:
                chosen[load_id] = attempt
    return chosen


def _current_ids(ids: set[str]) -> list[str]:
    """Load ids a reader should merge: per stream its newest compact part and the batches after it."""
    upto: dict[str, int] = {}
    for stream, number in filter(None, (_number(i, COMPACT_PREFIX) for i in ids)):
        upto[stream] = max(number, upto.get(stream, -1))
    keep = [f"{_named(COMPACT_PREFIX, stream)}{number:012d}" for stream, number in upto.items()]
    for load_id in ids:
        batch = _number(load_id, BATCH_PREFIX)
        if _number(load_id, COMPACT_PREFIX) is None and (batch is None or batch[1] > upto.get(batch[0], -1)):
            keep.append(load_id)
    return sorted(keep)


def _parts(spark: SparkSession, table: str, load_ids: list[str], chosen: dict[str, str]) -> DataFrame:
    paths = [f"{table.rstrip('/')}/load={i}/attempt={chosen[i]}" for i in load_ids]
    return spark.read.option("basePath", table).parquet(*paths).drop("attempt")


def read_parts(spark: SparkSession, table: str) -> DataFrame:
    """The current parts of ``table`` with their ``load`` column.

    One committed attempt per load; batch parts already folded into the newest
    compact part are left out.
    """
    chosen = _committed(spark, table)
    keep = _current_ids(set(chosen))
    return _parts(spark, table, keep, chosen)


def compact(spark: SparkSession, table: str, merge, stream: str = "") -> str | None:
    """Fold all current batch parts of ``stream`` but the newest into one part; return its load id.

    ``merge`` turns the union of parts (without ``load``) into one part of the
    same columns, e.g. a grouped sum.  Returns None when there is nothing to
    fold.  Safe to repeat after a failure: a compact part counts only once it
    has committed, and then it replaces the batch parts it folded.
    """
    chosen = _committed(spark, table)
    keep = _current_ids(set(chosen))
    batches = {i: n[1] for i in keep if (n := _number(i, BATCH_PREFIX)) and n[0] == stream}
    if len(batches) < 2:
        return None
    new_upto = sorted(batches.values())[-2]
    folded = [i for i in keep if batches.get(i, new_upto + 1) <= new_upto
              or (_number(i, COMPACT_PREFIX) or ("-",))[0] == stream]
    load_id = f"{_named(COMPACT_PREFIX, stream)}{new_upto:012d}"
    write_part(merge(_parts(spark, table, folded, chosen).drop("load")), table, load_id)
    return load_id


def sum_merge(keys: list[str], values: list[str]):
    """A ``merge`` for :func:`compact` that sums ``values`` per ``keys``."""
    return lambda df: spread(df, *keys).groupBy(*keys).agg(*(F.sum(v).alias(v) for v in values))


def latest_merge(df: DataFrame) -> DataFrame:
    """A ``merge`` for :func:`compact` of current-ratings parts."""
    return df.groupBy("user_id", "item_id").agg(
        F.max("v").alias("v"), F.sum("num_versions").alias("num_versions"))


def latest_summary(ratings: DataFrame) -> DataFrame:
    """Per (user, item) of one load: its latest version ``v`` and the versions it holds."""
    return ratings.groupBy("user_id", "item_id").agg(
        F.max(latest_version_struct()).alias("v"), F.count(F.lit(1)).alias("num_versions"))


def merge_latest_ratings(spark: SparkSession, table: str, ratings: DataFrame, load_id: str) -> None:
    """Merge a batch of ratings into the current-ratings table under ``load_id``."""
    write_part(latest_summary(ratings), table, load_id)


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """One row per (user, item): the latest version over all loads and the versions received."""
    return (
        latest_merge(read_parts(spark, table).drop("load"))
        .select("user_id", "item_id", F.col("v.rating").alias("rating"),
                F.col("v.rated_at").alias("rated_at"), "num_versions")
    )


def sum_parts(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the sum of each value column over all parts (NULL only if every part has NULL)."""
    return sum_merge(keys, values)(read_parts(spark, table).drop("load"))
