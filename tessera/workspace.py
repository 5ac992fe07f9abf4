"""Shared folders for checkpoints and result tables.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that
write tables put them under one shared root.  On a cluster that root must be
a folder every executor can reach (HDFS, S3, ...), named by the session's
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh folder of its own, the way a test or a laptop run would.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{_CHECKPOINT_CONF} is not set: point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark)
    # The root may be a URI (hdfs://, s3a://, file:/); join with '/' rather than os.path.
    return f"{root.rstrip('/')}/tessera-output/{job}/{uuid.uuid4().hex}"


ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with equal ``keys`` together, in partitions of about ``rows_per_task`` rows; small tables stay as they are.

    Spark sizes tasks by compressed bytes, and well-compressed rows grow many
    times over once they are grouped.  A grouping by ``keys``, or by more columns,
    needs no other shuffle and keeps the same memory in a task however large the table is.
    """
    tasks = -(-df.count() // rows_per_task)
    return df.repartition(tasks, *keys) if tasks > 4 else df


_KEEP_CACHED_PARTITIONING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def persist_partitioned(df: DataFrame) -> DataFrame:
    """Persist ``df`` and materialise it, keeping the hash partitioning of its plan.

    When ``spark.sql.optimizer.canChangeCachedPlanOutputPartitioning`` is on,
    adaptive execution may re-plan a cached query and hide its output
    partitioning, so every later join against the cached data shuffles it
    again.  The setting is turned off while the cache is built (and restored
    afterwards), and the cache is materialised before any join is planned, so a
    DataFrame repartitioned by a join key is joined on that key without moving
    it again: in an iterative search only the small side is shuffled per round.
    """
    with _setting(df.sparkSession, _KEEP_CACHED_PARTITIONING, "false"):
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.count()
    return df


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that later joins and aggregations know its hash partitioning.

    Adaptive execution hides the partitioning of what it checkpoints, so it is
    off for this one job.  Meant for the state of an iterative job, kept in the
    partitions of its key while only changes travel to it.
    """
    with _setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        # Settings count when a plan is made; selecting anew makes a fresh one.
        return df.select("*").checkpoint(eager=True)


def shuffles_in(spark: SparkSession, tasks: int) -> AbstractContextManager[None]:
    """Inside the block, what is planned shuffles rows into ``tasks`` partitions where it names no number itself.

    For work whose memory or number of rounds has little to do with the bytes of its input.
    """
    return _setting(spark, "spark.sql.shuffle.partitions", str(tasks))


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """``name`` set to ``value`` inside the block, then as before."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)
