"""Core numbers against plain peeling on random graphs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tessera.workspace import checkpoint_partitioned


def _peeled(lines):
    near = {}
    for line in lines:
        head, *others = (int(t) for t in line.split())
        near.setdefault(head, set())
        for other in others:
            near.setdefault(other, set())
            if other != head:
                near[head].add(other)
                near[other].add(head)
    core, k = {}, 0
    while near:
        weak = [v for v, others in near.items() if len(others) <= k]
        if not weak:
            k += 1
        for v in weak:
            core[v] = k
            for other in near.pop(v):
                near[other].discard(v)
    return core


def test_kept_state_is_joined_where_it_lies(spark):
    state = checkpoint_partitioned(spark.range(100).withColumn("n", F.col("id") % 7).repartition("id"))
    changes = checkpoint_partitioned(spark.range(50).repartition("id"))
    plan = state.hint("merge").join(changes, "id", "left")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
