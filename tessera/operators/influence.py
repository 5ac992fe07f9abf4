"""Influence of nodes in the co-appearance graph (PageRank).

A node passes its influence on to the nodes that it lists, in proportion to how
often it lists them; what nodes without links hold is spread over all.  Every
round joins the current values to the links, which stay cached in partitions of
their source node, so only one value a node and one partial sum a target move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.workspace import checkpoint_root, persist_partitioned

DAMPING = 0.85


def node_influence(lines: DataFrame, damping: float = DAMPING, tolerance: float = 0.001, max_rounds: int = 500,
                   part_edges: int = G.PART_EDGES) -> DataFrame:
    """``(node_id, influence)`` of every node in the valid lines; the values are positive and sum to 1.

    Repeated links and links of a node to itself count as often as listed.
    Rounds go on until no value changes by more than ``tolerance * (1 -
    damping)`` of itself.  A round leaves at most ``damping`` of the total error
    of the one before, so what all later rounds could add up to is about
    ``tolerance``.  Not getting there within ``max_rounds`` is an error.
    """
    checkpoint_root(lines.sparkSession)
    links, hubs = _shares(lines, part_edges)
    # Heads without neighbours have no links, but are nodes all the same.
    nodes = G.graph_nodes(G.node_links(lines)).checkpoint(eager=True)
    count = nodes.count()
    values = nodes.withColumn("influence", F.lit(1.0 / max(count, 1)))
    if not count:
        return values
    links = persist_partitioned(links)
    try:
        for _ in range(max_rounds):
            passed = G.edges_of(values, links, hubs).select(
                F.col("dst").alias("node_id"), (F.col("influence") * F.col("share")).alias("received"), F.lit(None).cast("double").alias("before"))
            kept = values.select("node_id", F.lit(0.0).alias("received"), F.col("influence").alias("before"))
            sums = (passed.unionByName(kept).groupBy("node_id")
                    .agg(F.sum("received").alias("received"), F.max("before").alias("before")).checkpoint(eager=True))
            # All influence adds up to 1, so what was not passed on is held by nodes without links.
            held = 1 - sums.agg(F.sum("received")).first()[0]
            influence = F.lit((1 - damping + damping * held) / count) + damping * F.col("received")
            values = sums.select("node_id", influence.alias("influence"))
            change = sums.agg(F.max(F.abs(influence - F.col("before")) / influence)).first()[0]
            if change <= tolerance * (1 - damping):
                return values
    finally:
        links.unpersist()
    raise RuntimeError(f"influence still changes by {change:.2g} of a value after {max_rounds} rounds")


def _shares(lines: DataFrame, part_edges: int) -> tuple[DataFrame, DataFrame]:
    """``(src, part, dst, share)``: the share of a node's links that leads to each other node; and the hubs' parts."""
    listed = G.connection_counts(lines).filter("connections > 0").withColumnRenamed("node_id", "src").checkpoint(eager=True)
    parts = F.ceil(F.col("connections") / part_edges).cast("int")
    hubs = listed.filter(parts > 1).select(F.col("src").alias("node_id"), parts.alias("parts"))
    counted = G.adjacency_edges(lines).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times"))
    links = counted.join(listed, "src").select(
        "src", F.pmod(F.xxhash64("dst"), parts).cast("int").alias("part"), "dst", (F.col("times") / F.col("connections")).alias("share"))
    return links.repartition("src", "part"), hubs
