"""Communities of the co-appearance graph, by the Louvain method.

Nodes move to the neighbouring group that raises modularity most (Blondel et
al., "Fast unfolding of communities in large networks", 2008).  When moves
cease, each group becomes one node and the groups are grouped in turn.  Within a
round all nodes judge the same state; only about half of them, picked by a hash
of node and round, may move, so that two neighbours do not swap places for ever.
Weights are whole numbers and ties go to the smallest group, so every run gives
the same groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.workspace import checkpoint_root, persist_partitioned


def weighted_links(lines: DataFrame) -> DataFrame:
    """``(a, b, weight)`` in both directions: how often two different nodes are listed together."""
    ends = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    counted = G.adjacency_edges(lines).filter("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    return counted.select(F.inline(ends), "weight").groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _strengths(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("a").alias("node_id")).agg(F.sum("weight").alias("strength"))


def group_nodes(links: DataFrame, strengths: DataFrame, total: int, settled: float, max_rounds: int) -> DataFrame:
    """Move nodes between groups while that raises modularity: ``(node_id, group, strength)``.

    ``strengths`` has the summed weight of each node's links, those within a
    merged node included, and ``total`` their sum.  Ends when at most a share of
    ``settled`` of the nodes would still gain by moving.
    """
    known = persist_partitioned(links.join(strengths.select(F.col("node_id").alias("a"), "strength"), "a").repartition("b"))
    state = strengths.select("node_id", F.col("node_id").alias("group"), "strength").checkpoint(eager=True)
    try:
        for turn in range(max_rounds):
            totals = state.groupBy("group").agg(F.sum("strength").alias("group_strength"))
            placed = state.join(totals, "group")
            near = known.join(placed.select(F.col("node_id").alias("b"), "group", "group_strength"), "b").select(
                F.col("a").alias("node_id"), "group", "group_strength", "strength", "weight", F.lit(0).alias("own"))
            own = placed.select("node_id", "group", "group_strength", "strength", F.lit(0).cast("bigint").alias("weight"), F.lit(1).alias("own"))
            choices = near.unionByName(own).groupBy("node_id", "group").agg(
                F.sum("weight").alias("weight"), F.max("own").alias("own"), F.max("strength").alias("strength"),
                F.max("group_strength").alias("group_strength"))
            # What being in this group adds to modularity, up to a factor that all groups share.
            others = F.col("group_strength") - F.col("own") * F.col("strength")
            gain = F.col("weight") - F.col("strength").cast("double") * others / total
            best = choices.withColumn("gain", gain).groupBy("node_id").agg(
                F.max(F.struct("gain", (-F.col("group")).alias("low"))).alias("best"), F.max("strength").alias("strength"),
                F.max(F.when(F.col("own") == 1, F.struct("gain", "group"))).alias("now"))
            gains = F.col("best.gain") > F.col("now.gain")
            moves = gains & (F.pmod(F.xxhash64("node_id", F.lit(turn)), F.lit(2)) == 0)
            moved = best.select("node_id", F.when(moves, -F.col("best.low")).otherwise(F.col("now.group")).alias("group"), "strength",
                                gains.alias("gains")).checkpoint(eager=True)
            state = moved.drop("gains")
            nodes, restless = moved.agg(F.count(F.lit(1)), F.count_if("gains")).first()
            if restless <= settled * nodes:
                break
    finally:
        known.unpersist()
    return state


def graph_communities(lines: DataFrame, settled: float = 0.01, max_rounds: int = 30, max_levels: int = 20) -> DataFrame:
    """``(node_id, community, num_nodes)`` for every node in the valid lines.

    A community is named by its smallest node; a node without links to others
    is a community of its own.  ``settled`` is the share of nodes that may still
    gain by a move when a level ends; ``max_rounds`` bounds the rounds of a level.
    """
    checkpoint_root(lines.sparkSession)
    nodes = G.graph_nodes(G.node_links(lines)).checkpoint(eager=True)
    links = weighted_links(lines).checkpoint(eager=True)
    strengths = _strengths(links)
    total = links.agg(F.sum("weight")).first()[0] or 1
    member = nodes.select("node_id", F.col("node_id").alias("group"))
    for _ in range(max_levels):
        state = group_nodes(links, strengths, total, settled, max_rounds)
        of = state.select("node_id", F.col("group").alias("next"))
        merged = not of.filter("node_id <> next").isEmpty()
        if not merged:
            break
        member = (member.join(of.withColumnRenamed("node_id", "group"), "group", "left")
                  .select("node_id", F.coalesce("next", "group").alias("group")).checkpoint(eager=True))
        strengths = state.groupBy(F.col("group").alias("node_id")).agg(F.sum("strength").alias("strength"))
        links = (links.join(of.toDF("a", "group_a"), "a").join(of.toDF("b", "group_b"), "b").filter("group_a <> group_b")
                 .groupBy(F.col("group_a").alias("a"), F.col("group_b").alias("b")).agg(F.sum("weight").alias("weight")).checkpoint(eager=True))
    named = member.groupBy("group").agg(F.min("node_id").alias("community"), F.count(F.lit(1)).alias("num_nodes"))
    return member.join(named, "group").select("node_id", "community", "num_nodes")


def modularity(lines: DataFrame, communities: DataFrame) -> float:
    """How much more of the link weight lies within ``communities`` than chance would put there; 0 without links."""
    links, of = weighted_links(lines), communities.select("node_id", "community")
    pairs = links.join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b")
    per_group = pairs.groupBy("ca").agg(F.sum("weight").alias("all"), F.sum(F.when(F.col("ca") == F.col("cb"), F.col("weight"))).alias("inside"))
    total, inside, squares = per_group.agg(F.sum("all"), F.sum("inside"), F.sum(F.col("all").cast("double") ** 2)).first()
    return (inside or 0) / total - squares / total**2 if total else 0.0
