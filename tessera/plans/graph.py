"""Graph jobs over a data folder holding ``graph_lines`` and ``node_names``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Search
parameters default to source 1, target 150 and a depth limit of 10.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import communities, cores, influence
from tessera.operators import graph as G
from tessera.plans.tables import load
from tessera.workspace import new_output_dir


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "graph_lines")


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "node_names")


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.adjacency_edges(_lines(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.adjacency_lists(_lines(spark, data_dir))


def graph_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the lines once; write the edges and the quarantined lines apart.

    One pass writes ``<out_dir>/kind=edge`` (``src, dst``) and
    ``<out_dir>/kind=quarantine`` (``value, bad_token``).  Returns the
    quarantined lines with their first bad token.
    """
    out_dir = out_dir or new_output_dir(spark, "graph_line_quarantine")
    G.classify_lines(_lines(spark, data_dir)).write.mode("errorifexists").partitionBy("kind").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written.filter(F.col("kind") == "quarantine").select("value", "bad_token")


def graph_edges_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """The edges written by :func:`graph_line_quarantine`."""
    return spark.read.parquet(out_dir).filter(F.col("kind") == "edge").select("src", "dst")


def connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.connection_counts(_lines(spark, data_dir))


def most_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.most_connected(_lines(spark, data_dir), _names(spark, data_dir))


def least_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.least_connected(_lines(spark, data_dir), _names(spark, data_dir))


def named_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.named_connection_counts(_lines(spark, data_dir), _names(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.degree_distribution(_lines(spark, data_dir))


def distinct_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.distinct_neighbors(_lines(spark, data_dir))


def graph_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct heads list each node, largest first."""
    return G.node_heads(G.adjacency_edges(_lines(spark, data_dir)))


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.edge_weights(_lines(spark, data_dir))


def bfs_distances(spark: SparkSession, data_dir: str, source: int = 1, max_depth: int = 10) -> DataFrame:
    return G.bfs_distances(_lines(spark, data_dir), source, max_depth)


def bfs_level_sizes(spark: SparkSession, data_dir: str, source: int = 1, max_depth: int = 10) -> DataFrame:
    return G.bfs_level_sizes(G.bfs_distances(_lines(spark, data_dir), source, max_depth))


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int = 1, target: int = 150,
                          max_depth: int = 10) -> DataFrame:
    return G.separation(_lines(spark, data_dir), source, target, max_depth)


def separation_path(spark: SparkSession, data_dir: str, source: int = 1, target: int = 150,
                    max_depth: int = 10) -> DataFrame:
    """The named chain of links behind :func:`degrees_of_separation`."""
    return G.shortest_path(_lines(spark, data_dir), _names(spark, data_dir), source, target, max_depth)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.connected_components(_lines(spark, data_dir))


def node_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every node: it counts for more when influential nodes list it."""
    return influence.node_influence(_lines(spark, data_dir))


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nodes that appear together far more often with each other than with the rest."""
    return communities.graph_communities(_lines(spark, data_dir))


def node_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.node_triangles(_lines(spark, data_dir))


def node_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep every node sits in the graph's dense core."""
    return cores.node_cores(_lines(spark, data_dir))
