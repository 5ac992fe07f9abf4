"""Graph operators against DuckDB and against plain in-memory searches."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from tessera.operators import graph as G
from tests.conftest import assert_same_rows, duckdb_frame

LINES = ["1 2 3", "2 1 4", "3 1 4", "3 4", "4 5", "6", "7", "", "   ", "8 x9 1", "9\t10  11"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


@pytest.mark.parametrize("op,sql", [
    (G.adjacency_edges, G.ADJACENCY_EDGES_SQL),
    (G.adjacency_lists, G.ADJACENCY_LISTS_SQL),
    (G.quarantined_lines, G.GRAPH_LINE_QUARANTINE_SQL),
    (G.connection_counts, G.CONNECTION_COUNTS_SQL),
    (G.degree_distribution, G.DEGREE_DISTRIBUTION_SQL),
    (G.distinct_neighbors, G.DISTINCT_NEIGHBORS_SQL),
    (G.edge_weights, G.EDGE_WEIGHTS_SQL),
])
def test_against_duckdb(spark, folder, op, sql):
    lines = spark.read.parquet(f"{folder}/graph_lines.parquet")
    assert_same_rows(op(lines), duckdb_frame(sql, folder))


@pytest.mark.parametrize("op,sql", [
    (G.most_connected, G.MOST_CONNECTED_SQL),
    (G.least_connected, G.LEAST_CONNECTED_SQL),
    (G.named_connection_counts, G.NAMED_CONNECTION_COUNTS_SQL),
])
def test_named_against_duckdb(spark, folder, op, sql):
    lines = spark.read.parquet(f"{folder}/graph_lines.parquet")
    names = spark.read.parquet(f"{folder}/node_names.parquet")
    assert_same_rows(op(lines, names), duckdb_frame(sql, folder))


def test_hand_graph_counts(spark):
    lines = _lines(spark, LINES)
    counts = dict(tuple(r) for r in G.connection_counts(lines).collect())
    assert counts == {1: 2, 2: 2, 3: 3, 4: 1, 6: 0, 7: 0, 9: 2}
    assert [tuple(r) for r in G.quarantined_lines(lines).collect()] == [("8 x9 1", "x9")]
    names = spark.createDataFrame([(3, "C"), (6, "F"), (6, None), (7, None)], "node_id long, name string")
    assert [tuple(r) for r in G.most_connected(lines, names).collect()] == [(3, "C", 3)]
    assert sorted(tuple(r) for r in G.least_connected(lines, names).collect()) == [(6, "F", 0), (7, None, 0)]


def _edges(spark, folder):
    return [(r.src, r.dst) for r in G.adjacency_edges(spark.read.parquet(f"{folder}/graph_lines.parquet")).collect()]


def _bfs(edges, source, max_depth):
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        node = queue.popleft()
        if dist[node] == max_depth:
            continue
        for nxt in adj[node]:
            if nxt not in dist:
                dist[nxt] = dist[node] + 1
                queue.append(nxt)
    return dist


def test_bfs_matches_plain_search(spark, folder):
    lines = spark.read.parquet(f"{folder}/graph_lines.parquet")
    for max_depth in (2, 10):
        got = dict(tuple(r) for r in G.bfs_distances(lines, 1, max_depth).collect())
        assert got == _bfs(_edges(spark, folder), 1, max_depth)


def test_searches_through_split_hubs(spark):
    lines = _lines(spark, [" ".join(map(str, [1, *range(2, 42)])), "1 2 3", "41 50 51 52", "50 1"])
    edges, hubs = G._split_edges(lines, part_edges=10)
    assert [tuple(r) for r in hubs.collect()] == [(1, 5)]
    assert {(r.src, r.part) for r in edges.collect()} == {(1, k) for k in range(5)} | {(41, 0), (50, 0)}
    want = {1: 0} | dict.fromkeys(range(2, 42), 1) | dict.fromkeys((50, 51, 52), 2)
    assert dict(tuple(r) for r in G.bfs_distances(lines, 1, part_edges=10).collect()) == want
    assert [tuple(r) for r in G.separation(lines, 50, 3, part_edges=10).collect()] == [(50, 3, 2, 2)]


def test_hand_bfs_and_separation(spark):
    lines = _lines(spark, LINES)
    got = dict(tuple(r) for r in G.bfs_distances(lines, 1).collect())
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    assert [tuple(r) for r in G.separation(lines, 1, 4).collect()] == [(1, 4, 2, 3)]
    assert G.separation(lines, 1, 6).count() == 0
    assert [tuple(r) for r in G.separation(lines, 5, 5).collect()] == [(5, 5, 0, 0)]
    chain = _lines(spark, [f"{i} {i + 1}" for i in range(11)])
    assert [tuple(r)[2] for r in G.separation(chain, 0, 10).collect()] == [10]
    assert G.separation(chain, 0, 11).count() == 0
    assert dict(tuple(r) for r in G.bfs_distances(_lines(spark, ["2 3"]), 1).collect()) == {1: 0}


def test_separation_matches_plain_search(spark, folder):
    lines = spark.read.parquet(f"{folder}/graph_lines.parquet")
    edges = _edges(spark, folder)
    dist = _bfs(edges, 1, 10)
    for target in (150, 14, 3):
        got = [tuple(r) for r in G.separation(lines, 1, target).collect()]
        if target in dist and dist[target] >= 1:
            d = dist[target]
            directions = sum(1 for s, t in edges if t == target and dist.get(s) == d - 1)
            assert got == [(1, target, d, directions)]
        else:
            assert got == []


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark, folder):
    lines = spark.read.parquet(f"{folder}/graph_lines.parquet")
    edges = _edges(spark, folder)
    nodes = {r.node_id for r in G.graph_nodes(G.node_links(lines)).collect()}
    got = dict(tuple(r) for r in G.connected_components(lines).collect())
    assert got == _components(edges, nodes)


def test_connected_components_hand_graph(spark):
    lines = _lines(spark, ["5 4", "4 3", "3 2", "2 1", "9 8", "8 7", "7 7", "20", "12 11 10", "10 30"])
    got = dict(tuple(r) for r in G.connected_components(lines).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7, 9: 7, 20: 20, 10: 10, 11: 10, 12: 10, 30: 10}


def test_one_pass_classification_matches_edges_and_quarantine(spark, folder):
    from pyspark.sql import functions as F
    lines = spark.read.parquet(f"{folder}/graph_lines.parquet")
    rows = G.classify_lines(lines)
    edges = rows.filter(F.col("kind") == "edge").select("src", "dst")
    quarantined = rows.filter(F.col("kind") == "quarantine").select("value", "bad_token")
    assert edges.exceptAll(G.adjacency_edges(lines)).count() == 0
    assert edges.count() == G.adjacency_edges(lines).count()
    assert quarantined.exceptAll(G.quarantined_lines(lines)).count() == 0
    assert quarantined.count() == G.quarantined_lines(lines).count()


def test_random_graphs_match_plain_searches(spark):
    import random

    rng = random.Random(7)
    for trial in range(4):
        n = rng.randint(2, 25)
        lines = []
        for head in range(n):
            if rng.random() < 0.7:
                lines.append(" ".join(str(x) for x in [head] + [rng.randrange(n) for _ in range(rng.randint(0, 4))]))
        lines.append("   ")
        df = _lines(spark, lines)
        edges = [(int(t[0]), int(d)) for line in lines if line.split() for t in [line.split()] for d in t[1:]]
        nodes = {int(t) for line in lines for t in line.split()}
        source = int(lines[0].split()[0])
        assert dict(tuple(r) for r in G.bfs_distances(df, source, 3).collect()) == _bfs(edges, source, 3)
        assert dict(tuple(r) for r in G.connected_components(df).collect()) == _components(edges, nodes)


def test_a_line_break_within_a_token_is_no_digit(spark):
    lines = spark.createDataFrame([("1 2 3\r",), ("1 2\n",), ("4 5",)], "value string")
    assert [tuple(r) for r in G.adjacency_edges(lines).collect()] == [(4, 5)]
    assert G.quarantined_lines(lines).count() == 2


def test_hubs_and_searches_without_depth(spark):
    lines = spark.createDataFrame([("1 2 2 3",), ("4 2",), ("2 2",)], "value string")
    assert [tuple(r) for r in G.node_heads(G.adjacency_edges(lines)).collect()] == [(2, 3), (3, 1)]
    assert G.separation(lines, 1, 2, max_depth=0).count() == 0
