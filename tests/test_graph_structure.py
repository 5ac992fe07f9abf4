"""Influence, communities and shortest paths against plain versions on small random and planted graphs."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tessera.operators import communities as C
from tessera.operators import graph as G
from tessera.operators.influence import node_influence
from tests.conftest import assert_same_rows, duckdb_frame


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def _random_lines(rng, n):
    return [" ".join(str(x) for x in [head] + [rng.randrange(n) for _ in range(rng.choice([0, 1, 2, 3, 8]))])
            for head in range(n) if rng.random() < 0.8] + ["   ", "1 x 2", f"{n} {n + 1} {n + 1}"]


def _edges(lines):
    rows = [[int(t) for t in line.split()] for line in lines if line.strip() and "x" not in line]
    return [(r[0], d) for r in rows for d in r[1:]], {t for r in rows for t in r}


def _solved_influence(edges, nodes, damping=0.85):
    at = {v: k for k, v in enumerate(sorted(nodes))}
    n, out = len(at), defaultdict(int)
    for a, _ in edges:
        out[a] += 1
    flow = np.zeros((n, n))
    for a, b in edges:
        flow[at[b], at[a]] += 1 / out[a]
    for v in nodes:
        if not out[v]:
            flow[:, at[v]] = 1 / n
    found = np.linalg.solve(np.eye(n) - damping * flow, np.full(n, (1 - damping) / n))
    return {v: found[k] for v, k in at.items()}


@pytest.mark.parametrize("seed,part_edges", [(1, 100_000), (2, 3)])
def test_influence_equals_a_dense_solution(spark, seed, part_edges):
    lines = _random_lines(random.Random(seed), 30)
    expected = _solved_influence(*_edges(lines))
    got = dict(tuple(r) for r in node_influence(_lines(spark, lines), part_edges=part_edges).collect())
    assert got.keys() == expected.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - x) <= 0.002 * x for v, x in expected.items())


def test_influence_of_slow_and_empty_graphs(spark):
    chain = ["1 2", "2 1", "3 1", "4 3"]  # two nodes that hand everything back and forth
    expected = _solved_influence(*_edges(chain))
    got = dict(tuple(r) for r in node_influence(_lines(spark, chain)).collect())
    assert all(abs(got[v] - x) <= 0.01 * x for v, x in expected.items())
    assert node_influence(_lines(spark, [" "])).count() == 0
    assert [tuple(r) for r in node_influence(_lines(spark, ["7"])).collect()] == [(7, 1.0)]
    with pytest.raises(RuntimeError, match="2 rounds"):
        node_influence(_lines(spark, chain), max_rounds=2)


def test_planted_communities_are_found_again(spark):
    rng = random.Random(4)
    lines = []
    for group in range(4):  # groups of 12, each node with six links inside and one to anywhere
        for k in range(12):
            others = [group * 12 + rng.randrange(12) for _ in range(6)] + [rng.randrange(48)]
            lines.append(" ".join(map(str, [group * 12 + k, *others])))
    lines += ["99", "77 77"]
    df = _lines(spark, lines)
    found = C.graph_communities(df)
    got = {r["node_id"]: (r["community"], r["num_nodes"]) for r in found.collect()}
    assert got == {v: (v // 12 * 12, 12) for v in range(48)} | {99: (99, 1), 77: (77, 1)}
    assert {r["node_id"]: r["community"] for r in C.graph_communities(df.repartition(5)).collect()} == {v: c for v, (c, _) in got.items()}

    edges, _ = _edges(lines)
    edges = [(a, b) for a, b in edges if a != b]
    of = {v: c for v, (c, _) in got.items()}
    inside = sum(of[a] == of[b] for a, b in edges) / len(edges)
    share = defaultdict(float)
    for edge in edges:
        for v in edge:
            share[of[v]] += 0.5 / len(edges)
    assert C.modularity(df, found) == pytest.approx(inside - sum(x * x for x in share.values()))


def test_communities_of_the_sample_beat_components(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/graph_lines.parquet")
    components = G.connected_components(lines).withColumnRenamed("component", "community")
    assert C.modularity(lines, C.graph_communities(lines)) > C.modularity(lines, components) + 0.05


def test_graph_without_links_has_no_communities_to_merge(spark):
    assert [tuple(r) for r in C.graph_communities(_lines(spark, ["5"])).collect()] == [(5, 5, 1)]
    assert C.graph_communities(_lines(spark, [""])).count() == 0


def _first_shortest_path(edges, source, target):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    paths = [[source]]
    for _ in range(11):
        ending = [p for p in paths if p[-1] == target]
        if ending:
            return min(ending)
        best = {}
        for p in sorted(paths):
            for b in adj[p[-1]]:
                best.setdefault(b, p + [b])
        paths = list(best.values())
    return []


def test_paths_equal_a_plain_search(spark):
    rng = random.Random(11)
    names = spark.createDataFrame([(k, f"N{k}") for k in range(0, 20, 2)] + [(2, "n2"), (4, None)], "node_id long, name string")
    for part_edges in (100_000, 2):
        lines = _random_lines(rng, 20)
        df, (edges, _) = _lines(spark, lines), _edges(lines)
        for source, target in [(0, 7), (3, 12), (5, 5), (1, 99)]:
            expected = _first_shortest_path(edges, source, target) if source != target else [source]
            got = G.shortest_path(df, names, source, target, part_edges=part_edges).collect()
            assert [(r["step"], r["node_id"]) for r in got] == list(enumerate(expected))
            for r in got:
                assert r["name"] == ("n2" if r["node_id"] == 2 else f"N{r['node_id']}" if r["node_id"] % 2 == 0 and r["node_id"] < 20 else None)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_path_of_the_sample(spark, data_root, name):
    folder = str(data_root / name)
    lines, names = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("graph_lines", "node_names"))
    got = G.shortest_path(lines, names, 1, 150)
    assert_same_rows(got, duckdb_frame(G.SEPARATION_PATH_SQL, folder))
    degrees = [r["degrees"] for r in G.separation(lines, 1, 150).collect()]
    assert [got.count() - 1] == degrees or not degrees


def test_visited_nodes_stay_in_their_partitions(spark):
    from tessera.workspace import persist_partitioned

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        visited = [persist_partitioned(spark.range(k, k + 50).toDF("node_id").repartition("node_id")) for k in (0, 50)]
        plan = G.unvisited(spark.range(200).toDF("node_id").distinct(), visited)
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert text.count("ENSURE_REQUIREMENTS") == 1 and plan.count() == 100
        for df in visited:
            df.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_triangles_against_duckdb(spark, data_root, name):
    folder = str(data_root / name)
    assert_same_rows(G.node_triangles(spark.read.parquet(f"{folder}/graph_lines.parquet")), duckdb_frame(G.NODE_TRIANGLES_SQL, folder))


def test_triangles_do_not_pair_the_neighbours_of_a_hub(spark):
    star = _lines(spark, ["0 " + " ".join(map(str, range(1, 501))), "1 2", "7 7"])
    found = {r["node_id"]: tuple(r)[1:] for r in G.node_triangles(star).collect()}
    assert found[0] == (500, 1, 1 / (500 * 499 / 2)) and found[1] == (2, 1, 1.0) and found[3] == (1, 0, 0.0)
    # The hub is everybody's better-connected neighbour, so only node 1 or 2 has two onward links to pair.
    onward = spark.createDataFrame([(k, 0) for k in range(1, 501)] + [(1, 2)], "low long, high long")
    assert G.onward_pairs(onward).count() == 2
