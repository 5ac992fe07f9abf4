"""Plan shape: no Python evaluation and no Cartesian products in the JVM-side operators."""

from __future__ import annotations

import pytest
from tessera.operators import ads, graph, ratings, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return {name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
            for name in ("ratings", "titles", "video_metrics", "graph_lines", "node_names",
                         "people", "weather", "purchases", "book_lines", "posts")}


def test_scans_read_only_needed_columns(tables):
    plan = _plan(ratings.popular_items(tables["ratings"], tables["titles"]))
    assert "ReadSchema: struct<item_id:bigint>" in plan
    assert "ReadSchema: struct<item_id:bigint,title:string>" in plan


def test_site_shares_read_the_table_once(tables):
    shares = ads.site_share(tables["video_metrics"])
    shares.collect()
    assert "ReusedExchange" in _plan(shares)


def test_partition_keeping_cache_is_not_shuffled_again(spark, tables):
    from pyspark.sql import functions as F

    from tessera.workspace import persist_partitioned

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
    previous = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "true")  # a session that lets adaptive execution re-plan cached data

    def join_plan(cache):
        edges = cache(graph.adjacency_edges(tables["graph_lines"]).repartition("src").distinct())
        frontier = spark.range(3).select(F.col("id").alias("node_id"))
        plan = frontier.join(edges, frontier["node_id"] == edges["src"])._jdf.queryExecution() \
            .executedPlan().toString()
        edges.unpersist()
        return plan.split("InMemoryRelation")[0]

    try:
        kept = join_plan(persist_partitioned)
        plain = join_plan(lambda df: (df.persist(), df.count())[0])
    finally:
        for key, value in zip(keys, previous):
            spark.conf.set(key, value)
    assert "hashpartitioning(node_id" in kept
    assert "Exchange hashpartitioning(src" not in kept
    assert "Exchange hashpartitioning(src" in plain
