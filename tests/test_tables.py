"""Result-table writers and the keyed current-ratings table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.ratings import latest_ratings
from tessera.plans import current_table
from tessera.plans.tables import CLEAN, QUARANTINE, read_outcome, write_checked

RATINGS_DDL = "user_id long, item_id long, rating int, rated_at long"


def test_checked_write_splits_in_one_pass(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, "bad"), (3, None)], "id long, reason string")
    path = write_checked(df, str(tmp_path / "checked"))
    assert sorted(r.id for r in read_outcome(spark, path, CLEAN).collect()) == [1, 3]
    assert [tuple(r) for r in read_outcome(spark, path, QUARANTINE).collect()] == [(2, "bad")]


def test_current_ratings_merge_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "current")
    first = spark.createDataFrame([(1, 1, 3, 10), (1, 1, 4, 10), (2, 1, None, 5)], RATINGS_DDL)
    later = spark.createDataFrame([(1, 1, 1, 5), (2, 1, 2, 6)], RATINGS_DDL)

    current_table.merge_latest_ratings(spark, table, first, "load-a")
    once = sorted(tuple(r) for r in current_table.current_ratings(spark, table).collect())
    current_table.merge_latest_ratings(spark, table, first, "load-a")
    again = sorted(tuple(r) for r in current_table.current_ratings(spark, table).collect())
    assert once == again == [(1, 1, 4, 10, 2), (2, 1, None, 5, 1)]

    current_table.merge_latest_ratings(spark, table, later, "load-b")
    merged = sorted(tuple(r) for r in current_table.current_ratings(spark, table).collect())
    expected = sorted(tuple(r) for r in latest_ratings(first.unionByName(later)).collect())
    assert merged == expected == [(1, 1, 4, 10, 3), (2, 1, 2, 6, 2)]


def test_current_ratings_any_batch_split_gives_batch_result(spark, sf_dir, tmp_path):
    ratings = spark.read.parquet(f"{sf_dir}/ratings.parquet")
    table = str(tmp_path / "split")
    for i in range(3):
        current_table.merge_latest_ratings(
            spark, table, ratings.filter(F.pmod(F.xxhash64("rated_at", "rating"), F.lit(3)) == i), f"part-{i}")
    got = current_table.current_ratings(spark, table).exceptAll(latest_ratings(ratings))
    assert got.count() == 0
    assert current_table.current_ratings(spark, table).count() == latest_ratings(ratings).count()


def test_compaction_folds_batches_without_changing_the_table(spark, tmp_path):
    table = str(tmp_path / "counts")
    merge = current_table.sum_merge(["k"], ["n"])
    expected = {}
    for batch_id in range(5):
        rows = [(f"k{(batch_id + j) % 3}", batch_id + j) for j in range(3)]
        for k, n in rows:
            expected[k] = expected.get(k, 0) + n
        current_table.write_part(spark.createDataFrame(rows, "k string, n long"), table,
                                 current_table.batch_load_id(batch_id))
    current_table.write_part(spark.createDataFrame([("k9", 7)], "k string, n long"), table, "backfill-a")
    expected["k9"] = 7

    def table_rows():
        return dict(tuple(r) for r in current_table.sum_parts(spark, table, ["k"], ["n"]).collect())

    assert table_rows() == expected
    assert current_table.compact(spark, table, merge) == "compact-upto-000000000003"
    assert table_rows() == expected
    visible = {r.load for r in current_table.read_parts(spark, table).select("load").distinct().collect()}
    assert visible == {"compact-upto-000000000003", "batch-000000000004", "backfill-a"}
    assert current_table.compact(spark, table, merge) is None  # only the newest batch is left

    current_table.write_part(spark.createDataFrame([("k0", 100)], "k string, n long"), table,
                             current_table.batch_load_id(5))
    expected["k0"] += 100
    assert current_table.compact(spark, table, merge) == "compact-upto-000000000004"
    assert table_rows() == expected


def test_uncommitted_attempt_is_never_read(spark, tmp_path):
    table = str(tmp_path / "attempts")
    current_table.write_part(spark.createDataFrame([("k", 1)], "k string, n long"), table, "batch-000000000000")
    # An attempt folder without its commit marker, as a write that failed half-way leaves behind.
    spark.createDataFrame([("k", 1000)], "k string, n long").write.parquet(
        f"{table}/load=batch-000000000000/attempt=afailed")
    spark.createDataFrame([("z", 5)], "k string, n long").write.parquet(
        f"{table}/load=batch-000000000001/attempt=afailed")
    rows = {tuple(r) for r in current_table.sum_parts(spark, table, ["k"], ["n"]).collect()}
    assert rows == {("k", 1)}


def test_quarantine_jobs_write_clean_and_failing_rows(spark, data_root, tmp_path):
    from tessera.operators import graph as G
    from tessera.plans import ads, graph, ratings

    folder = str(data_root / "odd")
    vm = spark.read.parquet(f"{folder}/video_metrics.parquet")
    failing = ads.video_metrics_quarantine(spark, folder, out_dir=str(tmp_path / "vm"))
    clean = read_outcome(spark, str(tmp_path / "vm"), CLEAN)
    assert clean.count() + failing.count() == vm.count()
    assert clean.filter(F.col("reason").isNotNull()).count() == 0

    rt = spark.read.parquet(f"{folder}/ratings.parquet")
    failing = ratings.ratings_quarantine(spark, folder, out_dir=str(tmp_path / "rt"))
    clean = read_outcome(spark, str(tmp_path / "rt"), CLEAN)
    assert clean.count() + failing.count() == rt.count()
    assert clean.filter(~F.col("rating").between(1, 5)).count() == 0

    lines = spark.read.parquet(f"{folder}/graph_lines.parquet")
    graph.graph_line_quarantine(spark, folder, out_dir=str(tmp_path / "gl"))
    edges = graph.graph_edges_written(spark, str(tmp_path / "gl"))
    assert edges.exceptAll(G.adjacency_edges(lines)).count() == 0
    assert edges.count() == G.adjacency_edges(lines).count()


def test_latest_ratings_follow_an_input_that_grows(spark, tmp_path):
    from tessera.plans.ratings import latest_ratings as job

    folder, table = str(tmp_path / "in"), str(tmp_path / "current")
    path = f"{folder}/ratings.parquet"
    for row in ((1, 1, 3, 10), (2, 1, 4, 11), (3, 1, 5, 12)):
        spark.createDataFrame([row], RATINGS_DDL).write.mode("append").parquet(path)
        rows = job(spark, folder, table).collect()
        assert {r.user_id for r in rows} == set(range(1, row[0] + 1))
    # Another spelling of the same location is the same load.
    assert {r.num_versions for r in job(spark, f"file:{folder}", table).collect()} == {1}


def test_streams_into_one_table_add_up(spark, tmp_path):
    table = str(tmp_path / "streams")
    for stream in ("a1", "b2"):
        current_table.write_part(spark.createDataFrame([("k", 1)], "k string, n long"), table,
                                 current_table.batch_load_id(0, stream))
    assert [tuple(r) for r in current_table.sum_parts(spark, table, ["k"], ["n"]).collect()] == [("k", 2)]


def test_report_loads_repeat_and_overlap(spark, data_root, tmp_path):
    from tessera.plans.ads import video_metrics_distinct

    first, second, table = str(data_root / "odd"), str(tmp_path / "again"), str(tmp_path / "report")
    report = spark.read.parquet(f"{first}/video_metrics.parquet")
    once = video_metrics_distinct(spark, first, table).collect()
    assert sorted(map(str, once)) == sorted(map(str, video_metrics_distinct(spark, first, table).collect()))
    report.limit(5).write.parquet(f"{second}/video_metrics.parquet")
    both = video_metrics_distinct(spark, second, table).collect()
    assert len(both) == len(once) and sum(r.copies for r in both) == report.count() + 5
