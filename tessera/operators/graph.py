"""Co-appearance graph analytics over adjacency lines ``head nbr nbr ...``.

Parsing is a map-only step: a line is cut into tokens (maximal runs of
characters other than space and tab); a line whose tokens are all integers
(optional minus sign, decimal digits) is valid, and its first token is the head
and each later token one directed edge ``head -> token``.  A line with any
other token is set aside for the quarantine report; lines without tokens are
skipped.

Degree-like reports are grouped aggregates with map-side partial aggregation,
so hub nodes linked from everywhere cost one partial row per task.  The
searches (breadth-first distances, degrees of separation, connected
components) are driver loops over DataFrame rounds; each round's state is
written with a reliable ``checkpoint()`` into the session's checkpoint folder,
so lineage stays one round long and a lost executor costs at most that round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import greatest_name_per_id
from tessera.workspace import checkpoint_root, persist_partitioned

TOKEN_PATTERN = r"[^ \t]+"
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def tokenize(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines with their ``tokens``, integer ``ids`` and ``bad_token``, the first non-integer token.

    The tokens come out of a generator (one row per line), which filters on
    them cannot be pushed beneath, so each line's regular expression runs once
    however many conditions later test the tokens.  ``ids`` holds NULL for a
    token that is not an integer id (or does not fit in 64 bits); such a token
    is also the line's ``bad_token``.
    """
    extracted = lines.select(
        F.col(column).alias("value"),
        F.inline(F.array(F.struct(
            F.regexp_extract_all(F.col(column), F.lit(TOKEN_PATTERN), 0).alias("tokens")))),
    )
    ids = F.transform("tokens", lambda t: F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint")))
    with_ids = extracted.select("value", "tokens", ids.alias("ids"))
    bad = F.get(F.filter(F.arrays_zip("tokens", "ids"), lambda z: z["ids"].isNull()), 0)["tokens"]
    return with_ids.select(
        "value", "tokens", "ids",
        F.inline(F.array(F.struct(bad.alias("bad_token")))),
    )


def valid_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(head, neighbors array<bigint>)`` for every valid line with at least one token."""
    parsed = tokenize(lines, column).filter((F.size("tokens") > 0) & F.col("bad_token").isNull())
    return parsed.select(
        F.col("ids")[0].alias("head"),
        F.slice(F.col("ids"), 2, F.greatest(F.size("ids") - 1, F.lit(1))).alias("neighbors"),
    )


def quarantined_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines holding a token that is not an integer id, as stored, with the first such token."""
    return tokenize(lines, column).filter(F.col("bad_token").isNotNull()).select("value", "bad_token")


def classify_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Edges and quarantined lines from one parse, as rows ``(kind, value, bad_token, src, dst)``.

    ``kind`` is ``"edge"`` for each ``(src, dst)`` of a valid line and
    ``"quarantine"`` (with the stored line and its first bad token) for a line
    holding a non-integer token; lines without tokens give no row.  One
    generator emits both kinds, so a single scan feeds both outputs.
    """
    parsed = tokenize(lines, column)
    row = "struct<kind:string,value:string,bad_token:string,src:bigint,dst:bigint>"
    edge_rows = F.transform(
        F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(1))),
        lambda d: F.struct(F.lit("edge").alias("kind"), F.lit(None).cast("string").alias("value"),
                           F.lit(None).cast("string").alias("bad_token"),
                           F.col("ids")[0].alias("src"), d.alias("dst")),
    ).cast(f"array<{row}>")
    bad_row = F.array(F.struct(F.lit("quarantine").alias("kind"), F.col("value").alias("value"),
                               F.col("bad_token").alias("bad_token"),
                               F.lit(None).cast("bigint").alias("src"),
                               F.lit(None).cast("bigint").alias("dst"))).cast(f"array<{row}>")
    rows = (F.when(F.size("tokens") == 0, F.array().cast(f"array<{row}>"))
            .when(F.col("bad_token").isNotNull(), bad_row)
            .otherwise(edge_rows))
    return parsed.select(F.inline(rows))


GRAPH_LINE_QUARANTINE_SQL = """
SELECT value, list_filter(regexp_extract_all(value, '[^ \\t]+'), lambda t: NOT regexp_full_match(t, '-?[0-9]+'))[1] AS bad_token
FROM graph_lines
WHERE len(list_filter(regexp_extract_all(value, '[^ \\t]+'), lambda t: NOT regexp_full_match(t, '-?[0-9]+'))) > 0
"""


def adjacency_edges(lines: DataFrame, column: str = "value") -> DataFrame:
    """One directed edge ``(src, dst)`` per neighbour token of every valid line, repeats kept."""
    return valid_lines(lines, column).select(
        F.col("head").alias("src"), F.explode("neighbors").alias("dst")
    )


# Valid lines and their edges in DuckDB SQL, shared by the statements of the graph results below.
VALID_LINES = """
toks AS (SELECT regexp_extract_all(value, '[^ \\t]+') AS t FROM graph_lines),
lines AS (SELECT t[1]::BIGINT AS head, list_transform(t[2:], lambda x: x::BIGINT) AS nbrs FROM toks
          WHERE len(t) > 0 AND len(list_filter(t, lambda x: NOT regexp_full_match(x, '-?[0-9]+'))) = 0),
edges AS (SELECT head AS src, unnest(nbrs) AS dst FROM lines)
"""
VALID_LINES_CTE = "WITH " + VALID_LINES

ADJACENCY_EDGES_SQL = VALID_LINES_CTE + "SELECT src, dst FROM edges"


def adjacency_lists(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per head: valid lines it heads and all their neighbours, repeats kept, ascending.

    Neighbours are first counted per ``(head, neighbour)`` with map-side
    pre-aggregation, so repeated entries travel as one counted row; the sorted
    list is then rebuilt from the counts.
    """
    valid = valid_lines(lines, column)
    num_lines = valid.groupBy(F.col("head").alias("node_id")).agg(F.count(F.lit(1)).alias("num_lines"))
    counted = (
        valid.select(F.col("head").alias("node_id"), F.explode("neighbors").alias("dst"))
        .groupBy("node_id", "dst").agg(F.count(F.lit(1)).alias("n"))
    )
    lists = counted.groupBy("node_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("dst", "n"))),
                              lambda s: F.array_repeat(s["dst"], s["n"].cast("int")))).alias("neighbors")
    )
    return num_lines.join(lists, "node_id", "left").select(
        "node_id", "num_lines",
        F.coalesce(F.col("neighbors"), F.array().cast("array<bigint>")).alias("neighbors"),
    )


ADJACENCY_LISTS_SQL = VALID_LINES_CTE + """
SELECT l.node_id, l.num_lines, coalesce(n.neighbors, []::BIGINT[]) AS neighbors
FROM (SELECT head AS node_id, count(*) AS num_lines FROM lines GROUP BY head) l
LEFT JOIN (SELECT src AS node_id, list_sort(list(dst)) AS neighbors FROM edges GROUP BY src) n
USING (node_id)
"""


def connection_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Neighbour entries summed over all valid lines of each head; bare heads have 0."""
    return valid_lines(lines, column).groupBy(F.col("head").alias("node_id")).agg(
        F.sum(F.size("neighbors")).cast("bigint").alias("connections")
    )


CONNECTION_COUNTS_SQL = VALID_LINES_CTE + """
SELECT head AS node_id, sum(len(nbrs))::BIGINT AS connections FROM lines GROUP BY head
"""


def one_name_per_node(names: DataFrame) -> DataFrame:
    """``(node_id, name)`` with the greatest non-NULL name of each id."""
    return greatest_name_per_id(names, "node_id", "name")


def most_connected(lines: DataFrame, names: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` heads with the most connections (ties to the smaller id), with names."""
    top = connection_counts(lines).orderBy(F.desc("connections"), F.asc("node_id")).limit(k)
    return (
        one_name_per_node(names).join(top, "node_id", "right")
        .select("node_id", "name", "connections")
        .orderBy(F.desc("connections"), F.asc("node_id"))
    )


MOST_CONNECTED_SQL = VALID_LINES_CTE + """
SELECT c.node_id, n.name, c.connections
FROM (SELECT head AS node_id, sum(len(nbrs))::BIGINT AS connections FROM lines GROUP BY head
      ORDER BY connections DESC, node_id LIMIT 1) c
LEFT JOIN (SELECT node_id, max(name) AS name FROM node_names GROUP BY node_id) n USING (node_id)
"""


def least_connected(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Named heads tied at the lowest connection count (which may be 0).

    The minimum is an uncorrelated scalar subquery over all heads, so nodes
    without a name still set it; only the names join drops them.  The counts
    (one row per head) are checkpointed first, so the lines are parsed once
    for both the minimum and the rows at it.
    """
    checkpoint_root(lines.sparkSession)
    counts = connection_counts(lines).checkpoint(eager=True)
    lowest = counts.agg(F.min("connections")).scalar()
    return (
        counts.filter(F.col("connections") == lowest)
        .join(one_name_per_node(names), "node_id", "inner")
        .select("node_id", "name", "connections")
    )


LEAST_CONNECTED_SQL = VALID_LINES_CTE + """, counts AS (
  SELECT head AS node_id, sum(len(nbrs))::BIGINT AS connections FROM lines GROUP BY head)
SELECT c.node_id, n.name, c.connections
FROM counts c JOIN (SELECT node_id, max(name) AS name FROM node_names GROUP BY node_id) n USING (node_id)
WHERE c.connections = (SELECT min(connections) FROM counts)
"""


def named_connection_counts(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Connection counts of every head with its name, most connected first."""
    return (
        connection_counts(lines).join(one_name_per_node(names), "node_id", "left")
        .select("node_id", "name", "connections")
        .orderBy(F.desc("connections"), F.asc("node_id"))
    )


NAMED_CONNECTION_COUNTS_SQL = VALID_LINES_CTE + """
SELECT c.node_id, n.name, c.connections
FROM (SELECT head AS node_id, sum(len(nbrs))::BIGINT AS connections FROM lines GROUP BY head) c
LEFT JOIN (SELECT node_id, max(name) AS name FROM node_names GROUP BY node_id) n USING (node_id)
"""


def degree_distribution(lines: DataFrame) -> DataFrame:
    """How many heads have each connection count."""
    return connection_counts(lines).groupBy("connections").agg(F.count(F.lit(1)).alias("num_nodes"))


DEGREE_DISTRIBUTION_SQL = VALID_LINES_CTE + """
SELECT connections, count(*) AS num_nodes
FROM (SELECT head, sum(len(nbrs))::BIGINT AS connections FROM lines GROUP BY head) GROUP BY connections
"""


def node_heads(edges: DataFrame) -> DataFrame:
    """``(node_id, num_heads)``: distinct heads that list each node, most first."""
    return (edges.distinct().groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("num_heads"))
            .orderBy(F.desc("num_heads"), "node_id"))


def node_links(lines: DataFrame) -> DataFrame:
    """Distinct ``(a, b)``: each head with itself and with every neighbour it lists, so no node is missing."""
    valid = valid_lines(lines)
    return valid.select(F.col("head").alias("a"), F.explode(F.concat(F.array("head"), "neighbors")).alias("b")).distinct()


def graph_nodes(links: DataFrame) -> DataFrame:
    """Every node of ``links (a, b)``: ``(node_id)``."""
    return links.select(F.explode(F.array("a", "b")).alias("node_id")).distinct()


def distinct_neighbors(lines: DataFrame) -> DataFrame:
    """Undirected degree: distinct other nodes linked to each node, 0 for isolated nodes."""
    both = F.array(F.struct(F.col("a").alias("node_id"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("node_id"), F.col("a").alias("other")))
    return (node_links(lines).select(F.inline(both)).distinct()
            .groupBy("node_id").agg(F.count_if(F.col("node_id") != F.col("other")).alias("degree")))


DISTINCT_NEIGHBORS_SQL = VALID_LINES_CTE + """,
nodes AS (SELECT head AS node_id FROM lines UNION SELECT dst FROM edges),
links AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst
          UNION SELECT dst, src FROM edges WHERE src <> dst)
SELECT n.node_id, coalesce(d.degree, 0)::BIGINT AS degree
FROM nodes n LEFT JOIN (SELECT a AS node_id, count(*) AS degree FROM links GROUP BY a) d USING (node_id)
"""


def node_triangles(lines: DataFrame) -> DataFrame:
    """How many pairs of each node's neighbours are linked with each other, and their share of all pairs.

    Every link leads from the end with fewer neighbours to the one with more.
    Only pairs of such onward links are tried, and nobody has more of them than
    the square root of twice the number of links, so a hub pairs few or none of
    its neighbours although all its triangles are counted.
    """
    checkpoint_root(lines.sparkSession)
    degrees = distinct_neighbors(lines).checkpoint(eager=True)
    ends = adjacency_edges(lines).filter("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    known = ends.join(degrees.toDF("a", "a_degree"), "a").join(degrees.toDF("b", "b_degree"), "b")
    low, high = (f(F.struct(F.col("a_degree").alias("degree"), F.col("a").alias("id")), F.struct(F.col("b_degree").alias("degree"), F.col("b").alias("id")))
                 for f in (F.least, F.greatest))
    onward = known.select(low["id"].alias("low"), high["id"].alias("high")).checkpoint(eager=True)
    found = onward_pairs(onward).join(onward.toDF("one", "other"), ["one", "other"])
    counts = found.select(F.explode(F.array("low", "one", "other")).alias("node_id")).groupBy("node_id").agg(F.count(F.lit(1)).alias("triangles"))
    triangles = F.coalesce("triangles", F.lit(0)).cast("bigint")
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return degrees.join(counts, "node_id", "left").select(
        "node_id", "degree", triangles.alias("triangles"), F.when(pairs > 0, triangles / pairs).otherwise(0.0).alias("clustering"))


def onward_pairs(onward: DataFrame) -> DataFrame:
    """``(low, one, other)``: every ordered pair of the nodes to which the links ``(low, high)`` of one node lead."""
    return (onward.withColumnRenamed("high", "one").join(onward.withColumnRenamed("high", "other"), "low")
            .filter("one <> other"))


NODE_TRIANGLES_SQL = VALID_LINES_CTE + """,
nodes AS (SELECT head AS node_id FROM lines UNION SELECT dst FROM edges),
links AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
degrees AS (SELECT a AS node_id, count(*) AS degree FROM links GROUP BY a),
triangles AS (SELECT x.a AS node_id, count(*) AS triangles
              FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT node_id, coalesce(degree, 0)::BIGINT AS degree, coalesce(triangles, 0)::BIGINT AS triangles,
       CASE WHEN degree > 1 THEN coalesce(triangles, 0) / (degree * (degree - 1) / 2) ELSE 0.0 END::DOUBLE AS clustering
FROM nodes LEFT JOIN degrees USING (node_id) LEFT JOIN triangles USING (node_id)
"""


def edge_weights(lines: DataFrame) -> DataFrame:
    """Times each directed edge is listed, and whether the reverse edge also occurs."""
    weights = adjacency_edges(lines).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    reverse = weights.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                             F.lit(True).alias("_reverse"))
    return weights.join(reverse, ["src", "dst"], "left").select(
        "src", "dst", "weight", F.coalesce(F.col("_reverse"), F.lit(False)).alias("reciprocal"))


EDGE_WEIGHTS_SQL = VALID_LINES_CTE + """,
w AS (SELECT src, dst, count(*) AS weight FROM edges GROUP BY src, dst)
SELECT w.src, w.dst, w.weight, EXISTS (SELECT 1 FROM w r WHERE r.src = w.dst AND r.dst = w.src) AS reciprocal
FROM w
"""


PART_EDGES = 100_000  # edge entries of one node that the searches keep in one partition


def _split_edges(lines: DataFrame, part_edges: int) -> tuple[DataFrame, DataFrame]:
    """Distinct directed edges partitioned by ``(src, part)``, and ``(node_id, parts)`` of the hubs.

    A node with up to ``part_edges`` entries has one part; a hub has as many as
    its entries need, and its edges are dealt to them by a hash of ``dst``.  One
    shuffle serves both the de-duplication (inside each partition) and every
    later frontier join on ``(src, part)``: persisted this way, only the
    frontier moves in each round, and only its hubs are copied.
    """
    checkpoint_root(lines.sparkSession)
    hubs = (connection_counts(lines).filter(F.col("connections") > part_edges)
            .select("node_id", F.ceil(F.col("connections") / part_edges).cast("int").alias("parts")).checkpoint())
    edges = adjacency_edges(lines).join(hubs.withColumnRenamed("node_id", "src"), "src", "left").select(
        "src", "dst", F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"))
    return edges.repartition("src", "part").distinct(), hubs


def edges_of(nodes: DataFrame, edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """The ``edges`` that leave ``nodes``, whose columns stay; hubs are copied once for each of their parts."""
    copies = nodes.join(hubs, "node_id", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).withColumnRenamed("node_id", "src").drop("parts")
    return copies.join(edges, ["src", "part"]).drop("part")


def _expand(frontier: DataFrame, edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Distinct ``node_id`` one hop beyond ``frontier``."""
    return edges_of(frontier, edges, hubs).select(F.col("dst").alias("node_id")).distinct()


def _bfs_levels(edges: DataFrame, hubs: DataFrame, source: int, max_depth: int) -> Iterator[DataFrame]:
    """Yield the nodes first reached at depth 0, 1, ... up to ``max_depth``, as ``(node_id)``.

    Each round joins the latest level to the edges and drops nodes of earlier
    levels.  Those stay cached in the partitions of their ids, so only the
    nodes just reached are shuffled, however many were visited before.  A level
    is checkpointed when found, so a lost executor costs a copy of it at most.
    The search ends early when a level is empty.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    level = spark.range(1).select(F.lit(source).cast("bigint").alias("node_id"))
    visited = []
    try:
        yield level
        for _ in range(max_depth):
            visited.append(persist_partitioned(level.repartition("node_id")))
            level = unvisited(_expand(level, edges, hubs), visited).checkpoint(eager=True)
            if level.isEmpty():
                return
            yield level
    finally:
        for df in visited:
            df.unpersist()


def unvisited(reached: DataFrame, visited: list[DataFrame]) -> DataFrame:
    """The rows of ``reached`` whose ``node_id`` is in none of ``visited``."""
    for level in visited:
        reached = reached.join(level, "node_id", "left_anti")
    return reached


def bfs_distances(lines: DataFrame, source: int, max_depth: int = 10, part_edges: int = PART_EDGES) -> DataFrame:
    """Shortest directed hop count from ``source`` to every node within ``max_depth`` hops.

    The source has distance 0 whether or not it heads a line; repeated edges do
    not change distances.
    """
    edges, hubs = _split_edges(lines, part_edges)
    edges = persist_partitioned(edges)
    try:
        levels = [level.select("node_id", F.lit(depth).alias("distance"))
                  for depth, level in enumerate(_bfs_levels(edges, hubs, source, max_depth))]
    finally:
        # Every level is checkpointed, so the result no longer needs the cached edges.
        edges.unpersist()
    return reduce(DataFrame.unionByName, levels)


def bfs_level_sizes(distances: DataFrame) -> DataFrame:
    """Nodes at each hop distance of a :func:`bfs_distances` result."""
    return distances.groupBy("distance").agg(F.count(F.lit(1)).alias("num_nodes"))


# Breadth-first search from node 1 within 10 hops, as a recursive query.
BFS_CTE = "WITH RECURSIVE " + VALID_LINES + """,
bfs(node_id, distance) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT e.dst, b.distance + 1
  FROM bfs b JOIN (SELECT DISTINCT src, dst FROM edges) e ON e.src = b.node_id
  WHERE b.distance < 10),
dist AS (SELECT node_id, min(distance)::INTEGER AS distance FROM bfs GROUP BY node_id)
"""

BFS_DISTANCES_SQL = BFS_CTE + "SELECT node_id, distance FROM dist"

BFS_LEVEL_SIZES_SQL = BFS_CTE + "SELECT distance, count(*) AS num_nodes FROM dist GROUP BY distance"

DEGREES_OF_SEPARATION_SQL = BFS_CTE + """
SELECT 1::BIGINT AS source, 150::BIGINT AS target, d.distance AS degrees,
       (SELECT count(*) FROM edges e JOIN dist p ON e.src = p.node_id
        WHERE e.dst = 150 AND p.distance = d.distance - 1) AS directions
FROM dist d WHERE d.node_id = 150 AND d.distance >= 1
"""


def separation(lines: DataFrame, source: int, target: int, max_depth: int = 10,
               part_edges: int = PART_EDGES) -> DataFrame:
    """Degrees of separation from ``source`` to ``target`` and how many edge entries reach it.

    Rounds expand the search one level at a time and stop in the first round
    whose frontier has an edge to ``target``: ``degrees`` is that round's
    number and ``directions`` the count of edge entries, repeats included, from
    the frontier to the target.  No row when ``max_depth`` rounds never reach it;
    ``source == target`` gives 0 and 0.
    """
    spark = lines.sparkSession
    schema = "source bigint, target bigint, degrees int, directions bigint"
    if source == target:
        return spark.createDataFrame([(source, target, 0, 0)], schema)
    if max_depth < 1:
        return spark.createDataFrame([], schema)
    into_target = adjacency_edges(lines).filter(F.col("dst") == target).groupBy("src").agg(
        F.count(F.lit(1)).alias("entries")).persist()
    edges, hubs = _split_edges(lines, part_edges)
    edges = persist_partitioned(edges)
    found = None
    try:
        for depth, frontier in enumerate(_bfs_levels(edges, hubs, source, max_depth - 1)):
            hits = frontier.join(into_target, frontier["node_id"] == into_target["src"]).agg(
                F.sum("entries").alias("directions")).first()
            if hits["directions"]:
                found = (source, target, depth + 1, int(hits["directions"]))
                break
    finally:
        for df in (into_target, edges):
            df.unpersist()
    return spark.createDataFrame([found] if found else [], schema)


def shortest_path(lines: DataFrame, names: DataFrame, source: int, target: int, max_depth: int = 10,
                  part_edges: int = PART_EDGES) -> DataFrame:
    """The nodes of one shortest path from ``source`` to ``target``, as ``(step, node_id, name)``.

    Of several shortest paths it is the one with the smallest id at the first
    step where they differ.  The search keeps its levels; from the target
    backwards, each level is then reduced to the edges that lead on to it, and
    the path takes the smallest node over those edges from the source.  No rows
    when ``max_depth`` edges never reach the target; equal ends give one row.
    """
    spark = lines.sparkSession
    path = [source] if source == target else []
    if not path:
        edges, hubs = _split_edges(lines, part_edges)
        edges = persist_partitioned(edges)
        try:
            levels = []
            for level in _bfs_levels(edges, hubs, source, max_depth):
                if not level.filter(F.col("node_id") == target).isEmpty():
                    path = _smallest_path(levels, edges, hubs, source, target)
                    break
                levels.append(level)
        finally:
            edges.unpersist()
    steps = spark.createDataFrame(list(enumerate(path)), "step int, node_id bigint")  # at most max_depth + 1 rows
    named = one_name_per_node(names.join(F.broadcast(steps), "node_id", "left_semi"))
    return steps.join(named, "node_id", "left").select("step", "node_id", "name").orderBy("step")


def _smallest_path(levels: list[DataFrame], edges: DataFrame, hubs: DataFrame, source: int, target: int) -> list[int]:
    """Ids of the first shortest path over ``levels``, the nodes at distance 0, 1, ... before ``target``."""
    onward = edges.sparkSession.range(1).select(F.lit(target).cast("bigint").alias("dst"))
    leading = []
    for level in reversed(levels):
        used = edges_of(level, edges, hubs).join(onward, "dst", "left_semi").checkpoint(eager=True)
        leading.append(used)
        onward = used.select(F.col("src").alias("dst")).distinct()
    path = [source]
    for used in reversed(leading):
        path.append(used.filter(F.col("src") == path[-1]).agg(F.min("dst")).first()[0])
    return path


SEPARATION_PATH_SQL = BFS_CTE + """,
best(step, node_id, path) AS (
  SELECT 0, 1::BIGINT, [1::BIGINT]
  UNION
  SELECT b.step + 1, e.dst, list_append(b.path, e.dst)
  FROM best b JOIN (SELECT DISTINCT src, dst FROM edges) e ON e.src = b.node_id
  JOIN dist d ON d.node_id = e.dst AND d.distance = b.step + 1
  WHERE b.step < (SELECT distance FROM dist WHERE node_id = 150)),
first_path AS (SELECT path FROM best WHERE node_id = 150 ORDER BY path LIMIT 1),
steps AS (SELECT unnest(range(len(path)))::INTEGER AS step, unnest(path) AS node_id FROM first_path)
SELECT s.step, s.node_id, n.name
FROM steps s LEFT JOIN (SELECT node_id, max(name) AS name FROM node_names GROUP BY node_id) n USING (node_id)
"""


CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + VALID_LINES + """,
nodes AS (SELECT head AS node_id FROM lines UNION SELECT dst FROM edges),
links AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
cc(node_id, comp) AS (
  SELECT node_id, node_id FROM nodes
  UNION
  SELECT l.b, c.comp FROM cc c JOIN links l ON l.a = c.node_id)
SELECT node_id, min(comp) AS component FROM cc GROUP BY node_id
"""


def link_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node_id, component)`` for every node of the undirected ``links (a, b)``.

    The component is the smallest node id reachable.  Alternates the large-star
    and small-star rounds of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds.  Edges are
    kept as ``(v, u)`` with ``u < v``.  The minima of a round are checkpointed
    before they are joined to the edges, so both sides of that join are
    shuffled for it and adaptive execution can split a hub's edges over tasks.
    The loop stops once every node points at a root that points nowhere.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct().checkpoint(eager=True))

    def large_star(e: DataFrame) -> DataFrame:
        # For every node x, link each larger neighbour to the minimum of x's closed neighbourhood.
        sym = e.select(F.col("v").alias("x"), F.col("u").alias("y")).unionByName(
            e.select(F.col("u").alias("x"), F.col("v").alias("y")))
        m = sym.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m")).checkpoint(eager=True)
        return (sym.filter(F.col("y") > F.col("x")).join(m, "x")
                .select(F.col("y").alias("v"), F.col("m").alias("u"))
                .filter(F.col("v") != F.col("u")).distinct())

    def small_star(e: DataFrame) -> DataFrame:
        # For every node v, link its smaller neighbours and itself to their minimum.
        m = e.groupBy("v").agg(F.min("u").alias("m")).checkpoint(eager=True)
        moved = (e.join(m, "v").filter(F.col("u") != F.col("m"))
                 .select(F.col("u").alias("v"), F.col("m").alias("u")))
        return moved.unionByName(m.select("v", F.col("m").alias("u"))).distinct()

    for _ in range(max_rounds):
        edges = small_star(large_star(edges).checkpoint(eager=True)).checkpoint(eager=True)
        # Not yet a star forest if a node has two parents or a parent has a parent.
        two_parents = (edges.groupBy("v").agg((F.min("u") != F.max("u")).alias("two"))
                       .filter("two").select("v"))
        chained = edges.select(F.col("u").alias("v")).distinct().join(edges.select("v"), "v", "left_semi")
        if two_parents.unionByName(chained).isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = edges.select(F.col("u").alias("node_id"), F.col("u").alias("component")).distinct()
    return edges.select(F.col("v").alias("node_id"), F.col("u").alias("component")).unionByName(roots)


def connected_components(lines: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node_id, component)``: component is the smallest node id of its undirected component.

    The lines are parsed once, into their distinct links and the nodes without any.
    """
    checkpoint_root(lines.sparkSession)
    # A node that heads a line without neighbours is linked with itself, so that it is not lost.
    links = node_links(lines).checkpoint(eager=True)
    return graph_nodes(links).join(link_components(links, max_rounds), "node_id", "left").select(
        "node_id", F.coalesce(F.col("component"), F.col("node_id")).alias("component"))
