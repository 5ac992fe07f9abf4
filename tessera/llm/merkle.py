"""A Merkle tree over the rows of a dataset, so that each row can be checked alone.

Every group of rows has a tree of its own, and the groups' roots form one more.
Parents are SHA-256 digests of their children's digests, written as text.
While a parent is computed, the state of the hash before each child is copied
and retained.  A changed child is folded upwards from there: the hash resumes
with the replacement and the children to its right, and never sees those to its
left again.

No task holds a whole group.  Rows are numbered by their order, and each run of
``fanout ** levels`` rows is one block, whose task computes that many levels;
the blocks' tops form the next layer of blocks, up to a single node.  On the way
back each block learns the siblings of the nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import keep

PATH = "array<struct<left:string,right:string>>"
_PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*fields: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the fields, each as its byte count, ``:`` and value, or ``-`` if NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class BlockTree:
    """The levels above consecutive nodes: ``levels`` of them, or as many as lead to a single node."""

    def __init__(self, leaves: list[str], fanout: int, levels: int | None = None) -> None:
        self.fanout, self.nodes, self.states = fanout, [leaves], []
        while len(self.nodes[-1]) > 1 if levels is None else len(self.states) < levels:
            parents, states = [], []
            for at in range(0, len(self.nodes[-1]), fanout):
                state = hashlib.sha256()
                for child in self.nodes[-1][at:at + fanout]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.nodes.append(parents)
            self.states.append(states)

    @property
    def top(self) -> str:
        return self.nodes[-1][0]

    def siblings(self, leaf: int) -> list[tuple[str, str]]:
        """On each level from the leaf up, the digests to the left and to the right under the same parent, end to end."""
        path = []
        for nodes in self.nodes[:-1]:
            first = leaf - leaf % self.fanout
            path.append(("".join(nodes[first:leaf]), "".join(nodes[leaf + 1:first + self.fanout])))
            leaf //= self.fanout
        return path

    def fold(self, leaf: int, digest: str) -> str:
        """The top that this tree would have with ``digest`` in place of a leaf."""
        for nodes, states in zip(self.nodes, self.states):
            state = states[leaf].copy()
            state.update(digest.encode())
            for right in nodes[leaf + 1:leaf - leaf % self.fanout + self.fanout]:
                state.update(right.encode())
            digest, leaf = state.hexdigest(), leaf // self.fanout
        return digest


@dataclass(frozen=True)
class Shape:
    """How many children a parent has, and how many levels one block of a group covers."""

    fanout: int = 2
    levels: int = 10

    @property
    def width(self) -> int:
        return self.fanout ** self.levels

    def tree(self, size: int, leaves: list[str]) -> BlockTree:
        """The tree of one block of a group with ``size`` nodes: only a group of one block ends at a single node."""
        return BlockTree(leaves, self.fanout, None if size <= self.width else self.levels)


def _grow(leaves: DataFrame, shape: Shape) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees of all keys of ``leaves (key, id, leaf, received)``, in the order of ``id``.

    Returns the layers of blocks, lowest first, and ``(key, top, layer)`` with
    the layer in which each key's tree ends.
    """
    width = shape.width
    order = ("key", "id", "leaf", "received")
    ordered = keep(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("at", 33)  # the partition's number; the other bits count its rows
    key = Window.partitionBy("key")
    runs = ordered.groupBy("key", part.alias("part")).agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n")).select(
        "key", "part", (F.sum("n").over(key.orderBy("part")) - F.col("n") - F.col("start")).alias("shift"), F.sum("n").over(key).alias("size"))
    nodes = ordered.withColumn("part", part).join(runs, ["key", "part"]).select(
        "key", (F.col("at") + F.col("shift")).alias("position"), "size", "id", "leaf", "received")

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            found = [shape.tree(size, block.as_py()).top for size, block in zip(sizes, batch.column("leaves"))]
            yield pa.record_batch([batch.column("key"), batch.column("block"), pa.array([-(-s // width) for s in sizes], pa.int64()),
                                   pa.array(found, pa.string())], names=["key", "position", "size", "leaf"])

    layers, ended = [], []
    while not layers or not nodes.isEmpty():
        rows = F.array_sort(F.collect_list(F.struct("position", "id", "leaf", "received")))  # at most `width` rows
        blocks = keep(nodes.groupBy("key", F.floor(F.col("position") / width).alias("block")).agg(F.max("size").alias("size"), rows.alias("rows"))
                      .select("key", "block", "size", F.col("rows.id").alias("ids"), F.col("rows.leaf").alias("leaves"),
                              F.col("rows.received").alias("received")), "merkle-blocks")
        above = keep(blocks.select("key", "block", "size", "leaves")
                     .mapInArrow(tops, "key string, position bigint, size bigint, leaf string"), "merkle-tops")
        ended.append(above.filter("size = 1").select("key", F.col("leaf").alias("top"), F.lit(len(layers)).alias("layer")))
        layers.append(blocks)
        nodes = above.filter("size > 1").select("key", "position", "size", F.lit(None).cast(leaves.schema["id"].dataType).alias("id"),
                                                "leaf", F.lit(None).cast("string").alias("received"))
    known = ended[0]
    for more in ended[1:]:
        known = known.unionByName(more)
    return layers, known


def _descend(layers: list[DataFrame], above: DataFrame, shape: Shape) -> DataFrame:
    """The lowest blocks, each with its key's ``top`` and the ``path`` of siblings above the block.

    ``above (key, top, layer, path)`` has the path above each key's tree.
    """
    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in ("key", "block", "size", "leaves", "top", "path")}
                tree, n = shape.tree(one["size"], one["leaves"]), len(one["leaves"])
                upper = [(step["left"], step["right"]) for step in one["path"]]
                paths = [[{"left": a, "right": b} for a, b in tree.siblings(k) + upper] for k in range(n)]
                first = one["block"] * shape.width
                yield pa.record_batch([pa.array([one["key"]] * n), pa.array(range(first, first + n), pa.int64()),
                                       pa.array([one["top"]] * n), pa.array(paths, _PATH_TYPE)], names=["key", "block", "top", "path"])

    below = None
    for layer in reversed(range(len(layers))):
        ends_here = above.filter(F.col("layer") == layer).select("key", F.lit(0).cast("bigint").alias("block"), "top", "path")
        blocks = layers[layer].join(ends_here if below is None else ends_here.unionByName(below), ["key", "block"])
        if layer:
            below = blocks.select("key", "block", "size", "leaves", "top", "path").mapInArrow(
                pass_on, f"key string, block bigint, top string, path {PATH}")
    return blocks


def verify_rows(rows: DataFrame, leaf: Column, received: Column | None = None, group: str = "lang", order: str = "doc_id",
                shape: Shape = Shape()) -> DataFrame:
    """Build the tree of ``rows`` and check each row as received against its root.

    ``leaf`` and ``received`` are digests (see :func:`row_digest`) of a row as
    it was and as it is now; without ``received`` rows are checked as they are.
    Rows are ordered by ``order`` within their ``group`` (NULL first in both,
    equal ones by their digests, so repeated rows keep a leaf each), groups by
    the bytes of their text.  Returns one row per row:

    * ``order`` under its own name, ``leaf``, ``subroot`` (its group's), ``root``;
    * ``proof``: the digests of the siblings from the leaf up to the root, left to right, end to end;
    * ``folded_root``, computed from the received digest and the proof; ``verified``: whether it is the root.

    An empty table gives no rows.
    """
    received = leaf if received is None else received
    leaves = keep(rows.select(F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("key"), F.col(order).alias("id"),
                              leaf.alias("leaf"), received.alias("received"))
                  .withColumn("received", F.nullif("received", "leaf")), "merkle-leaves")
    layers, subroots = _grow(leaves, shape)
    groups, roots = _grow(subroots.select(F.lit("").alias("key"), F.col("key").alias("id"), F.col("top").alias("leaf"),
                                          F.lit(None).cast("string").alias("received")), shape)
    root = next((r["top"] for r in roots.collect()), "")  # one row

    def group_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, leaves_, path = (batch.column(c)[row].as_py() for c in ("size", "ids", "leaves", "path"))
                tree = shape.tree(size, leaves_)
                upper = [(step["left"], step["right"]) for step in path]
                yield pa.record_batch([pa.array(ids, pa.string()), pa.array(
                    [[{"left": a, "right": b} for a, b in tree.siblings(k) + upper] for k in range(len(ids))], _PATH_TYPE)], names=["key", "path"])

    top_path = F.array().cast(PATH)
    paths = (_descend(groups, roots.withColumn("path", top_path), shape).select("size", "ids", "leaves", "path")
             .mapInArrow(group_paths, f"key string, path {PATH}"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in ("size", "leaves", "received", "top", "path")}
                tree = shape.tree(one["size"], one["leaves"])
                upper = "".join(step["left"] + step["right"] for step in one["path"])
                states = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in one["path"]]
                roots_of: dict[str, str] = {}
                proofs, folded = [], []
                for k, (digest, now) in enumerate(zip(one["leaves"], one["received"])):
                    top = tree.fold(k, now or digest)
                    if top not in roots_of:
                        roots_of[top] = _fold_up(top, states)
                    folded.append(roots_of[top])
                    proofs.append("".join(a + b for a, b in tree.siblings(k)) + upper)
                n = len(proofs)
                yield pa.record_batch([batch.column("ids")[row].values, pa.array(one["leaves"]), pa.array([one["top"]] * n), pa.array([root] * n),
                                       pa.array(proofs), pa.array(folded), pa.array([f == root for f in folded])],
                                      names=[order, "leaf", "subroot", "root", "proof", "folded_root", "verified"])

    blocks = _descend(layers, subroots.join(paths, "key"), shape)
    schema = rows.select(order, *[F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof", "folded_root")], F.lit(True).alias("verified")).schema
    return blocks.select("ids", "size", "leaves", "received", "top", "path").mapInArrow(check, schema)


def _fold_up(digest: str, states: list[tuple]) -> str:
    """Resume each retained state with the digest from below and the siblings to its right."""
    for before, right in states:
        state = before.copy()
        state.update(digest.encode())
        state.update(right)
        digest = state.hexdigest()
    return digest
