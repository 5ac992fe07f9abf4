"""Near-duplicate documents by word-shingle Jaccard similarity, joined on parity sketches.

Each shingle is XORed into one of a fixed number of cells.  A shingle that
only one of two sets has changes one cell, so the number of cells that differ
is at most the size of the symmetric difference.  Two similar sets therefore
agree in most cells, and by the pigeonhole principle in at least one of the
``d + 1`` cells that come first in any fixed order, ``d`` being the largest
symmetric difference that the similarity allows.  Cells with many shingles come
first: those hardly ever agree by chance.  Sets are sketched by size band, and
pairs that share a cell are verified on their whole shingle sets.

Documents with one shingle set are one node from the start.  A cell's nodes
are first linked to the one that shares most cells with others, usually the
text that the rest are copies of.  Once components are known, only pairs
between different components are open.  Those are compared by a parity bit
sketch, block by block, and only pairs whose Hamming distance is within the
largest allowed difference are verified.  The sketch has several bits for each
difference allowed at a set's size, since a full one would no longer tell sets
apart.  So a group of near copies gives a row for each member and cell, and one
for each pair that is at the limit or barely below it, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import keep
from tessera.llm.words import free_memory, mix, slices, split_words, window_hashes
from tessera.operators.graph import link_components

SHINGLE_WORDS, PERCENT = 5, 80
BIT_SKETCH = 1024  # bits of the smallest sketch
BITS_PER_DIFFERENCE = 16
BLOCK_NODES = 2048  # nodes of one cell that are compared with each other in one place
BLOCK_SHINGLES = 16 << 20  # and their shingles, which have about a byte of sketch each
_PAIRS_AT_ONCE = 1 << 17
_WORDS_AT_ONCE = 1 << 21
_SLICE_ROWS = 4096  # a document's place in a slice fits in the upper 12 bits of a sort key
_LOW = np.uint64((1 << 52) - 1)


class ShingleSets:
    """The distinct shingles of each text, as 52-bit hashes sorted within each row."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = split_words(texts, lower=True)
        hashes, counts = words.hashes(), words.counts()
        whole = words.doc[:max(0, len(hashes) - size + 1)] == words.doc[size - 1:]
        doc, shingle = [words.doc[:len(whole)][whole]], [window_hashes(hashes, size)[whole]]
        for n in range(1, size):  # a text with fewer words is one shingle
            short = np.flatnonzero(counts == n)
            doc.append(short)
            shingle.append(window_hashes(hashes, n)[words.first[short]] if len(short) else np.zeros(0, np.uint64))
        key = (np.concatenate(doc).astype(np.uint64) << np.uint64(52)) | (np.concatenate(shingle) & _LOW)
        self.key = np.unique(key)
        self.row = (self.key >> np.uint64(52)).astype(np.int64)
        self.shingle = self.key & _LOW
        self.size = np.bincount(self.row, minlength=len(texts))
        self.first = np.concatenate(([0], np.cumsum(self.size)))

    def digests(self) -> np.ndarray:
        """One 64-bit number for each row's set; rows without shingles get 0."""
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.shingle + np.uint64(7)), dtype=np.uint64)))
        return np.where(self.size > 0, mix(total[self.first[1:]] - total[self.first[:-1]] + self.size.astype(np.uint64)), np.uint64(0))

    def bit_sketches(self, percent: int) -> list[bytes]:
        """Each row's shingles, each toggling one bit of a sketch that grows with the row's size band."""
        bits = _sketch_bits(self.size, percent)
        start = np.concatenate(([0], np.cumsum(bits)))
        place = start[self.row] + (mix(self.shingle) & (bits[self.row] - 1).astype(np.uint64)).astype(np.int64)
        raw = np.packbits((np.bincount(place, minlength=start[-1]) & 1).astype(bool)).tobytes()
        at = (start // 8).tolist()
        return [raw[a:b] for a, b in zip(at[:-1], at[1:])]


def _most_apart(size: np.ndarray, percent: int) -> np.ndarray:
    """The largest symmetric difference of a set of this size and one that it links with."""
    return (100 - percent) * (size + size * 100 // percent) // (100 + percent)


def _sketch_bits(size: np.ndarray, percent: int) -> np.ndarray:
    """Bits for sets of these sizes: a power of two, the same throughout a size band."""
    least = BITS_PER_DIFFERENCE * _most_apart(2 << np.frexp(np.maximum(size, 1))[1].astype(np.int64) - 1, percent)
    return np.maximum(BIT_SKETCH, 1 << np.frexp(np.maximum(least - 1, 0))[1].astype(np.int64))


def _folded(bits: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """From the narrowest width in 64-bit words: the width, each row's place or -1, and the sketches folded to that width.

    Folding a sketch gives the narrower sketch of the same set.
    """
    words, width = np.array([len(x) // 8 for x in bits]), BIT_SKETCH // 64
    while len(wide := np.flatnonzero(words >= width)):
        place = np.full(len(bits), -1)
        place[wide] = np.arange(len(wide))
        yield width, place, np.stack([np.bitwise_xor.reduce(np.frombuffer(bits[k], np.uint64).reshape(-1, width), axis=0) for k in wide.tolist()])
        width *= 2


def _sketch_keys(sets: ShingleSets, rows: np.ndarray, band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of the leading cells of each of ``rows``, sketched as the sets of ``band`` (sizes from 2^band)."""
    cells = np.maximum((1 << band) // 2, _most_apart(2 << band, percent)) + 1
    start = np.cumsum(cells) - cells
    length = sets.size[rows]
    item = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - sets.first[rows], length)
    owner = np.repeat(np.arange(len(rows)), length)
    shingle = mix(sets.shingle[item])
    cell = start[owner] + (shingle % cells[owner].astype(np.uint64)).astype(np.int64)
    value = np.zeros(cells.sum(), np.uint64)
    np.bitwise_xor.at(value, cell, mix(shingle))
    count = np.bincount(cell, minlength=len(value)).astype(np.uint64)
    owner = np.repeat(np.arange(len(rows)), cells)
    place = (np.arange(len(value)) - start[owner]).astype(np.uint64)
    value = mix(value ^ mix((band[owner].astype(np.uint64) << np.uint64(40)) + place))
    # Fullest cells first; equal counts in the order of their values, which is the same for every document.
    fullness = np.uint64(63) - np.minimum(count, np.uint64(63))
    order = np.argsort((owner.astype(np.uint64) << np.uint64(52)) | (fullness << np.uint64(46)) | (value >> np.uint64(18)))
    leading = np.arange(len(value)) - start[owner] <= _most_apart(length, percent)[owner]
    return rows[owner[leading]], value[order[leading]]


def _shared_cell_keys(sets: ShingleSets, node: np.ndarray, percent: int) -> pa.Array:
    """For the first row of each set, the keys that any set that it links with shares at least one of; NULL for the others."""
    _, rows = np.unique(node, return_index=True)
    # With no difference allowed, only equal sets link, and those are one node already.
    rows = rows[_most_apart(sets.size[rows], percent) > 0]
    band = np.frexp(sets.size[rows])[1].astype(np.int64) - 1
    upper = sets.size[rows] * 100 // percent >= 2 << band  # may link with a set of the next band
    found = [_sketch_keys(sets, some, at, percent) for some, at in ((rows, band), (rows[upper], band[upper] + 1)) if len(some)]
    row, key = (np.concatenate([f[k] for f in found]) for k in (0, 1)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    count = np.bincount(row, minlength=len(node))
    offsets = np.concatenate(([0], np.cumsum(count))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(key[np.argsort(row, kind="stable")].view(np.int64)), mask=pa.array(count == 0))


def _documents(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, rows=_SLICE_ROWS):
            sets = ShingleSets(part.column("text"), size)
            node = sets.digests()
            yield pa.record_batch({"doc_id": part.column("doc_id"), "version": part.column("version"),
                                   "n_shingles": pa.array(sets.size, pa.int64()),
                                   "node": pa.array(node.view(np.int64), mask=sets.size == 0),
                                   "bits": pa.array(sets.bit_sketches(percent), pa.binary()),
                                   "keys": _shared_cell_keys(sets, node, percent)})
    return run


def _within_reach(percent: int):
    """Pairs of nodes of one sorted group, in different components, whose bit sketches allow a link."""

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        group, node, component, size = (rows.column(c).to_numpy() for c in ("group", "node", "component", "size"))
        sketches = list(_folded(rows.column("bits").to_pylist()))
        after = np.searchsorted(group, group, "right") - np.arange(len(group)) - 1
        upto, at = np.cumsum(after), 0
        while at < len(group):
            to = max(at + 1, int(np.searchsorted(upto, upto[at] - after[at] + _PAIRS_AT_ONCE, "right")))
            count = after[at:to]
            a = np.repeat(np.arange(at, to), count)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            apart = component[a] != component[b]
            a, b = a[apart], b[apart]
            for width, place, bits in sketches:  # narrow ones first, as they already exclude most pairs
                near = (place[a] < 0) | (place[b] < 0)
                open_, step = np.flatnonzero(~near), max(1, _WORDS_AT_ONCE // width)
                for k in range(0, len(open_), step):
                    some = open_[k:k + step]
                    x, y = a[some], b[some]
                    distance = np.bitwise_count(bits[place[x]] ^ bits[place[y]]).sum(axis=1, dtype=np.int64)
                    near[some] = distance <= (100 - percent) * (size[x] + size[y]) // (100 + percent)
                a, b = a[near], b[near]
            both = np.unique(np.sort(np.stack((node[a], node[b]), axis=1), axis=1), axis=0)
            if len(both):
                yield pa.record_batch({"a": pa.array(both[:, 0]), "b": pa.array(both[:, 1])})
            at = to

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            group = batch.column("group").to_numpy()
            start = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if start or (waiting and len(group) and waiting[-1].column("group")[0].as_py() != group[0]):
                yield from pairs(pa.Table.from_batches([*waiting, batch.slice(0, start)]))
                waiting = []
                free_memory()
            waiting.append(batch.slice(start))
        if waiting:
            yield from pairs(pa.Table.from_batches(waiting))
            waiting = []
        free_memory()
    return run


def _verifier(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a", rows=_SLICE_ROWS):
            a, b = ShingleSets(part.column("text_a"), size), ShingleSets(part.column("text_b"), size)
            both = np.bincount(np.intersect1d(a.key, b.key, assume_unique=True) >> np.uint64(52), minlength=part.num_rows)
            linked = 100 * both >= percent * (a.size + b.size - both)
            yield part.select(["a", "b"]).filter(pa.array(linked))
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs``.

    A document's set is its distinct shingles of ``shingle_words`` lower-cased
    words, or all its words as one if it has fewer.  Documents link when the
    shared shingles are at least ``percent`` of those that either has.  The
    component is the smallest ``doc_id`` reachable by links.  Documents without
    words (NULL texts too) link with nothing; a NULL id stays out of the
    smallest ids unless a component has no other.  ``percent`` is above 50.
    """
    if percent <= 50:
        raise ValueError(f"sets are sketched for similarities above 50 percent, not {percent}")
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("version"), "text")
    nodes = keep(rows.mapInArrow(_documents(shingle_words, percent), "doc_id bigint, version bigint, n_shingles bigint, "
                                 "node bigint, bits binary, keys array<bigint>"), "shingle-nodes")
    keys = nodes.select(F.explode("keys").alias("key"), "node", "n_shingles")
    shared = keep(keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"),
                                            F.count(F.lit(1)).alias("n"), F.max("n_shingles").alias("largest"))
                  .filter("first < last").select("key", "n", "largest"), "shared-cells")
    members = keep(keys.drop("n_shingles").join(shared, "key"), "cell-members")
    weight = members.groupBy("node").agg(F.sum("n").alias("weight"))
    leaders = keep(members.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("first")), "cell-leaders")

    chosen = (nodes.join(members.select("node").distinct(), "node")
              .groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version")).alias("d"))
              .select("node", "d.doc_id", "d.version"))
    texts = keep(rows.alias("r").join(chosen.alias("c"), F.col("r.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("r.version") == F.col("c.version")))
                 .select("c.node", "r.text").dropDuplicates(["node"]), "shingle-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        with_texts = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        return keep(with_texts.select("a", "b", "text_a", "text_b").mapInArrow(_verifier(shingle_words, percent), "a bigint, b bigint"), "links")

    links = verified(members.join(leaders, "key").filter("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct())
    component = link_components(links)
    placed = members.join(component.withColumnRenamed("node_id", "node"), "node", "left").select(
        "key", "node", "n", "largest", F.coalesce("component", "node").alias("component"))
    mixed = keep(placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .filter("low < high").select("key"), "mixed-cells")
    # A cell with many nodes is dealt out as pairs of blocks, so that no task compares them all.
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_NODES), F.ceil(F.col("n") * F.col("largest") / BLOCK_SHINGLES))
    mine = F.pmod(F.xxhash64("node"), blocks)
    sketched = nodes.filter("node IS NOT NULL").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))
    open_ = (placed.join(mixed, "key").distinct()
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
             .withColumn("group", F.xxhash64("key", F.least(mine, "other"), F.greatest(mine, "other")))
             .join(sketched, "node").select("group", "node", "component", "size", "bits"))
    across = (open_.repartition("group").sortWithinPartitions("group")
              .mapInArrow(_within_reach(percent), "a bigint, b bigint").distinct())
    more = verified(across)
    component = link_components(links.unionByName(more))

    grouped = nodes.join(component.withColumnRenamed("node_id", "node"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = keep(grouped.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
