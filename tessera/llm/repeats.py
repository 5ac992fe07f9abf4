"""Removing passages that repeat across documents, with windows counted in super-k-mers.

Every window of consecutive words is judged by the smallest ``doc_id`` that
has it.  Consecutive windows share most of their words, so those with the same
minimiser (the smallest hash of three words within the window) travel as one
packed string to the minimiser's bucket, where sorting brings equal windows
together.  Repeats within a task's slice of documents are settled there: only
the first document with a window sends it on, so a passage that a third of all
documents share reaches its bucket once for each slice.

Three words that very many places share, such as those of a common short line,
are no minimiser: the windows around them would all meet in one bucket.  A
window takes its smallest other three words, or its own hash if it has none.
Either depends on the window's words alone, so equal windows still meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import slices, split_words, window_hashes

WINDOW = 13
MINIMISER = 3
BUCKET_BYTES = 4 << 20  # document text for each bucket; its packed strings hold about three times as much
FREQUENT = 1 << 16  # places of the same three words that are too many for one bucket
SAMPLES = 32  # of these places are looked at, on average
_NO_ID = np.iinfo(np.int64).max  # NULL ids come after all others
_NO_MINIMISER = np.uint64(2**64 - 1)
_SPAN = np.dtype([("doc_id", "<i8"), ("version", "<i8"), ("first", "<i8"), ("words", "<i8")])


def _repeated(hashes: np.ndarray, at: np.ndarray, window: int, ids: np.ndarray) -> np.ndarray:
    """Which of the windows that start at ``at`` also start in a row of ``ids`` (one for each window) with a smaller id."""
    first, second = window_hashes(hashes, window)[at], window_hashes(hashes, window, seed=1)[at]
    order = np.argsort(first)
    new = np.ones(len(order), bool)
    new[1:] = first[order][1:] != first[order][:-1]
    if (second[order][1:] != second[order][:-1])[~new[1:]].any():  # 64 bits were not enough to tell windows apart
        order = np.lexsort((second, first))
        new[1:] = (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])
    least = np.minimum.reduceat(ids[order], np.flatnonzero(new)) if len(order) else ids
    gone = np.zeros(len(order), bool)
    gone[order] = ids[order] > least[np.cumsum(new) - 1]
    return gone


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of consecutive ``at`` with equal values of every ``same``."""
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1] + 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(new)
    return starts, np.append(starts[1:], len(at)) - 1 if len(starts) else starts


def _sampler(share: float):
    """The hashes of three words at a share of all places, drawn at random."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            least = window_hashes(split_words(part.column("text")).hashes(), MINIMISER)
            drawn = np.random.default_rng(int(least[0]) if len(least) else 0).random(len(least)) < share
            yield pa.record_batch({"hash": pa.array(least[drawn].view(np.int64))})
    return run


def _frequent_minimisers(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the three words that about ``FREQUENT`` places or more share.

    The choice only balances the buckets; any other gives the same result.
    """
    drawn = docs.select("text").mapInArrow(_sampler(SAMPLES / FREQUENT), "hash bigint").groupBy("hash").count()
    found = drawn.filter(F.col("count") >= SAMPLES // 2).select("hash").toArrow()
    return np.sort(found.column("hash").to_numpy().view(np.uint64))


def _packer(buckets: int, window: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for part in slices(batches):
            text = split_words(part.column("text"))
            ids, version = part.column("doc_id").to_numpy(), part.column("version").to_numpy()
            hashes = text.hashes()
            at = np.flatnonzero(text.doc[:len(hashes) - window + 1] == text.doc[window - 1:]) if len(hashes) >= window else np.zeros(0, np.int64)
            gone = _repeated(hashes, at, window, ids[text.doc[at]])

            least = window_hashes(hashes, MINIMISER)
            if len(frequent):
                near = np.minimum(np.searchsorted(frequent, least), len(frequent) - 1)
                least[frequent[near] == least] = _NO_MINIMISER
            reach = 1  # the smallest of `reach` neighbours, doubled until it spans the window
            while reach < window - MINIMISER + 1:
                step = min(reach, window - MINIMISER + 1 - reach)
                least, reach = np.minimum(least[:-step], least[step:]), reach + step
            if len(frequent):
                least = np.where(least == _NO_MINIMISER, window_hashes(hashes, window), least)

            def spans(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                out = np.empty(len(a), _SPAN)
                doc = text.doc[a]
                out["doc_id"], out["version"], out["first"], out["words"] = ids[doc], version[doc], a - text.first[doc], b - a + window
                return out

            bucket, packed, sent = [], [], []
            done = at[gone]
            if len(done):
                a, b = _runs(done, text.doc[done])
                held = spans(done[a], done[b])
                bucket.append(int(held["version"][0]) % buckets)
                packed.append(None)
                sent.append(held.tobytes())
            left = at[~gone]
            if len(left):
                a, b = _runs(left, text.doc[left], least[left])
                to = (least[left[a]] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                a, b, to = left[a[order]], left[b[order]], to[order]
                held, raw = spans(a, b), text.data.tobytes()
                strings = [raw[s:e] for s, e in zip(text.starts[a].tolist(), text.ends[b + window - 1].tolist())]
                cuts = np.flatnonzero(np.diff(to, prepend=-1))
                for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(to)]):
                    bucket.append(int(to[low]))
                    packed.append(packer.compress(b" ".join(strings[low:high])))
                    sent.append(packer.compress(held[low:high].tobytes()))
            yield pa.record_batch({"bucket": pa.array(bucket, pa.int64()), "packed": pa.array(packed, pa.binary()), "spans": pa.array(sent, pa.binary())})
    return run


def _judge(window: int):
    def run(table: pa.Table) -> pa.Table:
        opener = zstandard.ZstdDecompressor()
        strings, held, settled = [], [np.empty(0, _SPAN)], []
        for packed, spans in zip(table.column("packed").to_pylist(), table.column("spans").to_pylist()):
            if packed is None:
                settled.append(np.frombuffer(spans, _SPAN))
            else:
                strings.append(opener.decompress(packed))
                held.append(np.frombuffer(opener.decompress(spans), _SPAN))
        text = split_words(pa.array([b" ".join(strings)]).cast(pa.large_binary()).cast(pa.large_string()))
        spans = np.concatenate(held)
        run_ = np.repeat(np.arange(len(spans)), spans["words"])
        offset = np.arange(len(run_)) - np.repeat(np.cumsum(spans["words"]) - spans["words"], spans["words"])
        at = np.flatnonzero(run_[:len(run_) - window + 1] == run_[window - 1:]) if len(run_) >= window else np.zeros(0, np.int64)
        gone = at[_repeated(text.hashes(), at, window, spans["doc_id"][run_[at]])]
        a, b = _runs(gone, run_[gone])
        out = np.empty(len(a), _SPAN)
        for name in ("doc_id", "version"):
            out[name] = spans[name][run_[gone[a]]]
        out["first"] = spans["first"][run_[gone[a]]] + offset[gone[a]]
        out["words"] = gone[b] - gone[a] + window
        out = np.concatenate([out, *settled])
        return pa.table({name: pa.array(np.ascontiguousarray(out[name])) for name in _SPAN.names})
    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` of every row: ``kept`` has the words left, joined by one space.

    A word goes if a window of ``window`` consecutive words covers it whose
    words also start in a document with a smaller id.  Windows are judged on
    the input, not on what is left.  NULL texts have no words, a NULL id comes
    after all others, and rows that share an id do not remove each other's words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.select("doc_id", F.coalesce("doc_id", F.lit(int(_NO_ID))).alias("key"), F.xxhash64("text").alias("version"), "text")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BUCKET_BYTES))
    spans = (keyed.select(F.col("key").alias("doc_id"), "version", "text")
             .mapInArrow(_packer(buckets, window, _frequent_minimisers(keyed)), "bucket bigint, packed binary, spans binary")
             .groupBy("bucket").applyInArrow(_judge(window), "doc_id bigint, version bigint, first bigint, words bigint")
             .groupBy(F.col("doc_id").alias("key"), "version").agg(F.collect_list("first").alias("first"), F.collect_list("words").alias("words")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text = split_words(part.column("text"))
            first, length = (part.column(c).fill_null([]) for c in ("first", "words"))
            doc = np.repeat(np.arange(part.num_rows), first.value_lengths().to_numpy())
            begin = first.flatten().to_numpy() + text.first[doc]
            edge = np.zeros(len(text.starts) + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + length.flatten().to_numpy(), -1)
            keep = np.cumsum(edge[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(keep)))[text.first]
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_words": pa.array(text.counts(), pa.int64()),
                "n_removed": pa.array(text.counts() - np.diff(left), pa.int64()),
                "kept": pa.array(text.joined(keep), pa.binary()).cast(pa.string())})

    return (keyed.join(spans, ["key", "version"], "left").select("doc_id", "text", "first", "words")
            .mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))
