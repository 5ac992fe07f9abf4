"""Token-id files: each document compressed alone with one shared zstandard dictionary.

A token folder holds two Parquet tables.  ``dictionary`` has the trained
dictionary and its SHA-256.  ``segments`` has one row per run of consecutive
documents: their compressed frames end to end, the offset of each frame, the
ids and token counts of the documents, and the dictionary's hash.  Any one
document is read by decompressing its frame alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.encoding import TokenizerModel
from tessera.llm.store import excerpt, in_one_task
from tessera.llm.words import slices

SEGMENT_BYTES, SEGMENT_DOCS = 4 << 20, 4096
DICTIONARY_BYTES = 112_640
SAMPLE_DOCS, SAMPLE_CHARS = 1500, 8192
SEGMENTS = ("shard int, segment int, first_id bigint, last_id bigint, total bigint, doc_ids array<bigint>, "
            "n_tokens array<bigint>, offsets array<bigint>, frames binary, dictionary string")


def train_dictionary(arrays: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for such id arrays; with too few of them, the arrays themselves serve as one."""
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, arrays)) // 8)), arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[-size:]


def write_token_files(docs: DataFrame, model: TokenizerModel, path: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> str:
    """Encode every whole text, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    The dictionary is trained on the ``SAMPLE_DOCS`` documents with the smallest
    hashes, of longer ones on ``SAMPLE_CHARS`` characters from all over the text.  NULL texts
    are empty, NULL ids come first, and rows that share an id follow each other
    in the order of their compressed content, so a re-run writes the same files.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    hashed = rows.withColumn("place", F.xxhash64("doc_id", "text"))
    chosen = hashed.select("place").orderBy("place").limit(SAMPLE_DOCS).distinct()
    sample = (hashed.join(F.broadcast(chosen), "place").dropDuplicates(["place"])
              .select("place", excerpt(F.col("text"), SAMPLE_CHARS).alias("text")))
    end = np.array([end_id], "<u4").tobytes()

    def train(texts: list[dict]) -> dict:
        in_order = [r["text"] for r in sorted(texts, key=lambda r: r["place"])]
        return {"content": train_dictionary([x + end for x in model.encode(in_order)])}

    trained = in_one_task(sample, train, "content binary")
    dictionary = bytes(trained["content"]) if trained else b""
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")

    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)], 20 * shards)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=_loaded(dictionary))
        for part in slices(batches):
            ids = [x + end for x in model.encode(part.column("text").to_pylist())]
            key = part.column("doc_id")
            shard = np.where(key.is_null().to_numpy(zero_copy_only=False), 0,
                             np.searchsorted(cuts, key.fill_null(0).to_numpy(), "left"))
            yield pa.record_batch({"shard": pa.array(shard, pa.int32()), "doc_id": key,
                                   "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   "frame": pa.array([packer.compress(x) for x in ids], pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment, docs_, size = None, 0, [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "n_tokens", "frame"))):
                if docs_ and (row[0] != shard or size + len(row[3]) > SEGMENT_BYTES or len(docs_) == SEGMENT_DOCS):
                    yield _segment(shard, segment, docs_, name)
                    segment, docs_, size = segment + 1, [], 0
                if row[0] != shard:
                    shard, segment = row[0], 0
                docs_.append(row[1:])
                size += len(row[3])
        if docs_:
            yield _segment(shard, segment, docs_, name)

    (rows.mapInArrow(encode, "shard int, doc_id bigint, n_tokens bigint, frame binary")
     .repartitionById(shards // 4, F.expr("shard div 4").cast("int")).sortWithinPartitions("shard", "doc_id", F.xxhash64("frame"))
     .mapInArrow(pack, SEGMENTS).write.parquet(f"{path}/segments"))
    return path


def _loaded(dictionary: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(dictionary)


def _segment(shard: int, segment: int, docs: list[tuple], dictionary: str) -> pa.RecordBatch:
    ids, counts, frames = zip(*docs)
    ends = np.cumsum([len(f) for f in frames])
    known = [i for i in ids if i is not None]
    row = {"shard": shard, "segment": segment, "first_id": min(known, default=None), "last_id": max(known, default=None),
           "total": sum(counts), "doc_ids": list(ids), "n_tokens": list(counts), "offsets": [0, *ends.tolist()],
           "frames": b"".join(frames), "dictionary": dictionary}
    kinds = {"shard": pa.int32(), "segment": pa.int32(), "first_id": pa.int64(), "last_id": pa.int64(),
             "total": pa.int64(), "doc_ids": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()),
             "offsets": pa.list_(pa.int64()), "frames": pa.binary(), "dictionary": pa.string()}
    return pa.record_batch({k: pa.array([v], kinds[k]) for k, v in row.items()})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: ids as little-endian unsigned 32-bit integers, ``start`` the ids before."""
    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    # One row per shard: their number is that of the writing job's partitions, whatever the input's size.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (segments.groupBy("shard").agg(F.sum("total").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start")))
    within = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("shard", "segment", F.coalesce(F.sum("total").over(within), F.lit(0)).alias("before"))
    starts = starts.join(shards, "shard").select("shard", "segment", (F.col("shard_start") + F.col("before")).alias("start"))
    return _decoded(spark, path, segments.join(starts, ["shard", "segment"]))


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of one document, with ``start`` counted within its segment."""
    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    near = segments.filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    return _decoded(spark, path, near.withColumn("start", F.lit(0).cast("bigint")), doc_id)


def _decoded(spark: SparkSession, path: str, segments: DataFrame, only: int | None = None) -> DataFrame:
    stored = spark.read.parquet(f"{path}/dictionary").first()
    name, dictionary = stored["dictionary"], bytes(stored["content"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=_loaded(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                if one["dictionary"] != name:
                    raise ValueError(f"segment {one['shard']}/{one['segment']} was written with another dictionary")
                counts = np.array(one["n_tokens"], np.int64)
                starts = one["start"] + np.cumsum(counts) - counts
                wanted = [k for k, i in enumerate(one["doc_ids"]) if only is None or i == only]
                at, frames = one["offsets"], one["frames"]
                for some in (wanted[k:k + 256] for k in range(0, len(wanted), 256)):
                    yield pa.record_batch({
                        "doc_id": pa.array([one["doc_ids"][k] for k in some], pa.int64()),
                        "start": pa.array(starts[some], pa.int64()), "n_tokens": pa.array(counts[some], pa.int64()),
                        "ids": pa.array([opener.decompress(frames[at[k]:at[k + 1]]) for k in some], pa.binary())})

    columns = ["shard", "segment", "start", "doc_ids", "n_tokens", "offsets", "frames", "dictionary"]
    return segments.select(columns).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
