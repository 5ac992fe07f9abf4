"""Token counts kept in a cache keyed by the digests of content and tokenizer version."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import TokenizerModel
from tessera.llm.words import slices

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def count_tokens(docs: DataFrame, model: TokenizerModel, cache_dir: str,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``.

    Contents are compared by SHA-256 after NULL is read as the empty text.
    Only contents that the cache lacks for this tokenizer version are encoded,
    each once however many rows repeat it, and their counts are appended to
    ``cache_dir``.  Row order, repeated rows and extra columns do not matter;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    version = model.version
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), content.alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.col("text"), 256)))

    def cached() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
                .filter(F.col("tokenizer") == version).select("digest", "n_tokens"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_dir)
    missing = (rows.join(cached(), "digest", "left_anti")
               .groupBy("digest").agg(F.first("text").alias("text")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids = model.encode(part.column("text").to_pylist())
            yield pa.record_batch({"digest": part.column("digest"),
                                   "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64())})

    (missing.mapInArrow(encode, "digest binary, n_tokens bigint")
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache_dir))
    # Two jobs that ran at once may both have appended a content.
    counts = cached().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return (rows.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
            .join(counts, "digest", "left").select("doc_id", "n_bytes", "n_tokens"))
