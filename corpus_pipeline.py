"""From raw documents to training tokens, in five stages.

Every stage works on all rows that the one before it kept, written as a table
in the session's shared folder and read again.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import benchmark, mixing, near_duplicates, quality, token_files
from tessera.llm.encoding import TokenizerModel
from tessera.llm.queries import END_OF_DOCUMENT, QUALITY_THRESHOLD
from tessera.plans.tables import load
from tessera.workspace import new_output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    model = quality.train_quality_model(docs, load(spark, data_dir, "labels"))
    return model.score(docs, output="_quality").filter(F.col("_quality") >= QUALITY_THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def cut_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the benchmark's passages; those that a cut leaves without a visible character go."""
    visible = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    cleaned = benchmark.without_test_passages(docs.withColumn("_visible", visible), load(spark, data_dir, "benchmark"))
    return (cleaned.filter(visible | ~F.col("_visible"))
            .withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them."""
    return mixing.mix_documents(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, and where in them each document lies."""
    model = TokenizerModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = token_files.write_token_files(docs, model, new_output_dir(spark, "corpus-tokens"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), F.lit(path).alias("path"))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("test passages", cut_test_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the last one's result."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
