"""The training-text operators as jobs over a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (benchmark, centroids, mixing, near_duplicates, page_text, quality, repeats, secrets, token_counts,
                         token_files, url_rules)
from tessera.llm.encoding import TokenizerModel
from tessera.plans.tables import load
from tessera.workspace import new_output_dir

URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))
QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 1


def _tokenizer(name: str) -> TokenizerModel:
    return TokenizerModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed by weights 1, 2, 3 with at most three passes."""
    mixed = mixing.mix_sources(load(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("slots", F.lit(0)).alias("slot"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(pages, rules)
    return (pages.alias("p").join(judged.alias("j"), F.col("p.url").eqNullSafe(F.col("j.url")), "left")
            .select("p.page_id", "j.host", "j.path", "j.rule", "j.verdict"))


def document_token_counts(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Byte-level BPE token count of every document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(load(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                       cache_dir or new_output_dir(spark, "token-count-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document's ids to token files and return where each lies and the checksum of its ids."""
    path = token_files.write_token_files(load(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"),
                                         out_dir or new_output_dir(spark, "token-files"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out fifth of the labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train_quality_model(docs, load(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs, columns=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of every document, with a digest of those that need no neighbouring part."""
    found = secrets.find_secrets(load(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["rank"] <= secrets.KINDS.index(secrets.HEX))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == secrets.KINDS.index(kind))).cast("bigint")

    return found.select("doc_id", count(secrets.ASSIGN).alias("n_assign"), count(secrets.ACCESS).alias("n_access"),
                        count(secrets.HEX).alias("n_hex"), F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, by shingles of four words at 85 percent."""
    return near_duplicates.near_duplicate_groups(load(spark, data_dir, "documents"), shingle_words=4, percent=85)


def document_test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are in passages of the benchmark, and of which items."""
    found = benchmark.find_test_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    hit = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0), lambda total, n: total + n).cast("bigint")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, with a digest of the words left."""
    return repeats.remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_pages(load(spark, data_dir, "pages"), columns=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the 64-component embeddings after ten rounds, with each cluster's spread and centroid digest."""
    found = centroids.cluster_vectors(load(spark, data_dir, "embeddings"), k=8, rounds=10, size=64, scale=1024, seed=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return centroids.with_inertia(found).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
