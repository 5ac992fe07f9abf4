"""URL allow and block rules, found by hash prefixes of host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8  # hex digits of a digest that are joined on before the whole digest is compared


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to its last slash: the longest prefix that every URL under the path shares by whole segments."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``(url, host, path, rule, verdict)`` for every distinct URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule
    fits its host and all subdomains where the URL's path starts with the
    rule's.  The longest rule wins, then the one with the longer host, then
    block before allow.  URLs that no rule fits, NULL and malformed ones among
    them, get ``DEFAULT_VERDICT`` and a NULL rule.

    Each URL is expanded into its host suffixes and path folders, no deeper than
    the deepest rule, so a very long URL costs little more than any other.
    Those meet the rules by a short digest prefix; the whole digest and the rest
    of the rule's path are then confirmed.
    """
    most = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/"))).alias("parts")).first()
    distinct = urls.select(F.col(url).alias("url")).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    shortest = F.greatest(F.lit(1), F.size(labels) - (most["labels"] or 1) + 1)
    suffixes = F.transform(F.sequence(shortest, F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    parts = F.split("path", "/", most["parts"] or 1)  # what lies deeper than any rule stays in the last part
    folders = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                          lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))))
    expanded = (distinct.filter(F.col("host") != "")
                .select("url", "path", F.explode(suffixes).alias("suffix"), folders.alias("folders"))
                .select("url", "path", F.explode("folders").alias("folder"), "suffix")
                .select("url", "path", F.sha2(F.concat_ws("\n", "suffix", "folder"), 256).alias("digest")))
    known = rules.select(
        F.concat("host", "path").alias("rule"), F.col("path").alias("rule_path"), "verdict",
        F.length("host").alias("host_length"),
        F.sha2(F.concat_ws("\n", "host", _folder(F.col("path"))), 256).alias("rule_digest"))
    fits = expanded.join(
        known, (F.substring("digest", 1, PREFIX_DIGITS) == F.substring("rule_digest", 1, PREFIX_DIGITS))
        & (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    best = fits.groupBy("url").agg(F.max(F.struct(
        F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"),
        "rule", "verdict")).alias("best"))
    return distinct.join(best, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
