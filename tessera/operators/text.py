"""Word counts, hashtags and reposts.

Words and hashtags are extracted by JVM regular expressions (see
``tessera.functions.text``) and exploded into rows; every count is a grouped
aggregate with map-side partial aggregation, so a very common word or tag costs
one partial row per task.  Whole texts are processed, whatever their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import count_hashtags as count_hashtags_col
from tessera.functions.text import WORD_PATTERN, hashtags, register_sql_functions


def word_occurrences(lines: DataFrame, column: str = "value") -> DataFrame:
    """One ``word`` row per ASCII word occurrence, lower-cased.

    Words are exploded first and lower-cased as plain rows, which keeps the
    projection inside generated code.
    """
    raw = lines.select(F.explode(F.regexp_extract_all(F.col(column), F.lit(WORD_PATTERN), 0)).alias("word"))
    return raw.select(F.lower("word").alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each word over all lines, rarest first, then by word."""
    return (
        word_occurrences(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc("count"), F.asc("word"))
    )


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT lower(unnest(regexp_extract_all(value, '[A-Za-z0-9_]+'))) AS word FROM book_lines)
GROUP BY word
"""


def word_count_top_k(lines: DataFrame, k: int = 100, column: str = "value") -> DataFrame:
    """The ``k`` most frequent words, ranked 1..k by count descending, then word."""
    counts = word_occurrences(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int").alias("rank"),
        "word", "count",
    ).orderBy("rank")


WORD_COUNT_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (""" + WORD_COUNT_SQL + """) ORDER BY count DESC, word LIMIT 100
"""


def approx_distinct_words(lines: DataFrame, lg_config_k: int = 16, column: str = "value") -> DataFrame:
    """Estimated vocabulary size, in one row, from a mergeable HyperLogLog sketch.

    Each task builds a sketch of ``2**lg_config_k`` registers (relative
    standard error about ``1.04 / sqrt(2**lg_config_k)``, 0.4% by default) and
    the sketches are unioned, so memory stays fixed however many words there are.
    """
    sketch = F.hll_sketch_agg("word", lg_config_k)
    return word_occurrences(lines, column).agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("distinct_words"))


def extract_hashtags(posts: DataFrame, id_col: str = "post_id", column: str = "text") -> DataFrame:
    """One ``(post_id, hashtag)`` row per hashtag match, as written, every posts row counted."""
    return posts.select(id_col, F.explode(hashtags(F.col(column))).alias("hashtag"))


EXTRACT_HASHTAGS_SQL = """
SELECT post_id, unnest(regexp_extract_all(text, '#[\\p{L}\\p{N}_]+')) AS hashtag FROM posts
"""


def count_hashtags(posts: DataFrame, id_col: str = "post_id", column: str = "text") -> DataFrame:
    """Every posts row with ``num_hashtags``, 0 for NULL, empty or tagless text."""
    return posts.select(id_col, column, count_hashtags_col(F.col(column)).alias("num_hashtags"))


COUNT_HASHTAGS_SQL = """
SELECT post_id, text, coalesce(len(regexp_extract_all(text, '#[\\p{L}\\p{N}_]+')), 0)::INTEGER AS num_hashtags
FROM posts
"""


def hashtags_sql(spark: SparkSession, posts: DataFrame, view: str = "posts") -> DataFrame:
    """Hashtags through SQL: a ``LATERAL`` call of the table function over a temporary view.

    Registers ``extract_hashtags`` and ``count_hashtags`` for the session and
    returns ``(post_id, text, hashtag, num_hashtags)`` for each tag of each post.
    """
    register_sql_functions(spark)
    posts.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT p.post_id, p.text, t.hashtag, count_hashtags(p.text) AS num_hashtags "
        f"FROM {view} p, LATERAL extract_hashtags(p.text) t"
    )


HASHTAGS_SQL_SQL = """
SELECT post_id, text, hashtag, len(regexp_extract_all(text, '#[\\p{L}\\p{N}_]+'))::INTEGER AS num_hashtags
FROM (SELECT post_id, text, unnest(regexp_extract_all(text, '#[\\p{L}\\p{N}_]+')) AS hashtag FROM posts)
"""


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Mentions and distinct posts of each hashtag (exact strings)."""
    return extract_hashtags(posts).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("post_id").alias("num_posts"))


HASHTAG_COUNTS_SQL = """
SELECT hashtag, count(*) AS mentions, count(DISTINCT post_id) AS num_posts
FROM (""" + EXTRACT_HASHTAGS_SQL + """) GROUP BY hashtag
"""


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Pairs of distinct hashtags used in the same post, ``tag1 < tag2``, with posts sharing them.

    Each post's tags become one sorted set (rows sharing a post id are
    copies); its pairs are generated inside the array by higher-order
    functions, with no self-join, then counted with map-side partial
    aggregation.
    """
    tag_sets = (
        extract_hashtags(posts).groupBy("post_id")
        .agg(F.array_sort(F.collect_set("hashtag")).alias("tags"))
    )
    pairs = tag_sets.select(F.explode(F.flatten(F.transform(
        "tags",
        lambda x, i: F.transform(F.slice("tags", i + 2, F.greatest(F.size("tags") - i - 1, F.lit(1))),
                                 lambda y: F.struct(x.alias("tag1"), y.alias("tag2"))),
    ))).alias("pair"))
    return pairs.groupBy(F.col("pair.tag1").alias("tag1"), F.col("pair.tag2").alias("tag2")).agg(
        F.count(F.lit(1)).alias("num_posts"))


HASHTAG_COOCCURRENCE_SQL = """
WITH t AS (SELECT DISTINCT post_id, hashtag FROM (""" + EXTRACT_HASHTAGS_SQL + """))
SELECT a.hashtag AS tag1, b.hashtag AS tag2, count(DISTINCT a.post_id) AS num_posts
FROM t a JOIN t b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag
"""


def repost_groups(posts: DataFrame) -> DataFrame:
    """Texts posted under two or more post ids: how many, first time and first post id.

    NULL, empty and all-blank texts are ignored.  The first post is the
    earliest ``posted_at``, ties to the smallest id.
    """
    kept = posts.filter(F.col("text").isNotNull() & ~F.col("text").rlike(r"^\s*$"))
    return (
        kept.groupBy("text")
        .agg(F.countDistinct("post_id").alias("num_posts"),
             F.min(F.struct("posted_at", "post_id")).alias("first"))
        .filter(F.col("num_posts") >= 2)
        .select("text", "num_posts", F.col("first.posted_at").alias("first_posted_at"),
                F.col("first.post_id").alias("first_post_id"))
    )


REPOST_GROUPS_SQL = """
SELECT text, count(DISTINCT post_id) AS num_posts, min(posted_at) AS first_posted_at,
       arg_min(post_id, (posted_at, post_id)) AS first_post_id
FROM posts WHERE text IS NOT NULL AND NOT regexp_full_match(text, '\\s*')
GROUP BY text HAVING count(DISTINCT post_id) >= 2
"""


def approx_hashtag_counts(posts: DataFrame, tracked: int = 50_000, per: int = 1000) -> DataFrame:
    """Hashtags with more than one in ``per`` mentions, counted in one pass with bounded memory.

    Spark's frequent-items sketch keeps about ``tracked`` tags per task.  Its
    estimates are never below the exact count, and above it by at most
    ``3.5 / tracked`` of all mentions.  Every tag above the threshold is
    reported; fewer than ``2 * per`` tags can have an estimate above it.
    """
    sketch = extract_hashtags(posts).agg(F.call_function("approx_top_k", "hashtag", F.lit(2 * per), F.lit(tracked)).alias("top"),
                                         F.count(F.lit(1)).alias("n"))
    return (sketch.select("n", F.inline("top")).filter(F.col("count") * per > F.col("n"))
            .select(F.col("item").alias("hashtag"), F.col("count").alias("approx_mentions")))
