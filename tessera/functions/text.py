"""Text expressions: ASCII word splitting and Unicode hashtags.

Both are regular expressions evaluated by the JVM, so they run inside whole-stage
code generation with no Python worker.  Two dialects are in play on purpose:

* words are runs of ASCII letters, ASCII digits and underscore; every other
  character, accented letters included, separates words;
* a hashtag is ``#`` followed by the longest run of Unicode word characters:
  any letter, any number character, or underscore.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Runs of ASCII word characters; anything else separates words.
WORD_PATTERN = r"[A-Za-z0-9_]+"

# '#' then the longest run of Unicode letters (\p{L}), numbers (\p{N}) and '_'.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"


def words(text: Column | str) -> Column:
    """Lower-cased ASCII words of ``text`` as an array; NULL text gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def hashtags(text: Column | str) -> Column:
    """All hashtags of ``text``, left to right, non-overlapping, as written; NULL text gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(HASHTAG_PATTERN), 0)


def count_hashtags(text: Column | str) -> Column:
    """Number of hashtags in ``text``: 0, never NULL, for NULL, empty or tagless text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(HASHTAG_PATTERN)), F.lit(0)).cast("int")


def register_sql_functions(spark: SparkSession,
                           extract_name: str = "extract_hashtags",
                           count_name: str = "count_hashtags") -> None:
    """Make the hashtag functions callable from SQL in this session.

    ``count_hashtags(text)`` is a scalar SQL function returning INT, and
    ``extract_hashtags(text)`` a table function returning one ``hashtag`` row per
    match, usable on a literal or through ``LATERAL`` over a table.  Both are SQL
    functions, which the analyzer inlines into the calling plan, so a lateral
    call runs as a plain generator on the JVM.
    """
    pattern = HASHTAG_PATTERN.replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {count_name}(text STRING) RETURNS INT "
        f"RETURN CAST(coalesce(regexp_count(text, r'{pattern}'), 0) AS INT)"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {extract_name}(text STRING) "
        f"RETURNS TABLE (hashtag STRING) "
        f"RETURN SELECT explode(regexp_extract_all(text, r'{pattern}', 0)) AS hashtag"
    )
