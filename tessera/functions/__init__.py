"""Column expressions and SQL functions shared by the operators."""

from tessera.functions.columns import (
    greatest_name_per_id,
    require_columns,
    safe_ratio,
    utc_date,
    utc_hour,
    utc_year_of_epoch,
)
from tessera.functions.text import (
    HASHTAG_PATTERN,
    WORD_PATTERN,
    count_hashtags,
    hashtags,
    register_sql_functions,
    words,
)

__all__ = [
    "HASHTAG_PATTERN",
    "WORD_PATTERN",
    "count_hashtags",
    "greatest_name_per_id",
    "hashtags",
    "register_sql_functions",
    "require_columns",
    "safe_ratio",
    "utc_date",
    "utc_hour",
    "utc_year_of_epoch",
    "words",
]
