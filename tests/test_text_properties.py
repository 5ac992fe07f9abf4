"""Property tests: hashtags and words against plain-Python definitions on random texts."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import text as X

# Letters, digits and marks from several scripts, plus separators and the tag sign.
ALPHABET = list("abcXYZ019_#  ,.!'-\t") + list("éÉçñßøÅ") + list("αβΓδ") + list("жЩя") \
    + list("日本語") + list("²³½") + ["Ⅰ", "́", " "]

texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_hashtags_match_python_word_class(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "post_id long, text string")
    got = sorted((r.post_id, r.hashtag) for r in X.extract_hashtags(df).collect())
    expected = sorted((i, t) for i, v in enumerate(values) if v for t in re.findall(r"#\w+", v))
    assert got == expected
    counts = {r.post_id: r.num_hashtags for r in X.count_hashtags(df).collect()}
    assert counts == {i: len(re.findall(r"#\w+", v)) if v else 0 for i, v in enumerate(values)}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=12))
def test_words_are_ascii_runs_lower_cased(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.word: r["count"] for r in X.word_count(df).collect()}
    expected = Counter(w.lower() for v in values for w in re.findall(r"[A-Za-z0-9_]+", v))
    assert got == dict(expected)
