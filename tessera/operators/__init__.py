"""DataFrame-in, DataFrame-out analytics, one module per domain.

``ads`` (ad delivery reports), ``ratings`` (popularity, catalog checks, rating
summaries), ``similarity`` (co-rating pairs and cosine similarity), ``graph``
(co-appearance graph parsing, degrees and searches), ``text`` (words and
hashtags), ``summaries`` (keyed summaries) and ``factors`` (ALS rating model).
"""
