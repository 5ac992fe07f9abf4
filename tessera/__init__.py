"""Tessera: batch and streaming analytics on Spark DataFrames.

The package is organised by what each layer does:

* ``tessera.sources``   readers for the Parquet, delimited and text inputs;
* ``tessera.functions`` column expressions and SQL functions (hashtags, words,
  one-name-per-id lookups) that stay inside Spark's code generation;
* ``tessera.operators`` DataFrame-in, DataFrame-out analytics grouped by
  domain: ad delivery, ratings and recommendations, co-appearance graphs,
  text, and keyed summaries;
* ``tessera.plans``     table-level jobs that read a data folder, run the
  operators and write result tables;
* ``tessera.streaming`` Structured Streaming versions of the running counts
  and the current-ratings table.
"""

__version__ = "0.1.0"
