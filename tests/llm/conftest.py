"""Small documents with odd rows, shared by the training-text tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_words string, score string, key string, node string"


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULL ids, texts and sources, empty and long texts, repeated rows, copies, and clashing column names."""
    base = made_up_text(1, 60)
    near = base.split(" ")
    near[30] = "changed"
    rows = [(1, base, "a"), (2, base, "a"), (3, " ".join(near), "b"), (4, None, "b"), (5, "", None), (6, " \n\t ", "a"),
            (7, "one two", "a"), (8, made_up_text(2, 30_000), "c"), (9, made_up_text(3, 40), None), (9, made_up_text(3, 40), None),
            (None, made_up_text(4, 20), "a")]
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
