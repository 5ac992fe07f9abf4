"""Merkle trees against a plain recursion over all rows, for several group sizes and fanouts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle

SCHEMA = "doc_id long, text string, lang string, leaf string, key string, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digest(*fields) -> str:
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and every leaf's siblings joined from the leaf up."""
    proofs, under, nodes = [""] * len(leaves), [[k] for k in range(len(leaves))], leaves
    while len(nodes) > 1:
        parents, covered = [], []
        for at in range(0, len(nodes), fanout):
            run = nodes[at:at + fanout]
            for k in range(len(run)):
                for leaf in under[at + k]:
                    proofs[leaf] += "".join(run[:k] + run[k + 1:])
            parents.append(sha("".join(run)))
            covered.append(sum(under[at:at + fanout], []))
        nodes, under = parents, covered
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,levels", [(2, 10), (2, 2), (3, 1)])
def test_tree_equals_a_plain_recursion(spark, fanout, levels):
    rows = [(i, f"text é {i}" if i % 5 else None, lang) for lang, n in (("en", 23), ("de", 1), (None, 4), ("", 2), ("é", 9))
            for i in range(n)] + [(7, "text é 7", "en"), (None, "", "en")]
    docs = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA).repartition(4)
    changed = F.when(F.col("doc_id") == 3, F.lit("changed")).otherwise(F.col("text"))
    found = merkle.verify_rows(docs, merkle.row_digest(F.col("doc_id"), F.col("text")),
                               merkle.row_digest(F.col("doc_id"), changed), shape=merkle.Shape(fanout, levels)).collect()

    expected, subroots = [], []
    by_lang: dict = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    for lang in sorted(by_lang, key=lambda x: (x is not None, (x or "").encode())):
        leaves = sorted(((i is not None, i or 0, plain_digest(i, text)), i) for i, text, _ in by_lang[lang])
        subroot, proofs = plain_tree([leaf[0][2] for leaf in leaves], fanout)
        subroots.append(subroot)
        expected.append([(i, key[2], subroot, proof) for (key, i), proof in zip(leaves, proofs)])
    root, upper = plain_tree(subroots, fanout)
    expected = [(i, leaf, subroot, root, proof + up) for rows_, up in zip(expected, upper) for i, leaf, subroot, proof in rows_]
    assert sorted((tuple(r[:5]) for r in found), key=str) == sorted(expected, key=str)
    for r in found:
        assert r["verified"] == (r["doc_id"] != 3) == (r["folded_root"] == root)


def test_folding_equals_building_anew():
    leaves = [sha(str(k)) for k in range(13)]
    tree = merkle.BlockTree(leaves, 3)
    for k in range(13):
        other = leaves[:k] + [sha("other")] + leaves[k + 1:]
        assert tree.fold(k, sha("other")) == merkle.BlockTree(other, 3).top == plain_tree(other, 3)[0]
        assert tree.fold(k, leaves[k]) == tree.top


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", "en", "x", "x", "x")], SCHEMA)
    digest = merkle.row_digest(F.col("doc_id"), F.col("text"))
    assert [tuple(r) for r in merkle.verify_rows(one, digest).collect()] == [(1, *[plain_digest(1, "a")] * 3, "", plain_digest(1, "a"), True)]
    assert merkle.verify_rows(one.limit(0), digest).collect() == []
