"""Manifest and proofs against a hash tree built plainly in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelwise.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list]]:
    """Root, and for every node its steps (sibling, whether it comes first)."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            other = nodes[i ^ 1] if i ^ 1 < len(nodes) else None
            for leaf in below[i]:
                paths[leaf].append((other, i % 2 == 1))
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("bits", [1, 2, 7])
def test_every_row_has_the_proof_of_a_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(merkle, "BITS", bits)
    monkeypatch.setattr(merkle, "WIDTH", 1 << bits)
    rng = random.Random(bits)
    # One group holds most rows; one has a single row, one is null, and rows and ids repeat.
    rows = [(i, "a" if i < 37 else rng.choice(["b", None, "é"]), f"text {i}") for i in range(60)]
    rows += [(70, "solo", None), (None, "a", ""), (5, "a", "text 5"), (5, "a", "other")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, path string")
    got = merkle.prove_rows(docs, ["doc_id", "lang", "text"], keep=("text",)).withColumn(
        "folded", merkle.folded(F.col("leaf"), F.col("path"))).collect()

    groups = defaultdict(list)
    for key, lang, text in rows:
        groups[lang].append((key is not None, key or 0, plain_leaf(key, lang, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([n[2] for n in sorted(groups[g])]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    want = sorted((leaf[2], trees[g][0], root, tuple(path + above[i]))
                  for i, g in enumerate(names) for leaf, path in zip(sorted(groups[g]), trees[g][1]))
    assert sorted((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in got) == want
    assert all(r["folded"] == root for r in got)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", i) for i in range(9)], "doc_id long, lang string, n_chars long")
    proofs = merkle.prove_rows(docs, ["doc_id", "n_chars"], keep=("n_chars",))
    claimed = merkle.leaf(F.col("doc_id"), F.col("n_chars") + (F.col("doc_id") == 4).cast("int"))
    right = proofs.select("doc_id", (merkle.folded(claimed, F.col("path")) == F.col("root")).alias("right")).collect()
    assert {r["doc_id"] for r in right if not r["right"]} == {4}


def test_empty_table_and_lone_row(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, lang string")
    assert merkle.prove_rows(docs.where("false"), ["doc_id"]).collect() == []
    row = merkle.prove_rows(docs, ["doc_id"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] == plain_leaf(1) and row["path"] == []
