"""Merkle manifests against a tree built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tristat.llm.manifest import folded, leaf_hash, manifest, proof_hash


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root, and each leaf's siblings joined from the leaf up."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i - i % 3 : i - i % 3 + 3]
            siblings[leaf] += "".join(run[: i % 3] + run[i % 3 + 1 :])
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], siblings


def plain(rows: list[tuple]) -> list[tuple]:
    """``id, leaf, subroot, root, proof hash`` of rows ``id, source, leaf``."""
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees.append((own, *plain_tree([r[2] for r in own])))
    root, tops = plain_tree([t[1] for t in trees])
    return [(r[0], r[2], sub, root, sha(s + top)) for (own, sub, below), top in zip(trees, tops) for r, s in zip(own, below)]


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_equals_a_plain_tree(spark, block_levels):
    rng = random.Random(block_levels)
    rows = []
    for source, n in ((None, 4), ("", 1), ("a", 200), ("B", 28), ("é", 9), ("😀", 10), ("￿", 3)):
        rows += [(rng.randrange(10**6), source, sha(str(rng.random()))) for _ in range(n)]
    rows += [(None, "a", sha("x")), (7, "a", sha("y")), (7, "a", sha("z")), (7, "a", sha("z"))]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, source string, leaf string, place int").repartition(4)
    got = manifest(table, block_levels=block_levels).select("doc_id", "leaf", "subroot", "root", proof_hash(), folded("leaf"), "place").collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(plain(rows), key=str)
    assert all(r[5] == r.root and r.place == -1 for r in got)


def test_a_changed_row_does_not_verify(spark):
    rows = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), leaf_hash("id").alias("leaf"))
    proven = manifest(rows).withColumn("other", leaf_hash(F.col("doc_id") + 1))
    assert proven.where(folded("other") == F.col("root")).count() == 0
    assert proven.where(folded("leaf") == F.col("root")).count() == 30


def test_leaf_hash(spark):
    row = spark.range(1).select(leaf_hash(F.lit(12), F.lit("é"), F.lit(None), F.lit(""))).first()
    assert row[0] == sha("2:122:é-0:")


@pytest.mark.parametrize("n", [0, 1])
def test_tiny_tables(spark, n):
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"), F.lit("ab").alias("leaf"))
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in manifest(rows).collect()] == [("ab", "ab", "ab", [])] * n
