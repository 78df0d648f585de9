"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each row.

Rows are leaves, and each source's rows form a tree of ``FANOUT`` nodes a
parent; the sources' roots form the tree above them.  A row's proof is the
siblings on its way to the root, so anyone with the root can check a single row.

A source's leaves are dealt in order into blocks of ``FANOUT ** BLOCK_LEVELS``.
Each block hashes its own subtree.  The levels above are built by a butterfly
exchange: in each round, the blocks at the same place of up to ``FANOUT``
neighbouring subtrees swap the subtrees' roots, and all of them hash the parent.
Every block thus knows its siblings at each level once the root is reached, and
nothing has to be passed down again.  Only one row for each block takes part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tristat.llm.batches import whole_runs
from tristat.operators.ordering import number_rows
from tristat.workspace import materialize, new_work_dir

FANOUT = 3
BLOCK_LEVELS = 8

# Siblings before and after the node, joined; both empty where it has none.
PROOF = "array<struct<before: string, after: string>>"


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values, each with its length before it, and a dash for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def parent(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes of a tree from its leaves up, ``height`` levels above them."""
    found = [leaves]
    for _ in range(height):
        below = found[-1]
        found.append([parent(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return found


def local_height(n_leaves: int, most: int) -> int:
    """Levels that a block of a tree of ``n_leaves`` builds itself, ``most`` at most."""
    height = 0
    while height < most and FANOUT**height < n_leaves:
        height += 1
    return height


def block_roots(block_levels: int):
    """``tree, block, root`` of leaves sorted by tree, block and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "tree", "block"):
            tree, block, n = (batch.column(c).to_numpy() for c in ("tree", "block", "n"))
            starts = np.flatnonzero(np.concatenate([[True], (tree[1:] != tree[:-1]) | (block[1:] != block[:-1])]))
            leaves = batch.column("leaf").to_pylist()
            ends = np.append(starts[1:], len(leaves)).tolist()
            roots = [levels(leaves[a:b], local_height(n[a], block_levels))[-1][0] for a, b in zip(starts.tolist(), ends)]
            yield pa.RecordBatch.from_arrays([pa.array(tree[starts]), pa.array(block[starts]), pa.array(roots, pa.string())], names=["tree", "block", "root"])

    return run


def exchange(nodes: DataFrame, most: int) -> DataFrame:
    """Join the ``root`` of each ``tree, block`` (of ``blocks``, counted from 0) into the tree's root.

    Returns ``tree, block, root, proof`` for every block; ``most`` is the largest number of blocks.
    """
    nodes = nodes.select("tree", "block", "blocks", "root", F.array().cast(PROOF).alias("proof"))
    span = 1  # blocks of a subtree
    while span < most:
        place, digit = F.expr(f"block % {span}"), F.expr(f"block div {span} % {FANOUT}")
        # The last subtree may be smaller than the others; then each of its blocks answers several places.
        own = F.least(F.lit(span).cast("bigint"), F.col("blocks") - F.expr(f"block div {span} * {span}"))
        places = F.when((digit > 0) & (own < span), F.sequence(place, F.lit(span - 1).cast("bigint"), own)).otherwise(F.array(place))
        sent = nodes.select(
            "tree", "blocks", F.expr(f"block div {span * FANOUT}").alias("group"), digit.alias("digit"), "root",
            place.alias("place"), F.explode(places).alias("at"), F.struct("block", "proof").alias("from"),
        )
        member = F.when(F.col("place") == F.col("at"), F.struct("digit", "root", "from"))
        met = sent.groupBy("tree", "blocks", "group", "at").agg(
            F.sort_array(F.collect_list(F.struct("digit", "root"))).alias("nodes"), F.collect_list(member).alias("members")
        )

        def roots(test: str) -> Column:
            return F.expr(f"array_join(transform(filter(nodes, x -> {test}), x -> x.root), '')")

        step = F.array(F.struct(roots("x.digit < m.digit").alias("before"), roots("x.digit > m.digit").alias("after")))
        grows = F.col("blocks") > span
        nodes = met.select("*", F.explode("members").alias("m")).select(
            "tree",
            F.col("m.from.block").alias("block"),
            "blocks",
            F.when(grows, F.sha2(roots("true"), 256)).otherwise(F.col("m.root")).alias("root"),
            F.when(grows, F.concat("m.from.proof", step)).otherwise(F.col("m.from.proof")).alias("proof"),
        )
        span *= FANOUT
    return nodes.drop("blocks")


def with_proofs(kept: list[str], block_levels: int):
    """Give each leaf its way to the root; the first row of each block brings what lies above the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "tree", "block"):
            place, n = batch.column("place").to_numpy(), batch.column("n").to_numpy()
            heads = np.flatnonzero(place < 0)
            above = batch.take(pa.array(heads))
            leaves = batch.column("leaf").to_pylist()
            before, after, steps, sizes = [], [], [], []
            for head, end, upper in zip(heads.tolist(), [*heads[1:].tolist(), len(leaves)], above.column("above").to_pylist()):
                own = np.arange(end - head - 1)
                tree = levels(leaves[head + 1 : end], local_height(n[head], block_levels))
                columns = []
                for nodes in tree[:-1]:
                    columns.append(len(before) + own)
                    own = own // FANOUT
                    for i in range(len(nodes)):
                        first = i - i % FANOUT
                        before.append("".join(nodes[first:i]))
                        after.append("".join(nodes[i + 1 : first + FANOUT]))
                for step in upper:
                    columns.append(np.full(len(own), len(before)))
                    before.append(step["before"])
                    after.append(step["after"])
                steps.append(np.stack(columns, axis=1).ravel() if columns else np.zeros(0, np.int64))
                sizes.append(np.full(len(own), len(columns)))
            is_leaf = pa.array(place >= 0)
            whole = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            at = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
            proof = pa.ListArray.from_arrays(pa.array(at), whole.take(pa.array(np.concatenate(steps).astype(np.int64))))
            of_block = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(leaves))) - 1)
            roots = [above.column(c).take(pa.array(of_block)) for c in ("subroot", "root")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).filter(is_leaf) for c in kept], *roots, proof], names=[*kept, "subroot", "root", "proof"]
            )

    return run


def manifest(rows: DataFrame, key: str = "doc_id", source: str = "source", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have their hash in ``leaf``.

    The leaves of a ``source`` ascend by ``key``, then by ``leaf``; sources
    ascend by their UTF-8 bytes.  Null comes first in both, and rows that repeat
    a key are leaves of their own.  ``subroot`` is the source's root.  Other
    columns stay and should be small, as all rows are sorted.
    """
    spark = rows.sparkSession
    work = new_work_dir(spark, "manifest")
    names = {c: f"c{i}" for i, c in enumerate(rows.columns)}  # the work columns' names may be taken
    leaves = rows.select(*[F.col(c).alias(n) for c, n in names.items()], F.col("leaf").alias("leaf"), F.col(source).alias("source"))
    leaves = materialize(leaves, f"{work}/leaves")
    ordered = number_rows(leaves, [F.col("source").asc(), F.col(names[key]).asc(), F.col("leaf").asc()], f"{work}/ordered")
    trees = ordered.groupBy("source").agg(F.min("position").alias("start"), F.count("*").alias("n"))
    trees = materialize(number_rows(trees, [F.col("start").asc()], f"{work}/tree-order", "tree"), f"{work}/trees")
    n_trees, largest = trees.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()

    size = FANOUT**block_levels
    place = F.col("position") - F.col("start")
    placed = ordered.join(trees.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "tree", F.expr(f"(position - start) div {size}").alias("block"), place.alias("place"), "n", "leaf", *names.values()
    )
    by_block = placed.select("tree", "block", "place", "n", "leaf").repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    roots = by_block.mapInArrow(block_roots(block_levels), "tree bigint, block bigint, root string")
    roots = roots.join(trees.select("tree", F.expr(f"(n - 1) div {size} + 1").alias("blocks")), "tree")
    blocks = materialize(exchange(roots, -(-largest // size)), f"{work}/blocks")

    tops = blocks.where("block = 0").select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("block"), F.lit(n_trees).cast("bigint").alias("blocks"), "root")
    tops = exchange(tops, n_trees).select((F.col("block") + 1).alias("tree"), F.col("root").alias("top"), F.col("proof").alias("top_proof"))
    above = blocks.join(tops, "tree").join(trees.select("tree", "n"), "tree").select(
        "tree", "block", F.lit(-1).cast("bigint").alias("place"), "n",
        F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "top_proof").alias("above"),
    )
    full = placed.unionByName(above, allowMissingColumns=True).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    kinds = ", ".join(f"{names[f.name]} {f.dataType.simpleString()}" for f in rows.schema.fields)
    proven = full.mapInArrow(with_proofs(list(names.values()), block_levels), f"{kinds}, subroot string, root string, proof {PROOF}")
    return proven.select(*[F.col(n).alias(c) for c, n in names.items()], "subroot", "root", "proof")


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf's hash and its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(proof: str = "proof") -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
