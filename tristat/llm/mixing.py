"""Interleave sources so that every stretch of the result holds its target mix.

Each source is cut into blocks of equal size.  A source of weight ``w`` is due
one block every ``1 / w`` slots: a block is released when its source falls
behind its share and its deadline is when the source would be a whole block
behind.  Taking the released block with the earliest deadline keeps every
source within less than one block of its share at all times.

A block is a fixed part of the whole input, so the schedule has the same small
number of blocks at every scale.  It is made from per-source sums and joined
to the rows by broadcast; rows move only for the final sort.  All steps are
Spark's own expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tristat.llm.batches import without

# Blocks in the whole input, and parts of a block that are placed together.
BLOCKS = 10_000
PARTS = 16


def schedule(blocks: list[int], weights: list[float]) -> list[tuple[int, int]]:
    """``(source, block)`` of every slot, earliest deadline first.

    When a source runs out, the others share its weight in proportion.  Sources
    of weight 0 follow when all others are done, in equal shares.
    """
    left, w = np.array(blocks, np.int64), np.array(weights, float)
    done, ideal, out = np.zeros(len(left), np.int64), np.zeros(len(left)), []
    live, share = np.zeros(len(left), bool), np.zeros(len(left))
    while (done < left).any():
        open_ = done < left
        if not (w[open_] > 0).any():
            w = open_.astype(float)
        now = open_ & (w > 0)
        if not np.array_equal(now, live):
            share = np.where(now, w, 0) / w[now].sum()
            # What the finished sources were ahead or behind goes to the rest.
            ideal = np.where(now, ideal + (len(out) - done[~now].sum() - ideal[now].sum()) * share, done)
            live = now
        released = live & (ideal + share > done + 1e-9)
        wait = np.where(released, (done + 1 - ideal) / np.where(share > 0, share, 1), np.inf)
        best = int(np.argmin(np.ceil(wait - 1e-9)))
        out.append((best, int(done[best])))
        done[best] += 1
        ideal += share
    return out


def mix(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    source: str = "source",
    key: str = "doc_id",
    size: Column | None = None,
    blocks: int = BLOCKS,
) -> DataFrame:
    """All rows in mixed order, with their ``slot`` in the schedule.

    ``weights`` gives each source's target share of the output by ``size``
    (default: the bytes of ``text``), in any unit.  Sources it doesn't name come
    last.  Without it, a source weighs the square root of its size, which lifts
    small sources.  Rows within a block follow the hash of ``key``.

    No row is lost or repeated: a null source is a source of its own, and null
    or empty texts and repeated rows are placed like any other.  An input column
    called ``slot`` is replaced.
    """
    spark = documents.sparkSession
    size = F.octet_length("text") if size is None else size
    kept = without(documents, ["slot"])
    rows = kept.withColumns(
        {"_source": F.col(source), "_hash": F.xxhash64(key), "_size": F.coalesce(size, F.lit(0)).cast("bigint") + 1}
    )
    # A handful of sums, one for each source.
    sums = [tuple(r) for r in rows.groupBy("_source").agg(F.sum("_size")).orderBy("_source").collect()]
    if not sums:
        return kept.withColumn("slot", F.lit(None).cast("bigint"))
    block = max(1, -(-sum(n for _, n in sums) // blocks))
    counts = [-(-n // block) for _, n in sums]
    share = [n**0.5 if weights is None else float(weights.get(name, 0)) for name, n in sums]
    slots = [(s, b, slot) for slot, (s, b) in enumerate(schedule(counts, share))]
    parts = spark.createDataFrame(
        [(name, s, PARTS * n) for s, ((name, _), n) in enumerate(zip(sums, counts))], "_name string, _s int, _parts bigint"
    )
    plan = spark.createDataFrame(slots, "_s int, _block bigint, slot bigint")
    placed = rows.join(F.broadcast(parts), F.col("_source").eqNullSafe(F.col("_name"))).withColumn(
        "_part", F.pmod("_hash", "_parts")
    )
    # Where each part begins within its source gives its block; there are at
    # most PARTS * (blocks + sources) parts, whatever the input's size.
    before = Window.partitionBy("_s").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum("_n").over(before), F.lit(0))
    part_slots = (
        placed.groupBy("_s", "_part")
        .agg(F.sum("_size").alias("_n"))
        .select("_s", "_part", F.floor(begins / F.lit(block)).alias("_block"))
        .join(F.broadcast(plan), ["_s", "_block"])
        .select("_s", "_part", "slot")
    )
    return (
        placed.join(F.broadcast(part_slots), ["_s", "_part"])
        .orderBy("slot", "_hash")
        .select(*kept.columns, "slot")
    )
