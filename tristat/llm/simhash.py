"""Group near copies whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits; each is the majority vote of a document's shingle
hashes.  Fingerprints that differ in at most ``RADIUS`` bits are linked, and
linked documents form components.

1. Equal fingerprints become one.
2. A fingerprint is cut into parts.  Two within the radius agree in all but
   ``RADIUS`` parts at least, so they meet in one of the groups named by the
   values of that many parts.  Large groups are dealt into chunks, and each pair of chunks
   meets in one task.
3. Within a group, fingerprints stand in blocks of 64 as bit planes: word i of a
   block holds bit i of all 64.  One operation on words compares a fingerprint
   with 64 others; carry-save counters add up their differing bits, and a
   block is given up as soon as all 64 exceed the radius.
4. Of the links found, those that join something new are kept, and Spark joins them to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tristat.llm.batches import ranges, slices, whole_runs, with_text_columns
from tristat.llm.components import components
from tristat.workspace import materialize, new_work_dir

SHINGLE = 4
RADIUS = 4
SEED = 42

# Parts of a fingerprint; groups agree in two, so in 21 or 22 bits.
PARTS = RADIUS + 2

# Fingerprints of a group that one task compares with each other.
CHUNK = 1 << 16

# Comparisons of one fingerprint with a block of 64 made at once.
AT_ONCE = 1 << 14

LANES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text: bit i is set if it is in more than half of the shingles' hashes.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A text
    of fewer words than a shingle is one shingle, one without words has fingerprint 0.
    """
    out = np.zeros(len(texts), np.uint64)
    for first, end in slices(texts):
        hashes, sizes = [], np.zeros(end - first, np.int64)
        for i, text in enumerate(texts.slice(first, end - first).to_pylist()):
            words = (text or "").encode().lower().split()
            if not words:
                continue
            line = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = [0, *ends[:-SHINGLE].tolist()]
            own = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, (ends[SHINGLE - 1 :] - 1).tolist() or [len(line)])]
            hashes += own
            sizes[i] = len(own)
        if not hashes:
            continue
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        some = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[some]
        # Sums of bits in two steps, so that no wide copy of all bits is needed.
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        major = np.packbits(2 * votes > sizes[some, None], axis=1, bitorder="little")
        out[first + some] = major.view("<u8").ravel()
    return out


def planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of ``values`` in blocks of 64: row i holds, for each block, bit i of its 64 values."""
    filled = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    filled[: len(values)] = values
    bits = np.unpackbits(filled.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]


def within(values: np.ndarray, vertical: np.ndarray, rows: np.ndarray, blocks: np.ndarray, asked: np.ndarray, radius: int) -> np.ndarray:
    """For each row and block, a word whose bit j says that the block's value j is asked for and within ``radius``.

    ``asked`` has a bit for each value of the block that matters.
    """
    out = np.zeros(len(rows), np.uint64)
    live = np.arange(len(rows))
    digits = max(1, radius.bit_length())
    # Digit d of 64 counts; ``over`` marks counts that passed the radius.
    counts = np.zeros((digits, len(rows)), np.uint64)
    over = ~asked
    for i in range(0, 64, 2):
        own = values[rows]
        x, y = (vertical[i + k][blocks] ^ (LANES * (own >> np.uint64(i + k) & np.uint64(1))) for k in (0, 1))
        # Add both bits at once: their sum's low digit, and a carry from each step.
        low = counts[0]
        half = x ^ y
        carry = (x & y) | (half & low)
        counts[0] = half ^ low
        for d in range(1, digits):
            counts[d], carry = counts[d] ^ carry, counts[d] & carry
        over |= carry
        if i % 16 == 14:
            over |= _greater(counts, radius)
            stays = over != LANES
            if not stays.all():
                live, rows, blocks, over, counts = live[stays], rows[stays], blocks[stays], over[stays], counts[:, stays]
                if not len(live):
                    break
    out[live] = ~(over | _greater(counts, radius))
    return out


def _greater(counts: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the counts that exceed ``radius``."""
    more, same = np.zeros(counts.shape[1], np.uint64), np.full(counts.shape[1], LANES)
    for d in reversed(range(len(counts))):
        if radius >> d & 1:
            same &= counts[d]
        else:
            more |= same & counts[d]
            same &= ~counts[d]
    return more


def joined(a: np.ndarray, b: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Give all that the links ``a, b`` connect the least of their ``names``."""
    if not len(a):
        return names
    while len(a):
        low = np.minimum(names[a], names[b])
        before = names.copy()
        for x in (a, b):
            np.minimum.at(names, before[x], low)
        names = names[names]
        apart = names[a] != names[b]
        a, b = a[apart], b[apart]
    while not (names == names[names]).all():
        names = names[names]
    return names


def linked(values: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the first position that links within ``radius`` connect it with.

    Values stand in groups; ``ends`` holds the end of each value's group, and only values of one group are compared.
    """
    names = np.arange(len(values))
    vertical = planes(values)
    at = np.arange(len(values))
    # Each value with the rest of its own block, then with the next block, and so on.
    step = 0
    while len(at):
        for i in range(0, len(at), AT_ONCE):
            rows = at[i : i + AT_ONCE]
            blocks = rows // 64 + step
            first, last = np.maximum(rows + 1 - blocks * 64, 0), np.minimum(ends[rows] - blocks * 64, 64)
            some = last > first
            rows, blocks, first, last = rows[some], blocks[some], first[some], last[some]
            asked = (LANES << first.astype(np.uint64)) & (LANES >> (64 - last).astype(np.uint64))
            found = within(values, vertical, rows, blocks, asked, radius)
            hit = np.flatnonzero(found)
            which, lane = np.nonzero(np.unpackbits(found[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            names = joined(rows[hit][which], blocks[hit][which] * 64 + lane, names)
        step += 1
        at = at[(at // 64 + step) * 64 < ends[at]]
    return names


def links(distinct: DataFrame, radius: int = RADIUS, parts: int = PARTS, chunk: int = CHUNK) -> DataFrame:
    """``a, b``: links between ids that connect all ``fingerprint`` values (``id, fingerprint``) within ``radius`` bits.

    With more ``parts`` groups are smaller and more numerous.  The result has a
    few rows for each fingerprint, however many others it is linked with.
    """
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in same) for same in combinations(range(parts), parts - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed)])
    rows = distinct.select("id", "fingerprint", F.explode(keys).alias("group"))

    # Groups of more than a chunk, at most rows / chunk of them, are dealt by a hash; each two chunks meet.
    large = rows.groupBy("group").agg(F.ceil(F.count("*") / chunk).alias("chunks")).where("chunks > 1")
    large = materialize(large, f"{new_work_dir(distinct.sparkSession, 'groups')}/large")
    own = F.pmod(F.xxhash64("id"), "chunks")
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1), lambda c: c != own)
    meets = F.transform(others, lambda c: F.xxhash64("group", F.least(c, own), F.greatest(c, own)))
    groups = F.when(F.col("chunks").isNull(), F.array("group")).otherwise(meets)
    dealt = rows.join(large, "group", "left").select("id", "fingerprint", F.explode(groups).alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "group"):
            group, ids, values = (batch.column(c).to_numpy() for c in ("group", "id", "fingerprint"))
            starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            sizes = np.diff(np.append(starts, len(group)))
            # Values without company need no comparison.
            starts, sizes = starts[sizes > 1], sizes[sizes > 1]
            at = ranges(starts, sizes)
            first = linked(values[at].view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius)
            apart = first != np.arange(len(at))
            yield pa.RecordBatch.from_arrays([pa.array(ids[at][first[apart]]), pa.array(ids[at][apart])], names=["a", "b"])

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a bigint, b bigint").distinct()


def simhash_components(documents: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """``key, fingerprint, component_id`` of every row of ``documents``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the least
    ``key`` (a whole number) among all documents that links connect with it, its
    own included.  Documents without words have fingerprint 0, which is linked
    like any other.  Rows that repeat a ``key`` each have a row, and their links
    count for that key.  A row without a ``key`` gets its component's, or null if
    no row there has one.
    """
    work = new_work_dir(documents.sparkSession, "simhash")
    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    added = StructType([StructField("fingerprint", LongType())])
    drawn = with_text_columns(rows, "text", added, lambda: lambda texts: [fingerprints(texts).view(np.int64)], keep_text=False)
    drawn = materialize(drawn, f"{work}/fingerprints")
    # A fingerprint is itself the node of its documents.
    distinct = materialize(drawn.groupBy("fingerprint").agg(F.min("id").alias("least")), f"{work}/distinct")
    found = materialize(links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), radius), f"{work}/links")
    classes = components(found)
    named = distinct.join(classes.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "class_id", F.coalesce("class_id", "fingerprint")
    )
    least = named.groupBy("class_id").agg(F.min("least").alias("component_id"))
    named = named.join(least, "class_id").select("fingerprint", "component_id")
    return drawn.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
