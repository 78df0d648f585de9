"""Join helpers: broadcasts only of what is measured to be small, and filters ahead of a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tristat.workspace import materialize, new_work_dir

# Largest class table, in rows of five numbers, that is shipped whole to every
# task.  Class tables hold at most about sqrt(2N) rows per fold.
BROADCAST_MAX_ROWS = 2_000_000

# Largest side of any other join, in bytes, that is shipped whole to every task.
BROADCAST_MAX_BYTES = 64 << 20


def row_bytes(df: DataFrame) -> F.Column:
    """Size of a row in memory: 16 bytes a column, and the bytes of its strings."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    return sum(texts, F.lit(16 * len(df.columns)).cast("bigint"))


def broadcast_checked(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``small`` with a broadcast hint when its rows take at most ``max_bytes``.

    The frame is written before it is measured, so the join reads the rows that
    were measured, also after an executor is lost.  Above the limit it has no
    hint, and the planner joins by a shuffle (with adaptive skew handling).
    """
    small = materialize(small, f"{new_work_dir(small.sparkSession, 'join-side')}/rows.parquet")
    size = small.agg(F.sum(row_bytes(small))).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small


# Largest bitmap of ``may_match`` (64 MB).
MAX_KEY_BITS = 1 << 29


@contextmanager
def may_match(side: DataFrame, key: str, n_keys: int) -> Iterator[Callable[[str], Column]]:
    """A function, valid inside its ``with`` block, that cuts an array column to the hashes that ``side.key`` may hold.

    So hashes without a partner need not be shuffled for a join.  Each hash sets two
    bits of a bitmap that is sized for ``n_keys``; hashes that ``side`` has always
    stay, of the others about one in 60 or fewer while ``n_keys`` is below 35 million.
    The bitmap is released after the block, so what uses the function must be written by then.
    """
    bits = min(MAX_KEY_BITS, 1 << max(15, (16 * n_keys).bit_length()))
    places = F.array(F.col(key).bitwiseAND(F.lit(bits - 1)), F.shiftright(key, 32).bitwiseAND(F.lit(bits - 1)))
    pieces = (
        side.select(F.explode(places).alias("place"))
        .groupBy(F.shiftright("place", 15).alias("piece"))
        .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit(32767))).alias("bits"))
    )
    bitmap = bytearray(bits // 8)
    for row in pieces.toLocalIterator():
        bitmap[row.piece * 4096 : (row.piece + 1) * 4096] = row.bits
    shared = side.sparkSession.sparkContext.broadcast(bytes(bitmap))

    @F.arrow_udf("array<bigint>")
    def cut(lists: pa.Array) -> pa.Array:
        held, hashes = np.frombuffer(shared.value, np.uint8), lists.flatten().to_numpy()
        good = np.ones(len(hashes), bool)
        for place in (hashes & (bits - 1), (hashes >> 32) & (bits - 1)):
            good &= (held[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        ends = np.concatenate([[0], np.cumsum(good)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[good]))

    try:
        yield cut
    finally:
        shared.destroy()
