"""Keep rows from a shuffle that can't find a partner in the join that follows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the bitmap (8 MB), whatever the number of ids.
BITS = 1 << 26


@contextmanager
def may_hold(ids: DataFrame, name: str) -> Iterator[Callable[[str], Column]]:
    """A test, valid inside its ``with`` block, of whether a column's value may be among the whole numbers ``ids.name``.

    It is false only for values that aren't, and becomes less selective, never
    wrong, as ids fill the bitmap.  The bitmap is built by Spark's aggregation
    and released after the block, so what uses the test must be written by then.
    """
    place = F.pmod(F.col(name), F.lit(BITS))
    pieces = (
        ids.where(F.col(name).isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    )
    # Pieces of 4 KB.  Numbers from 1 fill a piece, 0 has one of its own.
    bitmap = bytearray((BITS // 32768 + 1) * 4096)
    for row in pieces.collect():
        bitmap[row.piece * 4096 : (row.piece + 1) * 4096] = row.bits
    shared = ids.sparkSession.sparkContext.broadcast(bytes(bitmap))

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        known = values.notna().to_numpy()
        at = values.fillna(0).to_numpy().astype(np.int64) % BITS
        # As Spark numbers them: piece and bit of value v > 0 are those of v - 1 in a row of pieces from 1.
        piece, bit = np.where(at > 0, 1 + (at - 1) // 32768, 0), np.where(at > 0, (at - 1) % 32768, 0)
        held = np.frombuffer(shared.value, np.uint8)[piece * 4096 + bit // 8] >> (bit % 8).astype(np.uint8) & 1
        return pd.Series(known & (held > 0))

    try:
        yield test
    finally:
        shared.destroy()
