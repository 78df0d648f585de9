"""Compressed sets of document numbers, many at once.

Numbers are split into ranges of ``RANGE`` and a place in the range.  A set
within one range is a binary value: two bytes for each place if it is sparse,
else one bit for each place of the range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RANGE_BITS = 13
RANGE = 1 << RANGE_BITS
DENSE_BYTES = RANGE // 8


def compress(sets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The sets' numbers, their bitmaps and their sizes, from members sorted by ``sets`` and ``places`` without repeats.

    Sets come in a new order: sparse ones first.
    """
    starts = np.flatnonzero(np.concatenate([[True], sets[1:] != sets[:-1]])) if len(sets) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(sets)))
    dense = sizes * 2 >= DENSE_BYTES
    member = np.repeat(dense, sizes)

    thin = places[~member].astype("<u2")
    at = np.concatenate([[0], np.cumsum(sizes[~dense] * 2)]).astype(np.int32)
    sparse_sets = pa.Array.from_buffers(pa.binary(), int((~dense).sum()), [None, pa.py_buffer(at), pa.py_buffer(thin)])

    bits = np.zeros((int(dense.sum()), RANGE), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[dense]), places[member]] = True
    packed = np.packbits(bits, axis=1, bitorder="little")
    at = (np.arange(len(bits) + 1) * DENSE_BYTES).astype(np.int32)
    dense_sets = pa.Array.from_buffers(pa.binary(), len(bits), [None, pa.py_buffer(at), pa.py_buffer(packed)])

    order = np.concatenate([starts[~dense], starts[dense]])
    return sets[order], pa.concat_arrays([sparse_sets, dense_sets]), np.concatenate([sizes[~dense], sizes[dense]])


def members(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every member of the ``bitmaps``, in no special order."""
    sizes = pc.binary_length(bitmaps).to_numpy(zero_copy_only=False).astype(np.int64)
    dense = sizes == DENSE_BYTES

    def content(which: np.ndarray) -> np.ndarray:
        part = bitmaps.filter(pa.array(which))
        _, offsets, data = part.buffers()
        at = np.frombuffer(offsets, np.int32)[part.offset : part.offset + len(part) + 1]
        return np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and len(part) else np.zeros(0, np.uint8)

    thin = content(~dense).view("<u2").astype(np.int64)
    full, places = np.nonzero(np.unpackbits(content(dense).reshape(-1, DENSE_BYTES), axis=1, bitorder="little"))
    rows = np.concatenate([np.repeat(np.flatnonzero(~dense), sizes[~dense] // 2), np.flatnonzero(dense)[full]])
    return rows, np.concatenate([thin, places])
