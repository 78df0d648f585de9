"""Add columns that Python computes from a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Text handled at once inside a task.  Arrays over a slice take some tens of
# bytes for each byte of text, so this bounds a worker's memory (a single
# longer text still forms a slice of its own).
SLICE_BYTES = 1 << 20


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns called one of ``names``, in any case."""
    gone = {n.lower() for n in names}
    return df.select(*[df[c] for c in df.columns if c.lower() not in gone])


def with_text_columns(
    df: DataFrame,
    text: str,
    added: StructType,
    start: Callable[[], Callable[[pa.Array], list]],
    keep_text: bool = True,
) -> DataFrame:
    """Append the columns ``added``, computed from column ``text``.

    ``start`` runs once in each task and returns the function that turns a
    batch's texts into one sequence per added column.  Input columns of the
    same names are replaced.  No shuffle takes place.
    """
    df = without(df, [n for n in added.names if n.lower() != text.lower()])
    kept = [f for f in df.schema.fields if keep_text or f.name.lower() != text.lower()]
    schema = StructType([*kept, *added.fields])
    names = [f.name for f in kept]
    kinds = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            new = [
                x if isinstance(x, pa.Array) and x.type == kind else pa.array(x, kind)
                for x, kind in zip(compute(batch.column(text)), kinds, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *new], names=schema.names)

    return df.mapInArrow(run, schema)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each starts (one more entry: the end).  Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes of text each, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, last
        first = last


def whole_runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Rows that come sorted by ``keys`` (numbers, never null), cut so that no run of equal keys is split.

    Holds one run and one batch at most.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        other = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy()
            other |= values != values[-1]
        # The last run may go on in the next batch.
        cut = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        goes_on = not held or all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if held and (cut or not goes_on):
            before = [*held, batch.slice(0, cut)] if cut else held
            yield pa.concat_batches(before)
            held = [batch.slice(cut)]
        elif cut:
            yield batch.slice(0, cut)
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts`` and hold ``sizes`` entries, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
