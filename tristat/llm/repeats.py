"""Remove passages that an earlier document already has, to the byte.

Every string of fifty bytes that also starts in a document with a smaller id is
a repeat.  Sorting all such strings of a corpus would move it fifty times over,
so the texts are parsed into phrases first (prefix-free parsing):

1. A rolling hash runs over each text.  The least hash inside a fifty-byte
   string is its trigger; neighbouring strings with the same trigger form a
   phrase.  Equal strings have equal triggers wherever they stand, so they can
   only meet in phrases of the same trigger.
2. One pass learns which triggers occur twice, and which of those in different
   phrases.  Two bitmaps of fixed size tell the tasks; phrases with a trigger of
   their own are unique and stay where they are.
3. The rest are dealt by trigger.  Each task holds a dictionary of distinct
   phrases and the parse, which says where they occur.  A phrase that has its
   trigger to itself needs no more than its hash.  Of the others the texts come
   along and the dictionary's suffixes are sorted; with each phrase's first
   document from the parse this gives the corpus order of its strings, where
   equal ones are neighbours and the smallest document of each is known.
4. The repeated ranges go back to their documents.

Copies of a phrase add a few bytes each to the parse, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tristat.llm.batches import slices, utf8, with_text_columns, without
from tristat.llm.hashing import between, mix, running
from tristat.workspace import materialize, new_work_dir

LENGTH = 50
ROLL = 16  # bytes under the rolling hash

# Bits of a trigger that the broadcast bitmaps tell apart (16 MB each).  Where a
# corpus fills them, more phrases are compared, with the same result.
KEPT_BITS = 27

STEP = 0x9E3779B97F4A7C15


def triggers(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of texts that stand end to end: first string's start, number of strings and trigger."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < ROLL:
        h = h[:-size] * np.uint64(pow(STEP, size, 1 << 64)) + h[size:]
        size *= 2
    h, size = mix(h), 1
    span = LENGTH - ROLL + 1
    while 2 * size <= span:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    least = np.minimum(h[:n], h[span - size : span - size + n])
    new = np.ones(n + 1, bool)
    new[1:n] = least[1:] != least[:-1]
    new[at[at < n]] = True
    # Strings that would run into the next text.
    cut = np.zeros(n + 1, np.int64)
    ends = at[1:]
    np.add.at(cut, np.clip(np.maximum(ends - LENGTH + 1, at[:-1]), 0, n), 1)
    np.add.at(cut, np.clip(ends, 0, n), -1)
    over = np.cumsum(cut)[:n] > 0
    new[1:n] |= over[1:] != over[:-1]
    starts = np.flatnonzero(new[:n])
    lengths = np.diff(np.append(starts, n))
    good = ~over[starts]
    # The least of many hashes are small numbers; spread them evenly again.
    return starts[good], lengths[good], mix(least[starts[good]] ^ np.uint64(STEP))


def spans_at(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all ranges, one after another."""
    before = np.concatenate([[0], np.cumsum(lengths)])
    return np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])


def packed(values: np.ndarray, press: zstandard.ZstdCompressor) -> bytes:
    """Numbers compressed by byte place, as their upper bytes are much alike."""
    return press.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def unpacked(data: bytes, kind: type, unpack: zstandard.ZstdDecompressor) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(unpack.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def part_bits(documents: DataFrame) -> int:
    """Work is dealt in a power of two of parts, about four for each shuffle partition."""
    return min(16, (4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def shared_triggers(documents: DataFrame, text: str) -> tuple[bytearray, bytearray]:
    """Bitmaps of the triggers (their leading bits) that occur twice, and of those that do so in different phrases."""
    bits = part_bits(documents)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                data, at = utf8(batch.column(0).slice(a, b - a))
                starts, lengths, trigger = triggers(data, at)
                phrase = between(running(data), starts, starts + lengths + LENGTH - 1) if len(starts) else trigger
                found, n = np.unique((trigger >> np.uint64(32) << np.uint64(32)) | (phrase >> np.uint64(32)), return_counts=True)
                # Once, or twice if this slice alone has it more often.
                found = np.repeat(found, np.minimum(n, 2))
                part = found >> np.uint64(64 - bits)
                cut = np.searchsorted(part, np.arange((1 << bits) + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(cut))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array([found[cut[r] : cut[r + 1]].tobytes() for r in full], pa.binary())], names=["part", "seen"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, seen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(part, []).append(seen)
        while held:
            part, seen = held.popitem()
            both = np.sort(np.frombuffer(b"".join(seen), np.uint64))
            same = both[1:] >> np.uint64(32) == both[:-1] >> np.uint64(32)
            out = [pa.array([part], pa.int32())]
            for met in (same, same & (both[1:] != both[:-1])):
                bitmap = np.zeros(1 << (KEPT_BITS - bits), bool)
                bitmap[((both[1:][met] << np.uint64(bits)) >> np.uint64(64 - KEPT_BITS + bits)).astype(np.int64)] = True
                out.append(pa.array([np.packbits(bitmap, bitorder="little").tobytes()], pa.binary()))
            yield pa.RecordBatch.from_arrays(out, names=["part", "twice", "differ"])

    found = documents.select(text).mapInArrow(note, "part int, seen binary").repartition("part")
    out = bytearray((1 << KEPT_BITS) // 8), bytearray((1 << KEPT_BITS) // 8)
    size = len(out[0]) >> bits
    for row in found.mapInArrow(compare, "part int, twice binary, differ binary").toLocalIterator():
        for bitmap, own in zip(out, row[1:]):
            bitmap[row.part * size : (row.part + 1) * size] = own
    return out


# Of each slice of text and part: the dictionary's phrase hashes, sizes and
# numbers of occurrences; trigger and text of those that share a trigger; and of
# each occurrence the document and where it stands.
PHRASES = "part int, phrase binary, size binary, n binary, open binary, trigger binary, text binary, id binary, at binary"


def phrases(documents: DataFrame, key: str, text: str, shared: Broadcast) -> DataFrame:
    """Dictionary and parse of each slice of the texts, for the ``shared`` triggers, by ``part``."""
    bits = part_bits(documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice, differ = (np.frombuffer(x, np.uint8) for x in shared.value)
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, b in slices(batch.column(1)):
                data, at = utf8(batch.column(1).slice(a, b - a))
                starts, lengths, trigger = triggers(data, at)
                lead = (trigger >> np.uint64(64 - KEPT_BITS)).astype(np.int64)
                often = (twice[lead >> 3] >> (lead & 7).astype(np.uint8)) & 1 > 0
                starts, lengths, trigger, lead = starts[often], lengths[often], trigger[often], lead[often]
                open_ = (differ[lead >> 3] >> (lead & 7).astype(np.uint8)) & 1
                sizes = lengths + LENGTH - 1
                same = between(running(data), starts, starts + sizes) if len(starts) else trigger
                part = (trigger >> np.uint64(64 - bits)).astype(np.int64)
                # Occurrences by part and phrase; the first of each phrase stands for it.
                order = np.lexsort((same, part))
                new = np.ones(len(order), bool)
                new[1:] = same[order[1:]] != same[order[:-1]]
                first = np.flatnonzero(new)
                one, n = order[first], np.diff(np.append(first, len(order))).astype(np.uint32)
                document = np.searchsorted(at, starts[order], "right") - 1
                owner, place = ids[a:b][document], (starts[order] - at[document]).astype(np.uint32)
                cuts = np.searchsorted(part[one], np.arange((1 << bits) + 1))
                edges = np.append(first, len(order))[cuts]
                rows: dict[str, list] = {c.split()[0]: [] for c in PHRASES.split(", ")}
                for p in np.flatnonzero(np.diff(cuts)).tolist():
                    d, e = one[cuts[p] : cuts[p + 1]], slice(edges[p], edges[p + 1])
                    told = d[open_[d] > 0]
                    rows["part"].append(p)
                    rows["phrase"].append(same[d].tobytes())
                    rows["size"].append(packed(sizes[d].astype(np.uint32), press))
                    rows["n"].append(packed(n[cuts[p] : cuts[p + 1]], press))
                    rows["open"].append(open_[d].tobytes())
                    rows["trigger"].append(trigger[told].tobytes())
                    rows["text"].append(press.compress(data[spans_at(starts[told], sizes[told])].tobytes()))
                    rows["id"].append(packed(owner[e], press))
                    rows["at"].append(packed(place[e], press))
                kinds = [pa.int32(), *[pa.binary()] * 8]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds)], names=list(rows))

    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), text)
    return rows.mapInArrow(cut, PHRASES)


def suffix_order(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fifty-byte strings at ``starts`` in lexicographic order, and which of them differ from the one before."""
    word = data.astype(np.uint64)
    for size in (1, 2, 4):
        word = (word[:-size] << np.uint64(8 * size)) | word[size:]
    keys = [word[starts + i] for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    return order, new


def repeated(
    hashes: np.ndarray, sizes: np.ndarray, open_: np.ndarray, trigger: np.ndarray, data: np.ndarray, phrase: np.ndarray, ids: np.ndarray, at: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated ranges ``id, start, end`` from a dictionary and its parse (``phrase, ids, at``).

    ``trigger`` and ``data`` hold the triggers and texts of the ``open_`` phrases.
    """
    # Where each open phrase's text begins, and its trigger.
    begins, told = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.uint64)
    begins[open_] = np.cumsum(sizes[open_]) - sizes[open_]
    told[open_] = trigger
    # The same phrase may come from several slices.
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    phrase = which[phrase]
    begins, sizes, trigger, open_ = begins[one], sizes[one], told[one], open_[one]
    first = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(first, phrase, ids)
    later = ids > first[phrase]
    out = [(ids[later], at[later], at[later] + sizes[phrase[later]])]

    # Phrases that share a trigger but differ may still share strings.
    open_ = np.flatnonzero(open_)
    _, group, n = np.unique(trigger[open_], return_inverse=True, return_counts=True)
    open_ = open_[n[group] > 1]
    if len(open_):
        count = sizes[open_] - LENGTH + 1
        starts = spans_at(begins[open_], count)
        owner = np.repeat(open_, count)
        order, new = suffix_order(data, starts)
        least = np.minimum.reduceat(first[owner[order]], np.flatnonzero(new))
        earlier = np.empty(len(starts), bool)
        earlier[order] = least[np.cumsum(new) - 1] < first[owner[order]]
        # Runs of repeated strings inside each phrase.
        step = np.diff(np.concatenate([[0], earlier.astype(np.int8), [0]]))
        turn = np.concatenate([[False], (owner[1:] != owner[:-1]) & earlier[1:] & earlier[:-1], [False]])
        run_first, run_last = np.flatnonzero((step > 0) | turn), np.flatnonzero((step < 0) | turn) - 1
        run_owner = owner[run_first]
        low = starts[run_first] - begins[run_owner]
        high = starts[run_last] - begins[run_owner] + LENGTH
        # They hold wherever the phrase stands in its first document.
        place = np.flatnonzero(~later)
        place = place[np.argsort(phrase[place], kind="stable")]
        a, b = (np.searchsorted(phrase[place], run_owner, side) for side in ("left", "right"))
        run, where = np.repeat(np.arange(len(a)), b - a), place[spans_at(a, b - a)]
        out.append((ids[where], at[where] + low[run], at[where] + high[run]))
    return tuple(np.concatenate(x) for x in zip(*out))


def repeated_ranges(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``id, ranges``: the repeated byte ranges of each document that has any, as ``start << 32 | end``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[dict]] = {}
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["part"], []).append(row)
        while held:
            rows = held.popitem()[1]

            def plain(name: str, kind: type, rows=rows) -> np.ndarray:
                return np.frombuffer(b"".join(r[name] for r in rows), kind)

            def whole(name: str, kind: type, rows=rows) -> np.ndarray:
                return np.concatenate([unpacked(r[name], kind, unpack) for r in rows])

            data = np.frombuffer(b"".join(unpack.decompress(r["text"]) for r in rows), np.uint8)
            hashes, n = plain("phrase", np.uint64), whole("n", np.uint32)
            ids, start, end = repeated(
                hashes, whole("size", np.uint32).astype(np.int64), plain("open", np.uint8) > 0, plain("trigger", np.uint64), data,
                np.repeat(np.arange(len(n)), n), whole("id", np.int64), whole("at", np.uint32).astype(np.int64),
            )
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start << 32 | end)], names=["id", "range"])

    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(shared_triggers(documents, text))
    found = phrases(documents, key, text, shared).repartition("part").mapInArrow(find, "id bigint, range bigint")
    ranges = found.groupBy("id").agg(F.collect_list("range").alias("ranges"))
    # Once the ranges are written, nothing needs the bitmaps any more.
    ranges = materialize(ranges, f"{new_work_dir(spark, 'repeats')}/ranges")
    shared.destroy()
    return ranges


def merged(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal ranges that cover ``start << 32 | end`` values."""
    ranges = np.sort(ranges)
    start, end = ranges >> 32, np.maximum.accumulate(ranges & 0xFFFFFFFF)
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


ADDED = [StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept_sha256", StringType())]


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents less every byte that a fifty-byte string from an earlier document covers.

    What counts as earlier is a smaller ``key``; strings are judged on the texts
    as given, in UTF-8.  ``text`` becomes the remaining bytes (characters that
    were cut through are dropped).  New columns, which replace any of these names:

    * ``n_bytes``, ``n_removed`` -- bytes of the text as given, and those removed;
    * ``n_spans`` -- maximal removed ranges;
    * ``kept_sha256`` -- SHA-256 of the remaining bytes, in lower-case hex.

    A null text has no bytes and stays null.  Documents without a key are kept as
    they are and match nothing.  Keys must be unique but for rows that repeat as
    a whole, which all get the same result.
    """
    kept = without(documents, [f.name for f in ADDED])
    ranges = repeated_ranges(documents, key, text).select(F.col("id").alias("_id"), "ranges")
    rows = kept.join(ranges, F.col(key).cast("bigint") == F.col("_id"), "left").select(
        *[kept[c] for c in kept.columns], F.struct(F.col(text).alias("text"), F.col("ranges")).alias("_both")
    )
    added = StructType([*([StructField(text, StringType())] if keep_text else []), *ADDED])

    def start():
        def compute(both: pa.Array) -> list:
            out: list[list] = [[], [], [], [], []]
            for value, ranges in zip(both.field("text"), both.field("ranges")):
                data = value.as_py()
                raw = data.encode() if data else b""
                rest, n = raw, 0
                if ranges.is_valid:
                    a, b = merged(ranges.values.to_numpy())
                    n, edges = len(a), zip([0, *b.tolist()], [*a.tolist(), len(raw)])
                    rest = b"".join(raw[i:j] for i, j in edges)
                out[0].append(rest.decode("utf-8", "ignore") if n else data)
                for column, x in zip(out[1:], (len(raw), len(raw) - len(rest), n, hashlib.sha256(rest).hexdigest())):
                    column.append(x)
            return out if keep_text else out[1:]

        return compute

    done = with_text_columns(rows.drop(text), "_both", added, start, keep_text=False)
    return done.select(*[c for c in kept.columns if keep_text or c.lower() != text.lower()], *[f.name for f in ADDED])
