"""Find documents that hold passages of benchmark questions and answers.

Texts are normalised to lower-case words.  Every window of thirteen
consecutive words of a benchmark item goes into one Aho-Corasick automaton,
which then reads each normalised document once.  Matches map back to word
numbers, so a caller learns which words, which items and what share of a
document are touched.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tristat.llm.batches import with_text_columns, without

WINDOW = 13

# Windows per automaton.  Larger benchmarks are read in blocks of this many,
# one scan each, so what is broadcast stays bounded.
BLOCK_WINDOWS = 500_000

# A document counts as contaminated when one word in this many is hit.
SHARE = 20

# A-Z become a-z; every other ASCII character but digits and a-z parts words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

SPANS = ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())]))


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of digits, ASCII letters and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


def windows(text: str | None, size: int = WINDOW) -> set[bytes]:
    """Every ``size`` consecutive words; all words where there are fewer; nothing without words."""
    w = words(text)
    return {b" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


@lru_cache(4)
def _automaton(patterns: tuple[bytes, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for i, p in enumerate(patterns):
        # One character per byte, with the spaces that part it from its neighbours.
        found.add_word(f" {p.decode('latin-1')} ", (i, p.count(b" ") + 1))
    found.make_automaton()
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges in order, joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _scan(documents: DataFrame, text: str, patterns: list[bytes], items: list[list[str]], k: int, keep_text: bool) -> DataFrame:
    """Add ``n_words``, the word ranges ``_hit{k}`` that hold one of ``patterns`` and the ids ``_items{k}`` of their items."""
    shared = documents.sparkSession.sparkContext.broadcast((tuple(patterns), items))
    added = StructType(
        [StructField("n_words", LongType()), StructField(f"_hit{k}", SPANS), StructField(f"_items{k}", ArrayType(StringType()))]
    )

    def start():
        patterns, owners = shared.value
        automaton = _automaton(patterns) if patterns else None

        def compute(texts: pa.Array) -> list:
            counts, hits, names = [], [], []
            for value in texts:
                w = words(value.as_py())
                found = list(automaton.iter(f" {b' '.join(w).decode('latin-1')} ")) if w and automaton else []
                spans = []
                if found:
                    # Where the space after each word stands in the scanned string.
                    after = np.cumsum(np.fromiter(map(len, w), np.int64, len(w)) + 1)
                    last = np.searchsorted(after, [at for at, _ in found]).tolist()
                    spans = [(end - n + 1, end) for end, (_, (_, n)) in zip(last, found)]
                counts.append(len(w))
                hits.append([{"first": a, "last": b} for a, b in merged(spans)])
                names.append(sorted({o for i in {i for _, (i, _) in found} for o in owners[i]}))
            return [counts, hits, names]

        return compute

    return with_text_columns(documents, text, added, start, keep_text)


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, size: int = WINDOW) -> DataFrame:
    """Distinct windows with the items that hold them: ``pattern, items``."""

    def cut(batches):
        for batch in batches:
            pairs = [
                (p, str(i)) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                if i is not None for p in windows(t, size)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in pairs], pa.binary()), pa.array([i for _, i in pairs], pa.string())], names=["pattern", "item"]
            )

    pairs = benchmark.select(F.col(item_id).cast("string"), text).mapInArrow(cut, "pattern binary, item string")
    return pairs.groupBy("pattern").agg(F.collect_set("item").alias("items"))


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    benchmark_text: str = "text",
    block_windows: int = BLOCK_WINDOWS,
    keep_text: bool = True,
) -> DataFrame:
    """Append to each document what it shares with the benchmark.

    * ``n_words`` -- its words;
    * ``n_hit`` -- words inside an occurrence of a benchmark window;
    * ``items`` -- ids (as strings, sorted) of the items with such a window;
    * ``hit_spans`` -- first and last word number (from 0) of each hit range;
    * ``contaminated`` -- whether at least a twentieth of the words are hit.

    An item of fewer than thirteen words is one window; an item without words
    or without an id matches nothing.  A null or empty document has no words
    and isn't contaminated.  Input columns of these names are replaced.
    """
    found = benchmark_windows(benchmark, item_id, benchmark_text)
    blocks = [([], [])]
    for row in found.toLocalIterator():
        if len(blocks[-1][0]) == block_windows:
            blocks.append(([], []))
        blocks[-1][0].append(bytes(row.pattern))
        blocks[-1][1].append(row["items"])
    out = without(documents, ["n_hit", "items", "hit_spans", "contaminated"])
    for k, (patterns, items) in enumerate(blocks):
        out = _scan(out, text, patterns, items, k, keep_text or k < len(blocks) - 1)
    scans = range(len(blocks))
    own = [c for c in out.columns if c not in {f"_{x}{k}" for x in ("hit", "items") for k in scans}]
    n_hit = F.aggregate(
        "hit_spans",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).alias("until")),
        lambda t, s: F.struct(
            (t.n + F.greatest(F.lit(0), s.last - F.greatest(s.first - 1, t.until))).alias("n"),
            F.greatest(t.until, s.last).alias("until"),
        ),
        lambda t: t.n,
    )
    return (
        out.select(
            *own,
            F.array_sort(F.flatten(F.array(*[f"_hit{k}" for k in scans]))).alias("hit_spans"),
            F.array_sort(F.array_distinct(F.flatten(F.array(*[f"_items{k}" for k in scans])))).alias("items"),
        )
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words")))
    )
