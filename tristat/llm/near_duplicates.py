"""Group near copies among documents by the words they share.

A document is the weighted set of its five-word shingles, a shingle's weight
being how often it occurs.  ProbMinHash sketches these sets: each shingle sends
arrivals at exponential times, faster with more weight, to random registers,
which keep the first to arrive; a shingle stops once it is later than all that
stand.  The share of equal registers estimates the probability Jaccard
similarity (for unweighted shingles, the Jaccard similarity itself).

1. Exact copies (the same words in the same order) become one text.
2. Sketches are cut into bands.  Rows are sorted by band value, and each text is
   paired with its neighbour and with the first text of the same value.  The
   sort splits even a value that a third of all texts share over many tasks.
3. Pairs whose sketches agree enough are verified on the whole texts.
4. Verified links, one for each text at most, are joined to classes.
5. Texts that share a band value with another class get a finer sketch.  Each is
   compared with all texts of the other classes, and paired with the one most like
   it.  This joins copies that resemble only their original, and is done again if
   it joins many: a large group then is one class, within which no pair is left.
   Then every pair left between two classes is verified, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.llm.batches import slices, whole_runs
from tristat.llm.components import components
from tristat.llm.id_filter import may_hold
from tristat.llm.hashing import between, mix
from tristat.llm.words import words
from tristat.workspace import materialize, new_work_dir

SHINGLE = 5
SIMILARITY = 0.8

# A pair of similarity 0.8 shares no band once in 300,000 cases, at 0.85 once in 10^8.
BANDS = 24
BAND_ROWS = 4
REGISTERS = BANDS * BAND_ROWS

# Sketches of a pair of similarity 0.8 agree less than this once in 30,000 cases.
SKETCH_SIMILARITY = 0.63

# Texts that share a band value with another class are compared by this many registers.
# A pair of similarity 0.8 agrees less than this once in 30,000 cases.
FINE_REGISTERS = 1024
FINE_SIMILARITY = 0.75

# Text that gets finer sketches at once, as these take about ten times the memory.
FINE_BYTES = 1 << 18

# Each text's most similar one is looked for again if at least one text in so many found a link.
WORTHWHILE = 20

# Texts of one band value are compared in chunks of about this size, each with each.
CHUNK = 16384

# Shingles that a task keeps while it verifies pairs (16 bytes each).
HELD_SHINGLES = 2_000_000

STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each text's distinct shingles, in this order; and two hashes of its words.

    A text of fewer words is one shingle, a text without words has none.
    """
    found = words(texts)
    text, n = found.text, np.diff(found.first)
    word = between(found.total, found.starts, found.ends)
    end = found.first[1:][text]
    at = np.arange(len(word))
    hashes = np.zeros(len(word), np.uint64)
    for j in range(size):
        inside = at + j < end
        hashes = hashes * STEP + np.where(inside, word[np.minimum(at + j, len(word) - 1)], 0) if len(word) else hashes
    whole = (at + size <= end) | (at == found.first[:-1][text]) & (n[text] < size)
    text_of, hashes = text[whole], mix(hashes[whole])
    order = np.lexsort((hashes, text_of))
    text_of, hashes = text_of[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    starts = np.flatnonzero(new)
    # Order counts in these sums, as each word's place does.
    place = (at - found.first[:-1][text]).astype(np.uint64)
    content = np.zeros((2, len(n)), np.uint64)
    for k in range(2):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(word + mix(place * np.uint64(2) + np.uint64(k))), dtype=np.uint64)])
        content[k] = total[found.first[1:]] - total[found.first[:-1]]
    return text_of[starts], hashes[starts], np.diff(np.append(starts, len(hashes))), content


def sketch(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash registers of each text: the hash of the shingle that came first."""
    first = np.full(n_texts * registers, np.inf)
    owner = np.zeros(n_texts * registers, np.uint64)
    late = np.full(n_texts, np.inf)  # when a text's last register was reached
    time, turn = np.zeros(len(hashes)), 0
    while len(hashes):
        # Few shingles left: take several arrivals of each at once.
        many = max(1, min(256, 20_000 // len(hashes)))
        seed = hashes[:, None] + STEP * (np.arange(turn, turn + many, dtype=np.uint64) + np.uint64(1))
        draw = mix(seed)
        gap = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights[:, None]
        when = time[:, None] + np.cumsum(gap, axis=1)
        register = (mix(draw ^ STEP) % np.uint64(registers)).astype(np.int64) + text[:, None] * registers
        early = when < late[text][:, None]
        at, t = register[early], when[early]
        np.minimum.at(first, at, t)
        won = first[at] == t
        owner[at[won]] = np.broadcast_to(hashes[:, None], early.shape)[early][won]
        late = first.reshape(n_texts, registers).max(axis=1)
        time, turn = when[:, -1], turn + many
        live = time < late[text]
        text, hashes, weights, time = text[live], hashes[live], weights[live], time[live]
    return owner.reshape(n_texts, registers)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets (hashes in order, weights)."""
    both, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    p, q = a[1] / a[1].sum(), b[1] / b[1].sum()
    ratio = q[at_b] / p[at_a]
    order = np.argsort(ratio)
    x, y, ratio = p[at_a][order], q[at_b][order], ratio[order]
    # For each shared shingle: the rest's share in either set, in units of its own.
    below = np.searchsorted(ratio, ratio, "right")
    sum_p = np.concatenate([[0.0], np.cumsum(x)])[below] + (1 - x.sum())
    sum_q = np.concatenate([np.cumsum(y[::-1])[::-1], [0.0]])[below] + (1 - y.sum())
    return float((1 / (sum_p / x + sum_q / y)).sum())


def sketches(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, a hash pair of the words, the bands and one byte of each register, for texts with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                owner, hashes, weights, content = shingles(batch.column(1).slice(a, b - a))
                got = sketch(owner, hashes, weights, b - a)
                bands = np.zeros((b - a, BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    bands = mix(bands * STEP + got[:, i::BAND_ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                some = np.isin(np.arange(b - a), owner)
                small = (got & np.uint64(255)).astype(np.uint8)[some]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a).filter(pa.array(some)),
                        *[pa.array(content[k][some].view(np.int64)) for k in range(2)],
                        pa.FixedSizeListArray.from_arrays(pa.array(bands[some].view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                        pa.array([x.tobytes() for x in small], pa.binary()),
                    ],
                    names=["id", "c1", "c2", "bands", "sketch"],
                )

    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), text)
    return rows.mapInArrow(run, "id bigint, c1 bigint, c2 bigint, bands array<bigint>, sketch binary")


def candidates(texts: DataFrame) -> DataFrame:
    """``a, b`` (a < b): pairs of texts that meet in a band, enough to connect all that do."""
    # Texts of one value are sorted by their next band, which brings the most alike together.
    rows = texts.select("id", F.posexplode("bands").alias("i", "band"), "bands").select(
        "band", F.get("bands", (F.col("i") + 1) % BANDS).alias("next"), "id"
    )

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = band = None
        edge = []
        for batch in batches:
            bands, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(ids):
                continue
            if band is None:
                edge.append((int(bands[0]), int(ids[0])))
            # The run that goes on from the batch before.
            bands = np.concatenate([[band, band], bands]) if band is not None else bands
            ids = np.concatenate([[first, last], ids]) if band is not None else ids
            starts = np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1]]))
            head = np.repeat(ids[starts], np.diff(np.append(starts, len(ids))))
            same = np.concatenate([[False], bands[1:] == bands[:-1]])
            a, b = np.concatenate([head[same], ids[:-1][same[1:]]]), np.concatenate([ids[same], ids[same]])
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.nulls(pairs.shape[1], pa.int64())], names=["a", "b", "band"])
            first, last, band = int(head[-1]), int(ids[-1]), int(bands[-1])
        if band is not None:
            edge.append((band, last))
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for _, i in edge], pa.int64()), pa.nulls(len(edge), pa.int64()), pa.array([k for k, _ in edge], pa.int64())], names=["a", "b", "band"]
        )

    found = rows.orderBy("band", "next", "id").select("band", "id").mapInArrow(pair, "a bigint, b bigint, band bigint")
    found = materialize(found, f"{new_work_dir(texts.sparkSession, 'pairs')}/found")
    # Runs that go on in the next partition: join their ends.
    ends = found.where("b is null").select("band", F.col("a").alias("id"))
    joined = ends.join(ends.groupBy("band").agg(F.min("id").alias("a")), "band").where("id != a").select("a", F.col("id").alias("b"))
    return found.where("b is not null").select("a", "b").unionByName(joined).distinct()


def contested(texts: DataFrame, classes: DataFrame, work: str) -> DataFrame:
    """``id`` of the texts that share a band value with a text of another class."""
    rows = _by_band(texts, classes)
    values = rows.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    values = materialize(values.where("low != high").select("band"), f"{work}/contested-values")
    with may_hold(values, "band") as shared:
        ids = rows.where(shared("band")).join(values, "band", "left_semi").select("id").distinct()
        return materialize(ids, f"{work}/contested")


def _by_band(texts: DataFrame, classes: DataFrame) -> DataFrame:
    return texts.join(classes, "id", "left").select("id", F.coalesce("class_id", "id").alias("class_id"), F.explode("bands").alias("band"))


def fine_sketches(texts: DataFrame) -> DataFrame:
    """``id, bands, sketch`` of texts (``id, bands, text``), with one byte of each of ``FINE_REGISTERS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text"), FINE_BYTES):
                part = batch.slice(a, b - a)
                owner, hashes, weights, _ = shingles(part.column("text"))
                small = (sketch(owner, hashes, weights, b - a, FINE_REGISTERS) & np.uint64(255)).astype(np.uint8)
                drawn = pa.array([x.tobytes() for x in small], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("bands"), drawn], names=["id", "bands", "sketch"])

    return texts.select("id", "bands", "text").mapInArrow(run, "id bigint, bands array<bigint>, sketch binary")


def between_classes(texts: DataFrame, classes: DataFrame, least: float, strongest: bool, work: str, first: float = 0.0) -> DataFrame:
    """Pairs ``a, b`` (a < b) of texts that share a band value but no class, and whose sketches agree enough.

    With ``strongest`` each text is only paired with the one that agrees most with it.
    Of long sketches, only those are compared whole whose first registers agree by ``first``.
    A pair that shares several values is compared and returned for the first of them only.
    Values whose texts are all of one class are left out.  The others are dealt into
    chunks, and each two chunks meet in one block, so no task holds a very frequent value.
    """
    rows = _by_band(texts, classes)
    values = rows.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.ceil(F.count("*") / CHUNK).alias("chunks"))
    values = materialize(values.where("low != high").select("band", "chunks"), f"{work}-values")
    dealt = rows.join(values, "band").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    block = F.least("chunk", "other") * F.col("chunks") + F.greatest("chunk", "other")
    blocks = dealt.select("band", block.alias("block"), "chunk", (F.col("chunk") == F.col("other")).alias("own"), "id", "class_id")
    blocks = blocks.join(texts.select("id", "bands", "sketch"), "id").repartition("band", "block").sortWithinPartitions("band", "block")
    met = blocks.mapInArrow(_meeting(least, strongest, first), "a bigint, b bigint, agree int")
    if strongest:
        met = met.groupBy("a").agg(F.max_by("b", F.struct("agree", "b")).alias("b"))
    met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return met.distinct() if strongest else met


def _meeting(least: float, strongest: bool, first: float):
    """Pairs within each block whose classes differ and whose sketches agree, with the number of equal registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "band", "block"):
            band, block, chunk, ids, group = (batch.column(c).to_numpy() for c in ("band", "block", "chunk", "id", "class_id"))
            own = batch.column("own").to_numpy(zero_copy_only=False)
            drawn = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(len(band), -1)
            head = np.ascontiguousarray(drawn[:, :REGISTERS])
            bands = batch.column("bands").flatten().to_numpy().reshape(len(band), BANDS)
            place = (bands == band[:, None]).argmax(axis=1)  # which of a text's values this is
            starts = np.flatnonzero(np.concatenate([[True], (band[1:] != band[:-1]) | (block[1:] != block[:-1])]))
            sizes = np.diff(np.append(starts, len(band)))
            left = np.repeat(starts + sizes, sizes) - np.arange(len(band))  # rows from here to the block's end
            best, partner = np.zeros(len(band), np.int64), np.zeros(len(band), np.int64)
            # Each row meets the one at every distance that is still in its block.
            for distance in range(1, int(sizes.max())):
                x = np.flatnonzero(left > distance)
                y = x + distance
                apart = (group[x] != group[y]) & (own[x] | (chunk[x] != chunk[y]))
                x, y = x[apart], y[apart]
                if first:
                    maybe = np.count_nonzero(head[x] == head[y], axis=1) >= first * REGISTERS
                    x, y = x[maybe], y[maybe]
                new = (bands[x] == bands[y]).argmax(axis=1) == place[x]
                x, y = x[new], y[new]
                agree = np.count_nonzero(drawn[x] == drawn[y], axis=1)
                good = agree >= least * drawn.shape[1]
                x, y, agree = x[good], y[good], agree[good]
                if not strongest:
                    if len(x):
                        yield _pairs(ids[x], ids[y], agree)
                    continue
                for one, other in ((x, y), (y, x)):
                    more = agree > best[one]
                    best[one[more]], partner[one[more]] = agree[more], other[more]
            if strongest:
                found = np.flatnonzero(best)
                yield _pairs(ids[found], ids[partner[found]], best[found])

    return run


def _pairs(a: np.ndarray, b: np.ndarray, agree: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(agree.astype(np.int32))], names=["a", "b", "agree"])


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose whole texts (``id, text``) are at least that similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Shingles of texts met lately, as a text can be in many pairs.
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        n_held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                a, b = (part.column(c).to_numpy() for c in ("a", "b"))
                if n_held > HELD_SHINGLES:
                    held.clear()
                    n_held = 0
                ids, first = np.unique(np.concatenate([a, b]), return_index=True)
                new = [(int(i), at) for i, at in zip(ids, first) if i not in held]
                if new:
                    both = pa.concat_arrays([part.column("x"), part.column("y")])
                    owner, hashes, weights, _ = shingles(both.take(pa.array([at for _, at in new])))
                    n_held += len(hashes)
                    cut = np.searchsorted(owner, np.arange(len(new) + 1))
                    held.update((i, (hashes[j:k], weights[j:k])) for (i, _), j, k in zip(new, cut[:-1], cut[1:]))
                good = pa.array([similarity(held[i], held[j]) >= least for i, j in zip(a.tolist(), b.tolist())])
                yield pa.RecordBatch.from_arrays([part.column(c).filter(good) for c in ("a", "b")], names=["a", "b"])

    x = texts.select(F.col("id").alias("a"), F.col("text").alias("x"))
    y = texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, text_id`` of every document: its class, and the copy that stands for its exact text.

    Documents of one class are linked by similarities of at least ``least``; a
    class is named after its smallest ``doc_id``, as are exact copies.  A
    document without words (null, empty or signs only) is a class of its own.
    Rows without a ``doc_id`` can't be named and are left out; rows that repeat
    one count as one document, the result has one row for it.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    drawn = materialize(sketches(documents, key, text), f"{work}/sketches")
    by_words = drawn.groupBy("c1", "c2").agg(F.min("id").alias("text_id"))
    one = drawn.join(by_words, ["c1", "c2"]).where("id = text_id").dropDuplicates(["id"]).select("id", "bands", "sketch")
    one = materialize(one, f"{work}/texts")

    alike = SKETCH_SIMILARITY * least / SIMILARITY
    small = one.select("id", "sketch")
    agree = candidates(one).join(small.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a").join(
        small.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b"
    )
    pairs = materialize(agree.mapInArrow(_agreeing(alike), "a bigint, b bigint"), f"{work}/pairs")

    def whole_texts(asked: DataFrame, name: str) -> DataFrame:
        whole = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
        with may_hold(asked, "id") as wanted:
            whole = whole.where(wanted("id")).join(asked, "id", "left_semi").dropDuplicates(["id"])
            return materialize(whole, f"{work}/{name}")

    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    asked = nearest.select(F.col("a").alias("id")).unionByName(nearest.select(F.col("b").alias("id"))).distinct()
    links = materialize(verified(nearest, whole_texts(asked, "nearest-texts"), least), f"{work}/links")
    classes = components(links)

    whole = whole_texts(contested(one, classes, work), "contested-texts")
    fine = materialize(fine_sketches(one.select("id", "bands").join(whole, "id")), f"{work}/fine-sketches")
    n_fine = n_found = fine.count()
    tried = nearest
    for turn, strongest in enumerate((True, True, False)):
        if not n_fine or strongest and n_found * WORTHWHILE < n_fine:
            continue
        met = between_classes(fine, classes, FINE_SIMILARITY * least / SIMILARITY, strongest, f"{work}/{turn}", alike)
        met = materialize(met.join(tried, ["a", "b"], "left_anti"), f"{work}/{turn}-pairs")
        found = materialize(verified(met, whole, least), f"{work}/{turn}-links")
        n_found = found.count()
        if n_found:
            links = links.unionByName(found)
            classes = components(links)
        tried = tried.unionByName(met)

    ids = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id")).distinct()
    texts = drawn.join(by_words, ["c1", "c2"]).groupBy("id").agg(F.min("text_id").alias("text_id"))
    return (
        ids.join(texts, "id", "left")
        .withColumn("text_id", F.coalesce("text_id", "id"))
        .join(classes.select(F.col("id").alias("text_id"), "class_id"), "text_id", "left")
        .select(F.col("id").alias(key), F.coalesce("class_id", "text_id").alias("class_id"), "text_id")
    )


def _agreeing(least: float):
    """Keep pairs whose sketches ``x`` and ``y`` agree in at least that share of registers."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in ("x", "y"))
                good = pa.array((x == y).mean(axis=1) >= least)
                yield pa.RecordBatch.from_arrays([batch.column(c).filter(good) for c in ("a", "b")], names=["a", "b"])

    return keep
