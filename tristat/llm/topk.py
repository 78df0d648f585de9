"""Exact top-k search by inner product, without sorting or moving all scores.

Every query is scored against every vector, but only counts travel.  Each
partition reports a histogram of each query's scores; the bin that holds the
k-th best one is split into finer bins in the next pass, until it is a single
integer: the query's threshold.  A last pass keeps the scores above it and, of
those equal to it, the smallest ids, so a partition returns a few rows for each
query however many scores tie.

Queries are read in blocks of bounded size; each block makes these passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tristat.workspace import new_work_dir

# Queries that share one broadcast, on average.
BLOCK_QUERIES = 2048

# Each pass fixes this many bits of every threshold.
BITS = 8

# Vectors scored at once; with a block of queries this bounds the score matrix.
ROWS = 512

# Components from here on can't be held as 64-bit integers with their products.
LARGEST = 1 << 62

LAST_ID = np.iinfo(np.int64).max


def usable(vectors: DataFrame, vec_id: str, embedding: str, scale: float) -> DataFrame:
    """``id, v``: each vector's components as the integers ``floor(scale * x)``.

    Left out are vectors without an id, null or empty ones, and those with a
    null or non-finite component.  A finite one of ``LARGEST`` or more fails the search.
    """
    scaled = F.transform(F.col(embedding), lambda c: c.cast("double") * F.lit(float(scale)))
    good = F.forall(F.col(embedding), lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    too_large = F.raise_error(F.lit("a component is too large for 64-bit scores; use a smaller scale")).cast("bigint")
    return vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & good).select(
        F.col(vec_id).cast("bigint").alias("id"), F.transform(scaled, lambda c: F.when(F.abs(c) < LARGEST, F.floor(c)).otherwise(too_large)).alias("v")
    )


def by_length(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and integer matrix of the vectors of each length."""
    ids, lengths = np.asarray(ids), np.asarray(vectors.value_lengths())
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    flat = np.asarray(vectors.flatten())
    return {
        n: (ids[lengths == n], flat[starts[lengths == n][:, None] + np.arange(n)]) for n in np.unique(lengths).tolist()
    }


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; through floats where these are exact, which is faster."""
    if float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1] < 1 << 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _scored(batches: Iterator[pa.RecordBatch], queries: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors' length and ids, their scores by query, and which of these count (not a query with itself)."""
    for batch in batches:
        for a in range(0, batch.num_rows, ROWS):
            part = batch.slice(a, ROWS)
            for n, (ids, rows) in by_length(part.column("id"), part.column("v")).items():
                if n in queries:
                    yield n, ids, products(queries[n][1], rows), queries[n][0][:, None] != ids


def _search(vectors: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int, largest: int) -> DataFrame:
    """``query_id, vec_id, score``: the ``k`` best of each query and, for the last score, a few ties more."""
    sc = vectors.sparkSession.sparkContext
    ids = np.concatenate([q[0] for q in queries.values()])
    first = dict(zip(queries, np.cumsum([0, *(len(q[0]) for q in queries.values())]).tolist()))
    bound = largest * max(int(np.abs(q[1]).sum(axis=1).max()) for q in queries.values())
    bits = -(-(bound.bit_length() + 1) // BITS) * BITS
    if bits > 62:
        raise OverflowError("inner products may exceed 64-bit integers; use a smaller scale")
    offset = 1 << (bits - 1)  # makes every score positive
    found = np.zeros(len(ids), np.int64)  # leading bits of each threshold
    need = np.full(len(ids), k, np.int64)  # how many scores are still wanted that start with these bits
    for shift in range(bits - BITS, -1, -BITS):
        state = sc.broadcast((queries, first, found))

        def count(batches: Iterator[pa.RecordBatch], shift=shift, state=state) -> Iterator[pa.RecordBatch]:
            queries, first, found = state.value
            total = np.zeros((len(found), 1 << BITS), np.int64)
            for n, _, scores, counts in _scored(batches, queries):
                lead = (scores + offset) >> shift
                row = np.arange(first[n], first[n] + len(scores))[:, None]
                inside = counts & (lead >> BITS == found[row])
                at = (row << BITS) + (lead & ((1 << BITS) - 1))
                total += np.bincount(at[inside], minlength=total.size).reshape(total.shape)
            q, b = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(b), pa.array(total[q, b])], names=["q", "b", "n"])

        seen = vectors.mapInArrow(count, "q bigint, b bigint, n bigint").groupBy("q", "b").agg(F.sum("n").alias("n")).toArrow()
        histogram = np.zeros((len(ids), 1 << BITS), np.int64)
        histogram[seen["q"].to_numpy(), seen["b"].to_numpy()] = seen["n"].to_numpy()
        reached = np.cumsum(histogram[:, ::-1], axis=1)  # scores in this bin or a higher one
        enough = reached >= need[:, None]
        place = np.where(enough.any(axis=1), enough.argmax(axis=1), (1 << BITS) - 1)  # the lowest bin if there are fewer
        need -= np.where(place > 0, reached[np.arange(len(ids)), place - 1], 0)
        found = (found << BITS) + ((1 << BITS) - 1 - place)

    state = sc.broadcast((queries, first, found - offset, need))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, first, threshold, need = state.value
        most = int(need.max())
        ties = np.full((len(threshold), most), LAST_ID)
        own = np.concatenate([q[0] for q in queries.values()])
        for n, ids, scores, counts in _scored(batches, queries):
            part = slice(first[n], first[n] + len(scores))
            q, v = np.nonzero(counts & (scores > threshold[part, None]))
            yield pa.RecordBatch.from_arrays([pa.array(queries[n][0][q]), pa.array(ids[v]), pa.array(scores[q, v])], names=names)
            equal = np.where(counts & (scores == threshold[part, None]), ids, LAST_ID)
            ties[part] = np.sort(np.concatenate([ties[part], equal], axis=1), axis=1)[:, :most]
        q, v = np.nonzero((ties != LAST_ID) & (np.arange(most) < need[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(ties[q, v]), pa.array(threshold[q])], names=names)

    names = ["query_id", "vec_id", "score"]
    return vectors.mapInArrow(keep, "query_id bigint, vec_id bigint, score bigint")


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    scale: float = 256.0,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)`` and the score is their exact integer inner product.
    Ties go to the smaller id.  A query isn't its own answer: vectors with its
    id are passed over.  Vectors of another length, and those that ``usable``
    leaves out, take no part; a query without any candidate has no rows.  Where
    components are so large that a score might not fit in 64 bits, the search fails.
    """
    spark = vectors.sparkSession
    candidates, asked = usable(vectors, vec_id, embedding, scale), usable(queries, vec_id, embedding, scale)
    asked = asked.dropDuplicates(["id"])
    largest = candidates.agg(F.max(F.array_max(F.transform("v", F.abs)))).first()[0]
    blocks = -(-asked.count() // block_queries) if largest is not None else 0
    work = new_work_dir(spark, "top-k")
    for b in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow().combine_chunks()
        if rows.num_rows:
            block = by_length(rows["id"].combine_chunks(), rows["v"].combine_chunks())
            _search(candidates, block, k, max(1, largest)).write.parquet(f"{work}/block={b}")
    if not blocks:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.parquet(work)
        .withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
