"""Approximate statistics for sizing and monitoring.

All of them aggregate with mergeable per-partition state (HyperLogLog++ and
Greenwald-Khanna sketches, map-side partial counts), so no group or sketch ever
needs the raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import context_of, third_piece

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_trigrams(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys (compared by bytes), ``rsd`` relative error."""
    return records.agg(F.approx_count_distinct("ngram", rsd).cast("bigint").alias("v_estimate"))


def heavy_hitter_trigrams(counts: DataFrame, share: float = 0.001) -> DataFrame:
    """Trigrams making up at least ``share`` of all records, with their counts.

    The per-trigram counts come from a map-side-combined aggregation; the
    total is a one-row aggregate joined by broadcast.
    """
    freq = counts.select("ngram", (F.col("r0") + F.col("r1")).alias("f"))
    total = freq.agg(F.sum("f").alias("_n"))
    return (
        freq.crossJoin(F.broadcast(total))
        .where(F.col("f").cast("double") >= F.lit(share) * F.col("_n").cast("double"))
        .select("ngram", F.col("f").cast("bigint").alias("count_estimate"))
    )


def context_continuations(records: DataFrame) -> DataFrame:
    """Distinct next words per context: ``context, c``."""
    pairs = records.select(context_of("ngram").alias("context"), third_piece("ngram").alias("w3")).distinct()
    return pairs.groupBy("context").agg(F.count("*").alias("c"))


def approx_context_quantiles(per_context: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of continuations per context (rank error ``1/accuracy``)."""
    qs = F.percentile_approx("c", QUANTILES, accuracy)
    row = per_context.agg(qs.alias("vals"))
    return row.select(
        F.posexplode("vals").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )
