"""Fold counts, the corpus total and count-of-count classes.

``counts`` has one row per trigram with its records in each fold (``r0``,
``r1``).  A *count class* ``(fold, r)`` groups the trigrams seen exactly ``r``
times in a fold; its statistics are ``n_r`` (how many trigrams) and ``t_r``
(their total count in the other fold).  A fold of ``N`` records has at most
about ``sqrt(2N)`` classes, so class tables stay tiny whatever the corpus size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import context_of, third_piece


def fold_counts(folded: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Per trigram, records (or summed weights) in fold 0 and fold 1; zero when none.

    Partial aggregation runs before the shuffle, so a trigram holding a large
    share of all records crosses the network once per map task, not per record.
    """
    w = F.lit(1).cast("bigint") if weight_col is None else F.col(weight_col).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return folded.groupBy("ngram").agg(
        F.sum(F.when(F.col("fold") == 0, w).otherwise(zero)).alias("r0"),
        F.sum(F.when(F.col("fold") == 1, w).otherwise(zero)).alias("r1"),
    )


def corpus_total(counts: DataFrame) -> DataFrame:
    """One row ``n``: all records of both folds; 0 for an empty corpus."""
    return counts.agg(F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("bigint").alias("n"))


def unpivot_folds(counts: DataFrame) -> DataFrame:
    """Two rows per trigram: ``(fold, r, r_other)`` for fold 0 and fold 1."""
    return counts.selectExpr(
        "ngram", "stack(2, 0, r0, r1, 1, r1, r0) AS (fold, r, r_other)"
    ).withColumn("fold", F.col("fold").cast("int"))


def class_stats(counts: DataFrame) -> DataFrame:
    """``n_r`` and ``t_r`` of every count class ``(fold, r)`` in one aggregation."""
    return unpivot_folds(counts).groupBy("fold", "r").agg(
        F.count("*").alias("n_r"), F.sum("r_other").cast("bigint").alias("t_r")
    )


def count_of_counts(counts: DataFrame) -> DataFrame:
    """``n_r``: trigrams seen exactly ``r`` times in each fold, ``r = 0`` included."""
    return unpivot_folds(counts).groupBy("fold", "r").agg(F.count("*").alias("n_r"))


def held_out_totals(counts: DataFrame) -> DataFrame:
    """``t_r``: the other fold's total over the trigrams seen ``r`` times in a fold."""
    return unpivot_folds(counts).groupBy("fold", "r").agg(F.sum("r_other").cast("bigint").alias("t_r"))


def class_members(counts: DataFrame) -> DataFrame:
    """The trigrams of each count class; ``counts`` is already one row per trigram."""
    return unpivot_folds(counts).select("fold", "r", "ngram")


def fold_sizes(counts: DataFrame) -> DataFrame:
    """Records and distinct trigrams per fold, with the fold's share of all records."""
    per_fold = unpivot_folds(counts).groupBy("fold").agg(
        F.sum("r").cast("bigint").alias("records"),
        F.count(F.when(F.col("r") > 0, True)).alias("trigrams"),
    )
    both = per_fold.agg(F.sum("records").alias("all_records"))
    folds = per_fold.sparkSession.createDataFrame([(0,), (1,)], "fold int")
    return (
        folds.join(per_fold, "fold", "left")
        .crossJoin(both)
        .select(
            "fold",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("trigrams", F.lit(0)).cast("bigint").alias("trigrams"),
            (F.coalesce("records", F.lit(0)).cast("double") / F.col("all_records").cast("double")).alias(
                "share"
            ),
        )
    )


def distinct_trigram_count(counts: DataFrame) -> DataFrame:
    """Distinct trigrams overall, per fold and in both folds."""
    return counts.agg(
        F.count("*").alias("v"),
        F.count(F.when(F.col("r0") > 0, True)).alias("v_fold0"),
        F.count(F.when(F.col("r1") > 0, True)).alias("v_fold1"),
        F.count(F.when((F.col("r0") > 0) & (F.col("r1") > 0), True)).alias("v_both"),
    )


def context_stats(records: DataFrame) -> DataFrame:
    """Per two-word context: records, distinct next words and the most frequent next word.

    Records are first reduced to ``(context, w3)`` counts (partial aggregation
    absorbs hot trigrams); the per-context step then sees one row per
    continuation.  The top next word is a ``min`` over ``(-records, w3)``, an
    aggregate that combines map-side.
    """
    pairs = (
        records.select(context_of("ngram").alias("context"), third_piece("ngram").alias("w3"))
        .groupBy("context", "w3")
        .agg(F.count("*").alias("n"))
    )
    return pairs.groupBy("context").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("*").alias("continuations"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("w3").alias("w3")))["w3"].alias("top_w3"),
    )
