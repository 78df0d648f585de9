"""Landed n-gram records: keys, acceptance, folds, copies and rejects.

A landed record is named by ``(shard, record_id)``; repeated deliveries are
exact copies of the row.  The counting job keeps a record when the text before
its first tab splits into at least three single-space pieces (trailing empty
pieces dropped) and puts it into one of two folds by hashing a seed with the
record's ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import fold_of, is_trigram, ngram_of, piece_count, strict_long

RECORD_KEY = ["shard", "record_id"]


def extract_ngrams(lines: DataFrame) -> DataFrame:
    """Key of every raw record (copies included): the text before its first tab, verbatim."""
    return lines.where(F.col("line").isNotNull()).select(
        "shard", "record_id", ngram_of("line").alias("ngram")
    )


def accepted_keys(lines: DataFrame) -> DataFrame:
    """Keys of accepted records, copies included, for results that copies don't change."""
    return extract_ngrams(lines).where(is_trigram("ngram"))


def filter_trigrams(ngrams: DataFrame) -> DataFrame:
    """Keep keys of at least three single-space pieces and report the piece count."""
    return ngrams.withColumn("n_tokens", piece_count("ngram")).where(F.col("n_tokens") >= 3)


def dedupe_records(lines: DataFrame) -> DataFrame:
    """One row per ``(shard, record_id)``.

    Repeated deliveries are exact copies, so a ``distinct`` over the carried
    columns keeps exactly one row per record.  It runs as a hash aggregate
    keyed on those columns (``dropDuplicates`` on the key alone would need a
    sort-based ``first``), and any hash partitioning on the record key already
    satisfies it, so it spreads evenly whatever the trigram frequencies are.
    """
    return lines.distinct()


def assign_folds(records: DataFrame, seed=42, id_cols=("shard", "record_id")) -> DataFrame:
    """Add ``fold``: 1 when md5 of ``seed:ids`` starts with hex 8-f, else 0.

    Without id columns the fold is a seeded coin flip (``rand(seed)``), which
    repeats only for the same input partitioning and row order.
    """
    if not id_cols:
        return records.withColumn("fold", (F.rand(seed) * 2).cast("int"))
    return records.withColumn("fold", fold_of(seed, *id_cols))


def accepted_records(gram_lines: DataFrame, seed=42, extra_cols: tuple[str | Column, ...] = ()) -> DataFrame:
    """Distinct accepted records with their key and fold: ``shard, record_id, ngram, fold``.

    Nulls and non-trigrams are filtered before the de-duplication shuffle so
    only accepted keys cross the network; the fold hash runs once per record.
    """
    keyed = gram_lines.where(F.col("line").isNotNull()).select(
        "shard", "record_id", ngram_of("line").alias("ngram"), *extra_cols
    )
    kept = keyed.where(is_trigram("ngram"))
    distinct = dedupe_records(kept)
    if seed is None:
        return distinct
    return assign_folds(distinct, seed)


def ingest_records(gram_lines: DataFrame) -> DataFrame:
    """Typed landed records, one per ``(shard, record_id)``.

    Fields two to five become ``year``, ``match_count``, ``page_count`` and
    ``volume_count`` when they are a sign and ASCII digits (null otherwise);
    ``extra_fields`` counts fields after the fifth.
    """
    fields = F.split(F.col("line"), "\t")
    n_fields = F.size(fields)
    out = dedupe_records(gram_lines).select(
        "shard",
        "record_id",
        ngram_of("line").alias("ngram"),
        strict_long(F.get(fields, 1)).alias("year"),
        strict_long(F.get(fields, 2)).alias("match_count"),
        strict_long(F.get(fields, 3)).alias("page_count"),
        strict_long(F.get(fields, 4)).alias("volume_count"),
        F.when(F.col("line").isNull(), F.lit(0))
        .otherwise(F.greatest(n_fields - 5, F.lit(0)))
        .cast("int")
        .alias("extra_fields"),
        F.coalesce(is_trigram(ngram_of("line")), F.lit(False)).alias("is_trigram"),
        "landed_at",
    )
    return out


def quarantine_records(gram_lines: DataFrame) -> DataFrame:
    """Distinct records the counting job rejects, with ``reason`` and the raw line."""
    reason = F.when(F.col("line").isNull(), F.lit("null_line")).when(
        ~is_trigram(ngram_of("line")), F.lit("short_ngram")
    )
    rejected = gram_lines.select("shard", "record_id", "line").where(reason.isNotNull())
    return dedupe_records(rejected).select("shard", "record_id", "line", reason.alias("reason"))


def ingest_report(gram_lines: DataFrame) -> DataFrame:
    """Per shard: rows, distinct records, repeats, accepted and rejected records, landing span.

    Two aggregations: one per record (hash partitioned on the record key, so a
    large shard spreads over many tasks), then a small one per shard.
    """
    per_record = gram_lines.groupBy("shard", "record_id").agg(
        F.count("*").alias("copies"),
        F.max(F.coalesce(is_trigram(ngram_of("line")), F.lit(False)).cast("int")).alias("ok"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return (
        per_record.groupBy("shard")
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("records"),
            F.sum("ok").alias("accepted"),
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
        )
        .select(
            "shard",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("records").cast("bigint").alias("records"),
            (F.col("rows") - F.col("records")).cast("bigint").alias("repeats"),
            F.col("accepted").cast("bigint").alias("accepted"),
            (F.col("records") - F.col("accepted")).cast("bigint").alias("rejected"),
            "first_landed",
            "last_landed",
        )
    )
