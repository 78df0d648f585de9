"""Fold counts kept current by merging what has landed since the last run.

The stored table is a folder of committed runs.  Each holds the records it
counted and its count delta per trigram and UTC landing day; current counts are
the sum of all deltas (merge on read).  A run takes every accepted record that
isn't stored yet, whatever its day, so records that land late, or after a run
in the middle of a day, are counted by the next one.  Runs commit through
append-only markers (see ``tristat.sources.commits``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tristat.functions.text import utc_day
from tristat.operators.records import RECORD_KEY, accepted_records
from tristat.sources.commits import commit_batch, committed, read_committed

RECORDS_SCHEMA = "shard string, record_id bigint, ngram string, fold int, day date"
COUNTS_SCHEMA = "ngram string, day date, r0 bigint, r1 bigint"


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts over all committed runs, with the latest landing day that changed each trigram."""
    return read_committed(spark, f"{table_dir}/delta", COUNTS_SCHEMA).groupBy("ngram").agg(
        F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1"), F.max("day").alias("last_day")
    )


def merge_landed(gram_lines: DataFrame, table_dir: str, seed: int = 42) -> DataFrame:
    """Count every accepted record of ``gram_lines`` that ``table_dir`` hasn't counted; return the current counts.

    A run that stopped between its two commits is completed first, from the
    records it had stored.
    """
    spark = gram_lines.sparkSession
    stored = committed(spark, f"{table_dir}/records")
    landed = accepted_records(gram_lines, seed, extra_cols=("landed_at",))
    pending = landed.select(*RECORD_KEY, "ngram", "fold", utc_day("landed_at").alias("day"))
    if stored:
        pending = pending.join(read_committed(spark, f"{table_dir}/records", RECORDS_SCHEMA), RECORD_KEY, "left_anti")
    run = f"run={len(stored):012d}"
    stored[run] = commit_batch(pending, f"{table_dir}/records", run)
    counted = committed(spark, f"{table_dir}/delta")
    for name in sorted(stored.keys() - counted.keys()):
        delta = spark.read.schema(RECORDS_SCHEMA).parquet(stored[name]).groupBy("ngram", "day").agg(
            F.sum(1 - F.col("fold")).cast("bigint").alias("r0"), F.sum("fold").cast("bigint").alias("r1")
        )
        commit_batch(delta, f"{table_dir}/delta", name)
    return current_counts(spark, table_dir)
