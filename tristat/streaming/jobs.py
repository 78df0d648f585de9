"""Structured Streaming versions of the landing, counting and lookup jobs.

All jobs share one shape: a file stream source with a declared schema, the
per-record logic as streaming transformations (repeated deliveries dropped by
a keyed, checkpointed ``dropDuplicates``), and a ``foreachBatch`` sink that
commits each micro-batch once under its batch id, and the checkpoint records
which input files and batches are done, so a restarted query neither loses
nor double counts records.  Count tables are kept as per-batch deltas and summed by key when
read (merge on read).

The de-duplication state holds one key per record ever seen.  On a cluster,
use the RocksDB state store provider so that state lives on local disk
rather than in executor heap.

Sinks never overwrite or delete: each micro-batch is written as a fresh
attempt and committed by an append-only marker (``tristat.sources.commits``).
Count tables are compacted every ``COMPACT_EVERY`` batches into a snapshot,
so a read touches one snapshot and a bounded number of deltas.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tristat.functions.text import fold_of, is_trigram, ngram_of
from tristat.operators import counting, landing, lookup, ordering, records, terms
from tristat.plans import model_jobs
from tristat.sources.commits import (
    commit_batch,
    compact,
    create_once,
    list_names,
    read_committed,
    read_merged,
    read_text,
)
from tristat.sources.tables import SCHEMAS
from tristat.workspace import new_work_dir


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``base_dir`` with its declared schema.

    The table is either a folder of Parquet files (new files are picked up as
    they land) or a single ``<name>.parquet`` file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder = f"{base_dir.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def run_batches(stream: DataFrame, out: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``stream`` to the end of its input, handing each micro-batch to ``handle``."""
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _batch(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def drop_redeliveries(rows: DataFrame, keys: list[str], max_delay: str | None = None) -> DataFrame:
    """Keep the first delivery of each key.

    Without ``max_delay`` every key ever seen stays in state (exact whatever
    the delay).  With ``max_delay`` (for example ``"7 days"``) state is
    bounded by a watermark on ``landed_at``: repeated deliveries are exact
    copies, so they share ``landed_at`` and are still recognised, but rows
    landing later than the watermark are dropped -- choose a delay above the
    largest lateness of the source.
    """
    if max_delay is None:
        return rows.dropDuplicates(keys)
    return rows.withWatermark("landed_at", max_delay).dropDuplicatesWithinWatermark(keys)


def accepted_stream(lines: DataFrame, seed: int = 42, max_delay: str | None = None) -> DataFrame:
    """Accepted landed records of a stream, each ``(shard, record_id)`` once, with its fold."""
    keyed = lines.where(F.col("line").isNotNull()).select(
        "shard", "record_id", "landed_at", ngram_of("line").alias("ngram")
    )
    kept = drop_redeliveries(keyed.where(is_trigram("ngram")), records.RECORD_KEY, max_delay)
    return kept.drop("landed_at").withColumn("fold", fold_of(seed, "shard", "record_id"))


# Batches between snapshots of a count table.
COMPACT_EVERY = 10


def _write_delta(table: str, out: str, build: Callable[[DataFrame], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_batch(build(batch), f"{out}/{table}", _batch(batch_id))

    return handle


def _count_table(out: str, build: Callable[[DataFrame], DataFrame], schema: str, keys: list[str], sums: list[str]):
    """A batch handler that commits the batch's count delta and compacts periodically."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit_batch(build(batch), f"{out}/counts/delta", _batch(batch_id))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(spark, f"{out}/counts", _batch(batch_id), schema, keys, sums)

    return handle


def stream_fold_counts(
    spark: SparkSession, base_dir: str, out: str | None = None, max_delay: str | None = None
) -> DataFrame:
    """Per-trigram fold counts kept current while records land."""
    out = out or new_work_dir(spark, "stream-fold-counts")
    stream = accepted_stream(stream_table(spark, base_dir, "gram_lines"), max_delay=max_delay)
    schema, keys, sums = "ngram string, r0 bigint, r1 bigint", ["ngram"], ["r0", "r1"]
    run_batches(stream, out, _count_table(out, counting.fold_counts, schema, keys, sums))
    return read_merged(spark, f"{out}/counts", schema, keys, sums)


def stream_corpus_total(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Running corpus total and fold sizes over landing records."""
    out = out or new_work_dir(spark, "stream-total")

    def sizes(batch: DataFrame) -> DataFrame:
        return batch.agg(
            F.count("*").alias("n"),
            F.count(F.when(F.col("fold") == 0, True)).alias("n0"),
            F.count(F.when(F.col("fold") == 1, True)).alias("n1"),
        )

    schema, sums = "n bigint, n0 bigint, n1 bigint", ["n", "n0", "n1"]
    run_batches(accepted_stream(stream_table(spark, base_dir, "gram_lines")), out, _count_table(out, sizes, schema, [], sums))
    return read_merged(spark, f"{out}/counts", schema, [], sums)


def stream_trigram_model(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Republish the whole sorted model after every batch of landing records.

    Each batch commits its count delta, rebuilds the model from all committed
    deltas into a new version folder and then adds a pointer to it, so readers
    always see a complete model.
    """
    out = out or new_work_dir(spark, "stream-model")

    def handle(batch: DataFrame, batch_id: int) -> None:
        schema, keys, sums = "ngram string, r0 bigint, r1 bigint", ["ngram"], ["r0", "r1"]
        commit_batch(counting.fold_counts(batch), f"{out}/counts/delta", _batch(batch_id))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(spark, f"{out}/counts", _batch(batch_id), schema, keys, sums)
        counts = read_merged(spark, f"{out}/counts", schema, keys, sums)
        version = f"{out}/models/v={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        stage = model_jobs.counts_stage_from_counts(counts, version)
        model = model_jobs.positioned_model(model_jobs.score_stage(stage), version)
        model.write.mode("errorifexists").parquet(f"{version}/model.parquet")
        create_once(spark, f"{out}/published/{_batch(batch_id)}", f"{version}/model.parquet")

    run_batches(accepted_stream(stream_table(spark, base_dir, "gram_lines")), out, handle)
    current = published(spark, f"{out}/published")
    if current is None:
        return spark.createDataFrame([], "position bigint, ngram string, context string, w3 string, probability double")
    return spark.read.parquet(current)


def published(spark: SparkSession, folder: str) -> str | None:
    """The model named by the newest publication in ``folder``, or None before the first.

    Each batch adds one pointer file, created atomically and never replaced;
    readers take the newest, so they always see a complete model.
    """
    names = [n for n in list_names(spark, folder) if n.startswith("batch=")]
    return read_text(spark, f"{folder}/{names[-1]}") if names else None


def stream_term_counts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Running normalized comma-term counts over arriving text lines (each line once)."""
    out = out or new_work_dir(spark, "stream-terms")
    lines = stream_table(spark, base_dir, "term_lines").dropDuplicates(["line_no"])
    schema, keys, sums = "term string, n bigint", ["term"], ["n"]
    run_batches(lines, out, _count_table(out, terms.term_counts, schema, keys, sums))
    return read_merged(spark, f"{out}/counts", schema, keys, sums)


def stream_quarantine(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Rejected records routed to a quarantine table as they land, once per record."""
    out = out or new_work_dir(spark, "stream-quarantine")
    lines = stream_table(spark, base_dir, "gram_lines")
    reason = F.when(F.col("line").isNull(), F.lit("null_line")).when(~is_trigram(ngram_of("line")), F.lit("short_ngram"))
    bad = (
        lines.select("shard", "record_id", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(records.RECORD_KEY)
    )
    run_batches(bad, out, _write_delta("quarantine", out, lambda b: b))
    return read_committed(spark, f"{out}/quarantine", "shard string, record_id bigint, line string, reason string")


def stream_next_word_answers(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Answer lookup requests as they arrive against the (static) corpus model."""
    out = out or new_work_dir(spark, "stream-answers")
    gram_lines = spark.read.schema(SCHEMAS["gram_lines"]).parquet(f"{base_dir.rstrip('/')}/gram_lines.parquet")
    model_dir = f"{out}/model-{uuid.uuid4().hex[:12]}"
    stage = model_jobs.counts_stage(records.accepted_records(gram_lines, 42), model_dir)
    pairs = ordering.best_per_pair(ordering.sort_keys(model_jobs.score_stage(stage)))
    ranked = ordering.rank_in_context(pairs, model_dir, ties_share_rank=False)
    ranked.write.mode("errorifexists").parquet(f"{model_dir}/ranked.parquet")
    ranked = spark.read.parquet(f"{model_dir}/ranked.parquet")

    def answer(batch: DataFrame, batch_id: int) -> None:
        commit_batch(lookup.answer_requests(batch, ranked), f"{out}/answers", _batch(batch_id))

    run_batches(stream_table(spark, base_dir, "lookup_requests"), out, answer)
    return read_committed(spark, f"{out}/answers", "request_id bigint, rank int, w3 string, probability double")


def hourly_landing(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Rows, records and late rows per shard and hour over the landing stream.

    The stream lands every row (copies included) in a raw table; the hourly
    report is recomputed over everything landed so far, so late rows always count.
    """
    out = out or new_work_dir(spark, "hourly-landing")
    rows = stream_table(spark, base_dir, "gram_lines").select("shard", "record_id", "landed_at")
    run_batches(rows, out, _write_delta("landed", out, lambda b: b))
    landed = read_committed(spark, f"{out}/landed", "shard string, record_id bigint, landed_at timestamp")
    return landing.hourly_landing(landed, f"{out}/report-{uuid.uuid4().hex[:12]}")
