"""The trigram model jobs: counting, staged statistics, scoring and the sorted export.

Plan of ``build_trigram_model``, with exchanges by record, by trigram and by sort range:

1. scan ``gram_lines`` (three columns), drop null lines and non-trigrams, hash
   partition on the record key to drop repeated deliveries, combine map-side
   per trigram and shuffle the partial counts by trigram;
2. write the counts once (Parquet copy for the later steps, TSV export), derive
   the class table (at most about ``sqrt(2N)`` rows per fold) and ``N`` from it;
3. broadcast-join the class table twice onto the counts, score, check that
   every trigram has its four statistics;
4. range-partition and sort by (context, probability desc, w3) and write the
   model's lines, which are numbered as they stand in its files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tristat.operators.counting import class_stats, fold_counts
from tristat.operators.estimation import (
    assemble_stats,
    deleted_estimate,
    fail_if_incomplete,
    tag_stats,
    union_stats,
    wide_stats,
)
from tristat.operators.joins import BROADCAST_MAX_ROWS
from tristat.operators.ordering import lookup_order, number_rows, sort_keys
from tristat.functions.text import context_of, is_trigram, third_piece
from tristat.operators.records import accepted_records, assign_folds
from tristat.sources.tsv import (
    parse_stage_line,
    read_stage,
    read_total,
    tsv_line,
    write_sorted_model,
    write_total,
    write_tsv,
)
from tristat.workspace import materialize, new_work_dir


@dataclass
class CountsStage:
    """Fold counts written once, with their class table and corpus total."""

    counts: DataFrame
    stats: DataFrame
    n: int
    broadcast: bool


def counts_stage(records: DataFrame, work: str) -> CountsStage:
    """Count folded records, write the counts and class table under ``work``."""
    return counts_stage_from_counts(fold_counts(records), work)


def counts_stage_from_counts(counts: DataFrame, work: str) -> CountsStage:
    """Write ``counts`` and its class table under ``work``; read ``N`` off the class table."""
    counts = materialize(counts, f"{work}/counts.parquet")
    stats = materialize(class_stats(counts), f"{work}/stats.parquet")
    summary = stats.agg(
        F.coalesce(F.sum(F.col("r") * F.col("n_r")), F.lit(0)).alias("n"), F.count("*").alias("classes")
    ).first()
    return CountsStage(counts, stats, int(summary["n"]), summary["classes"] <= BROADCAST_MAX_ROWS)


def score_stage(stage: CountsStage, check_complete: bool = True) -> DataFrame:
    """``ngram, r0, r1, nr0, tr01, nr1, tr10, n, probability`` for every counted trigram."""
    hint = F.broadcast if stage.broadcast else None
    wide = wide_stats(stage.counts, stage.stats, hint=hint)
    if check_complete:
        wide = fail_if_incomplete(wide)
    total = stage.counts.sparkSession.createDataFrame([(stage.n,)], "n bigint")
    return deleted_estimate(wide, total)


def positioned_model(model: DataFrame, work: str) -> DataFrame:
    """Model rows cut to three pieces with their global ``position`` in lookup order."""
    keyed = sort_keys(model.select("ngram", "probability"))
    return number_rows(keyed, lookup_order(), f"{work}/sorted.parquet").select(
        "position", "ngram", "context", "w3", "probability"
    )


def write_model(model: DataFrame, out_dir: str, single_file: bool = True) -> DataFrame:
    """Export scored trigrams as TSV in lookup order to ``out_dir/model``; return ``position, line`` of its lines."""
    keyed = sort_keys(model.select("ngram", "probability"))
    return write_sorted_model(keyed, lookup_order(), f"{out_dir}/model", single_file, f"{out_dir}/work/lines.parquet")


def exported_model(lines: DataFrame) -> DataFrame:
    """Exported lines as columns: ``position, ngram, context, w3, probability``.  Printed scores read back exactly."""
    return lines.select("position", *parse_stage_line("line", "model")).select(
        "position", "ngram", context_of("ngram").alias("context"), third_piece("ngram").alias("w3"), "probability"
    )


def count_trigram_folds(gram_lines: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Counting job: write ``counts`` as TSV and ``N.txt`` beside it; return the counts."""
    spark = gram_lines.sparkSession
    stage = counts_stage(accepted_records(gram_lines, seed), f"{out_dir}/work")
    write_tsv(stage.counts, f"{out_dir}/counts", "ngram", "r0", "r1")
    write_total(spark.createDataFrame([(stage.n,)], "n bigint"), f"{out_dir}/N.txt")
    return stage.counts


def build_model_from_folded(folded: DataFrame, out_dir: str, single_file: bool = True) -> DataFrame:
    """Whole job from folded records (``ngram, fold``, one row per record) to the sorted model.

    Writes ``counts`` (TSV), ``N.txt`` (bare decimal) and ``model`` (TSV in
    lookup order, one file unless ``single_file`` is false) under ``out_dir``
    and returns ``position, ngram, context, w3, probability``.
    """
    spark = folded.sparkSession
    work = f"{out_dir}/work"
    stage = counts_stage(folded, work)
    write_tsv(stage.counts, f"{out_dir}/counts", "ngram", "r0", "r1")
    write_total(spark.createDataFrame([(stage.n,)], "n bigint"), f"{out_dir}/N.txt")
    return exported_model(write_model(score_stage(stage), out_dir, single_file))


def build_model(
    ngrams: DataFrame, out_dir: str, id_cols=("shard", "record_id"), seed: int = 42, single_file: bool = True
) -> DataFrame:
    """Whole job over any keyed records (one row per record, an ``ngram`` and id columns).

    Keeps keys of at least three pieces, assigns folds from ``seed`` and the
    ids, and continues as ``build_model_from_folded``.
    """
    kept = ngrams.where(is_trigram("ngram"))
    return build_model_from_folded(assign_folds(kept, seed, id_cols), out_dir, single_file)


def build_trigram_model(
    gram_lines: DataFrame, out_dir: str, seed: int = 42, single_file: bool = True
) -> DataFrame:
    """Whole job: landed records (repeated deliveries counted once) to the sorted model."""
    return build_model_from_folded(accepted_records(gram_lines, seed), out_dir, single_file)


def build_trigram_model_staged(
    gram_lines: DataFrame, out_dir: str, seed: int = 42, single_file: bool = True
) -> DataFrame:
    """The same model through separately saved ``NR`` and ``TR`` tag stages.

    Saves the counts, ``N``, a stage of ``NR0``/``NR1`` rows and a stage of
    ``TR01``/``TR10`` rows as TSV (in ``tags/stage=NR`` and
    ``tags/stage=TR``); reads both back, unions them,
    gathers the four values per trigram (failing on a missing one) and scores
    against the saved ``N``.
    """
    spark = gram_lines.sparkSession
    work = f"{out_dir}/work"
    stage = counts_stage(accepted_records(gram_lines, seed), work)
    write_tsv(stage.counts, f"{out_dir}/counts", "ngram", "r0", "r1")
    write_total(spark.createDataFrame([(stage.n,)], "n bigint"), f"{out_dir}/N.txt")
    hint = F.broadcast if stage.broadcast else None
    tagged = tag_stats(wide_stats(stage.counts, stage.stats, hint=hint))
    # One write for each stage: a single one into both folders would sort every task's rows by folder.
    for name in ("NR", "TR"):
        saved = tagged.where(F.col("tag").startswith(name)).select(tsv_line("ngram", "value", "tag").alias("value"))
        saved.write.mode("errorifexists").text(f"{out_dir}/tags/stage={name}")
    nr = read_stage(spark, f"{out_dir}/tags/stage=NR", "tagged")
    tr = read_stage(spark, f"{out_dir}/tags/stage=TR", "tagged")
    both = union_stats(nr, tr)
    wide = fail_if_incomplete(assemble_stats(both))
    model = deleted_estimate(wide, read_total(spark, f"{out_dir}/N.txt"))
    return exported_model(write_model(model, out_dir, single_file))


def export_counts_tsv(counts: DataFrame, out_dir: str) -> DataFrame:
    """Write counts as headerless TSV (fails if ``out_dir`` exists) and read the lines back."""
    write_tsv(counts, out_dir, "ngram", "r0", "r1")
    return counts.sparkSession.read.option("lineSep", "\n").text(out_dir).withColumnRenamed("value", "line")
