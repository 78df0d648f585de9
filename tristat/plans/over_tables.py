"""Query functions over a folder of Parquet tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs with
their declared schemas and returns the result as a DataFrame.  Jobs that
write stages (counts, totals, tag stages, sorted exports, quarantine and
typed-record tables) write them into a fresh folder under the session's
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tristat.functions.text import context_of, hash_bucket, strict_long
from tristat.operators import (
    backoff,
    counting,
    documents,
    estimation,
    evaluation,
    interpolation,
    lookup,
    misprints,
    ordering,
    phrases,
    records,
    runs,
    sketches,
    terms,
    usage,
)
from tristat.operators.joins import broadcast_checked
from tristat.plans import model_jobs, saved_jobs
from tristat.sources import tsv
from tristat.sources.tables import read_table
from tristat.workspace import materialize, new_work_dir


def _gram_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gram_lines")


def _accepted(spark: SparkSession, base_dir: str, seed=42) -> DataFrame:
    return records.accepted_records(_gram_lines(spark, base_dir), seed)


def _counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counting.fold_counts(_accepted(spark, base_dir))


def _stage(spark: SparkSession, base_dir: str, job: str) -> tuple[model_jobs.CountsStage, str]:
    work = new_work_dir(spark, job)
    return model_jobs.counts_stage(_accepted(spark, base_dir), work), work


def _model(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, str]:
    """Scored trigrams (full keys) of the corpus model, and the job's work folder."""
    stage, work = _stage(spark, base_dir, job)
    return model_jobs.score_stage(stage), work


# ---------------------------------------------------------------- records


def extract_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key of every landed row (copies included): text before the first tab."""
    return records.extract_ngrams(_gram_lines(spark, base_dir))


def filter_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows whose key has at least three single-space pieces, with the piece count."""
    return records.filter_trigrams(records.extract_ngrams(_gram_lines(spark, base_dir)))


def assign_folds(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Distinct accepted records with their fold under ``seed``."""
    return _accepted(spark, base_dir, seed).select("shard", "record_id", "ngram", "fold")


def dedupe_gram_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landed record, repeated deliveries removed."""
    return records.dedupe_records(_gram_lines(spark, base_dir)).select("shard", "record_id", "line", "landed_at")


def ingest_gram_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed landed records, written as a Parquet table and read back."""
    typed = records.ingest_records(_gram_lines(spark, base_dir))
    return materialize(typed, f"{new_work_dir(spark, 'ingest')}/records.parquet")


def quarantine_gram_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records with their reason, written to a quarantine table and read back."""
    bad = records.quarantine_records(_gram_lines(spark, base_dir))
    return materialize(bad, f"{new_work_dir(spark, 'quarantine')}/quarantine.parquet")


def ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shard landing report: rows, records, repeats, accepted, rejected, landing span."""
    return records.ingest_report(_gram_lines(spark, base_dir))


# ---------------------------------------------------------------- counting


def fold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trigram, its distinct accepted records in fold 0 and fold 1."""
    return _counts(spark, base_dir)


def weighted_fold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold counts weighted by each record's match count (records with an unreadable count drop)."""
    weight = strict_long(F.get(F.split("line", "\t"), 2)).alias("weight")
    recs = records.accepted_records(_gram_lines(spark, base_dir), 42, extra_cols=(weight,))
    counts = counting.fold_counts(recs.where(F.col("weight").isNotNull()), weight_col="weight")
    return counts.withColumn("n", F.col("r0") + F.col("r1"))


def corpus_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus size N; also stored as bare decimal digits beside the run."""
    accepted = records.accepted_keys(_gram_lines(spark, base_dir)).select(*records.RECORD_KEY)
    total = records.dedupe_records(accepted).agg(F.count("*").alias("n"))
    n = tsv.write_total(total, f"{new_work_dir(spark, 'corpus-total')}/N.txt")
    return spark.createDataFrame([(n,)], "n bigint")


def count_trigram_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counting job: counts TSV and N written beside it; returns the counts."""
    return model_jobs.count_trigram_folds(_gram_lines(spark, base_dir), new_work_dir(spark, "count-folds"))


def export_counts_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts written as headerless TSV and read back as lines."""
    out = f"{new_work_dir(spark, 'export-counts')}/counts"
    return model_jobs.export_counts_tsv(_counts(spark, base_dir), out)


def fold_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, distinct trigrams and share of records per fold."""
    return counting.fold_sizes(_counts(spark, base_dir))


def distinct_trigram_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trigrams overall, per fold and in both folds."""
    return counting.distinct_trigram_count(_counts(spark, base_dir))


def sampled_fold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold counts over the reproducible one-in-sixteen record sample."""
    recs = _accepted(spark, base_dir).where(hash_bucket("sample", "shard", "record_id") == "0")
    return counting.fold_counts(recs)


def unpivot_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two rows per trigram, one per fold, with its own and the other fold's count."""
    return counting.unpivot_folds(_counts(spark, base_dir))


def count_of_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """n_r of every count class."""
    return counting.count_of_counts(_counts(spark, base_dir))


def held_out_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """t_r of every count class."""
    return counting.held_out_totals(_counts(spark, base_dir))


def class_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """n_r and t_r of every count class in one aggregation."""
    return counting.class_stats(_counts(spark, base_dir))


def class_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trigrams of every count class."""
    return counting.class_members(_counts(spark, base_dir))


def context_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per context: records, distinct next words and the most frequent next word."""
    return counting.context_stats(_accepted(spark, base_dir, seed=None))


def context_shard_plan(spark: SparkSession, base_dir: str, capacity: int = 1000) -> DataFrame:
    """Contexts assigned, in byte order, to lookup shards of about ``capacity`` continuations."""
    per_context = counting.context_stats(_accepted(spark, base_dir, seed=None))
    return lookup.context_shard_plan(per_context, capacity, new_work_dir(spark, "shard-plan"))


# ---------------------------------------------------------------- sketches


def approx_distinct_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct accepted trigrams."""
    return sketches.approx_distinct_trigrams(records.accepted_keys(_gram_lines(spark, base_dir)))


def heavy_hitter_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trigrams holding at least 0.1% of accepted records."""
    return sketches.heavy_hitter_trigrams(_counts(spark, base_dir))


def approx_context_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of distinct next words per context."""
    per_ctx = sketches.context_continuations(records.accepted_keys(_gram_lines(spark, base_dir)))
    return sketches.approx_context_quantiles(per_ctx)


# ---------------------------------------------------------------- estimation and model


def tag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four tagged class statistics per trigram."""
    stage, _ = _stage(spark, base_dir, "tag-stats")
    hint = F.broadcast if stage.broadcast else None
    wide = estimation.wide_stats(stage.counts, stage.stats, hint=hint)
    return estimation.tag_stats(wide).select("ngram", "tag", "value")


def deleted_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deleted-estimation score of every accepted trigram (full keys)."""
    model, _ = _model(spark, base_dir, "deleted-estimate")
    return model.select("ngram", "probability")


def sort_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus model cut to three pieces, numbered in lookup order."""
    model, work = _model(spark, base_dir, "sort-model")
    return model_jobs.positioned_model(model, work)


def model_row_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model row with its rank inside its context and the context's size."""
    model, work = _model(spark, base_dir, "row-rank")
    ranked = ordering.rank_in_context(ordering.sort_keys(model), work)
    return ranked.select("ngram", "context", "w3", "probability", "rank", "n_in_context")


def context_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most probable next words of every context."""
    model, _ = _model(spark, base_dir, "top-k")
    return lookup.context_top_k(ordering.sort_keys(model), 3)


def normalized_next_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model scores rescaled to sum to one within each context."""
    model, _ = _model(spark, base_dir, "normalized")
    return lookup.normalized_next_word(ordering.sort_keys(model))


def next_word_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per context: continuations, next-word entropy in bits and the top conditional probability."""
    model, _ = _model(spark, base_dir, "entropy")
    return lookup.next_word_entropy(ordering.sort_keys(model))


def next_word_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to every lookup request: its k best next words."""
    model, _ = _model(spark, base_dir, "lookup")
    return lookup.next_word_lookup(read_table(spark, base_dir, "lookup_requests"), ordering.sort_keys(model))


def lookup_request_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: requests, requests with a known context, null contexts, most asked context."""
    # The model has exactly the contexts of the accepted records.
    keys = records.accepted_keys(_gram_lines(spark, base_dir))
    contexts = keys.select(context_of("ngram").alias("context"))
    return lookup.lookup_request_stats(read_table(spark, base_dir, "lookup_requests"), contexts)


def write_sorted_model(spark: SparkSession, base_dir: str, single_file: bool = False) -> DataFrame:
    """The sorted model written as TSV part files, or as one; ``position, line`` in file order."""
    model, work = _model(spark, base_dir, "write-sorted")
    return model_jobs.write_model(model, work, single_file)


def build_trigram_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job from landed records to the sorted model file."""
    return model_jobs.build_trigram_model(_gram_lines(spark, base_dir), new_work_dir(spark, "build-model"))


def build_trigram_model_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same model through saved, unioned and re-joined tag stages."""
    return model_jobs.build_trigram_model_staged(
        _gram_lines(spark, base_dir), new_work_dir(spark, "build-model-staged")
    )


# ---------------------------------------------------------------- evaluation


def multi_seed_model(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Mean, min, max and spread of each trigram's score over k fold splits."""
    recs = _accepted(spark, base_dir, seed=None)
    work = new_work_dir(spark, "multi-seed")
    seeds = list(range(1, k + 1))
    wide = materialize(evaluation.multi_seed_counts(recs, seeds), f"{work}/counts.parquet")
    stats = materialize(evaluation.multi_seed_class_stats(wide, seeds), f"{work}/stats.parquet")
    return evaluation.multi_seed_model(wide, stats, seeds)


def _train_test(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    recs = _accepted(spark, base_dir, seed=None)
    work = new_work_dir(spark, job)
    recs = materialize(recs.withColumn("test", evaluation.is_test_record()), f"{work}/records.parquet")
    train = records.assign_folds(recs.where(~F.col("test")), 42)
    stage = model_jobs.counts_stage(train, work)
    return model_jobs.score_stage(stage), recs.where("test")


def next_word_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-next-word accuracy on one eighth of records held out from training."""
    model, tests = _train_test(spark, base_dir, "accuracy")
    return evaluation.next_word_accuracy(tests, model)


def held_out_log_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean log2 score of held-out records under the model trained on the rest."""
    model, tests = _train_test(spark, base_dir, "log-likelihood")
    return evaluation.held_out_log_likelihood(tests, model)


def smoothing_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted and observed shares of held-out records, by how often a trigram was seen in training."""
    model, tests = _train_test(spark, base_dir, "calibration")
    return evaluation.smoothing_calibration(tests, model)


def perplexity_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out perplexity of every landed shard under one model of all shards."""
    model, tests = _train_test(spark, base_dir, "source-perplexity")
    found = evaluation.perplexity_by_group(tests, model, "shard")
    shards = _gram_lines(spark, base_dir).select("shard").distinct()
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("test_records", "scored")]
    return shards.join(found, "shard", "left").select("shard", *counts, "mean_log2_p", "perplexity")


# ---------------------------------------------------------------- language models


def complete_phrases(spark: SparkSession, base_dir: str, words: int = 5) -> DataFrame:
    """Every requested context continued by up to ``words`` most probable next words."""
    model, _ = _model(spark, base_dir, "phrases")
    return phrases.complete_phrases(read_table(spark, base_dir, "lookup_requests"), ordering.sort_keys(model), words)


def interpolated_next_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to every request from mixed trigram, pair and word shares, weighted by held-out records."""
    work = new_work_dir(spark, "interpolation")
    recs = _accepted(spark, base_dir, seed=None).withColumn("test", evaluation.is_test_record())
    recs = materialize(recs, f"{work}/records.parquet")
    shares = interpolation.word_shares(recs.where(~F.col("test")), work)
    held_out = materialize(interpolation.held_out_shares(recs.where("test"), shares), f"{work}/held-out")
    weights = interpolation.learn_weights(held_out)
    return interpolation.interpolated_next_word(read_table(spark, base_dir, "lookup_requests"), shares, weights)


def _backoff_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return backoff.backoff_model(_accepted(spark, base_dir, seed=None), new_work_dir(spark, "backoff"))


def backoff_language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities of words after two words, one word and none, with what each context leaves to shorter ones."""
    return _backoff_model(spark, base_dir).drop("shorter", "leads")


def score_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable the landed records make every text line."""
    lines = read_table(spark, base_dir, "term_lines").select("line_no", "line")
    return backoff.score_lines(lines, _backoff_model(spark, base_dir), new_work_dir(spark, "line-scores"))


# ---------------------------------------------------------------- usage


def _with_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    fields = (usage.count_field("line", 1).alias("year"), usage.count_field("line", 2).alias("matches"))
    return records.accepted_records(_gram_lines(spark, base_dir), None, extra_cols=fields)


def usage_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every trigram in each decade, and their share of the decade."""
    return usage.usage_by_decade(_with_matches(spark, base_dir))


def find_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word pairs that stand side by side far more often than their words' frequencies explain."""
    return usage.collocations(_with_matches(spark, base_dir))


def find_misprints(spark: SparkSession, base_dir: str, ratio: int = 10) -> DataFrame:
    """Landed n-grams that are one character off a trigram with at least ``ratio`` times their records."""
    keys = records.dedupe_records(records.extract_ngrams(_gram_lines(spark, base_dir)))
    counts = materialize(keys.groupBy("ngram").agg(F.count("*").alias("records")), f"{new_work_dir(spark, 'misprints')}/counts")
    return misprints.find_misprints(counts, ratio)


# ---------------------------------------------------------------- tokens


def record_field_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tail-token counts of distinct landed records."""
    lines = _gram_lines(spark, base_dir).where(F.col("line").isNotNull()).select("shard", "record_id", "line")
    return terms.record_field_tokens(records.dedupe_records(lines))


def _gram_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _gram_lines(spark, base_dir).where(F.col("line").isNotNull())
    return terms.with_initial(terms.tail_token_counts(lines))


def tail_token_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tail-token counts of all landed rows, written as one folder per first character."""
    freqs = materialize(_gram_token_counts(spark, base_dir), f"{new_work_dir(spark, 'tail-tokens')}/freqs.parquet")
    tsv.write_by_initial(freqs, f"{new_work_dir(spark, 'tail-tokens')}/by_initial")
    return freqs.select("term", "n", "initial")


def write_by_initial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts sharded by first character with each term's position in its shard."""
    work = new_work_dir(spark, "by-initial")
    freqs = materialize(_gram_token_counts(spark, base_dir), f"{work}/freqs.parquet")
    tsv.write_by_initial(freqs, f"{work}/by_initial")
    ranked = saved_jobs.positions_within(freqs, "initial", [F.col("term").asc()], f"{work}/sorted.parquet")
    return ranked.select("initial", "position", "term", "n")


def explode_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized comma-separated terms of every text line, with their place."""
    return terms.explode_terms(read_table(spark, base_dir, "term_lines"))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of normalized comma-separated terms over all text lines."""
    return terms.term_counts(read_table(spark, base_dir, "term_lines"))


def comma_term_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term count job: counts written as headerless TSV ``term, n``."""
    counts = materialize(
        terms.term_counts(read_table(spark, base_dir, "term_lines")),
        f"{new_work_dir(spark, 'term-count')}/counts.parquet",
    )
    tsv.write_tsv(counts, f"{new_work_dir(spark, 'term-count')}/tsv", "term", "n")
    return counts


def term_counts_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file, term counts and each term's share of the file's pieces."""
    return terms.term_counts_by_source(read_table(spark, base_dir, "term_lines"))


def explode_tail_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace tokens of every text line after its first, with their place."""
    return terms.explode_tail_tokens(read_table(spark, base_dir, "term_lines"))


def tail_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of whitespace tokens that are not first on their line."""
    return terms.tail_token_counts(read_table(spark, base_dir, "term_lines"))


# ---------------------------------------------------------------- documents


def trigrams_from_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every three-token window of every document with its position."""
    return documents.trigrams_from_documents(read_table(spark, base_dir, "documents"))


def document_trigram_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deleted-estimation next-word model of the documents, ranked within each context."""
    work = new_work_dir(spark, "document-model")
    grams = documents.trigrams_from_documents(documents.in_small_parts(read_table(spark, base_dir, "documents")))
    folded = records.assign_folds(grams, 42, id_cols=("doc_id", "pos"))
    stage = model_jobs.counts_stage(folded, work)
    model = ordering.split_context(model_jobs.score_stage(stage).select("ngram", "probability")).drop("ngram")
    ranked = ordering.rank_in_context(model, work, ties_share_rank=False)
    # Words hold no spaces, so the trigram is put together again after the shuffle.
    return ranked.select(F.concat_ws(" ", "context", "w3").alias("ngram"), "context", "w3", "probability", "rank")


def held_out_perplexity_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document language: held-out windows, windows the model scores and their perplexity.

    One eighth of the windows (md5 of ``test:doc_id:pos`` starting with hex 0
    or 1) is held out; the deleted-estimation model (seed-42 folds) is trained
    on the rest.  Windows take many times the documents' size, so they are made
    for each use and not saved.
    """
    work = new_work_dir(spark, "perplexity")
    docs = read_table(spark, base_dir, "documents")
    grams = documents.trigrams_from_documents(docs, carry=("lang",))
    test = hash_bucket("test", "doc_id", "pos").isin("0", "1")
    grams = grams.withColumn("test", test)
    train = records.assign_folds(grams.where(~F.col("test")), 42, id_cols=("doc_id", "pos"))
    model = model_jobs.score_stage(model_jobs.counts_stage(train, work))
    return evaluation.perplexity_by_group(grams.where("test"), model, "lang")


def document_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comma-separated term counts over every line of the documents."""
    return terms.term_counts(documents.document_lines(read_table(spark, base_dir, "documents")))


def document_tail_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of non-first whitespace tokens over every line of the documents."""
    return terms.tail_token_counts(documents.document_lines(read_table(spark, base_dir, "documents")))


# ---------------------------------------------------------------- saved runs


def read_saved_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed counts lines of readable runs; failed runs are written to a report."""
    parsed = runs.parse_counts(read_table(spark, base_dir, "saved_counts"))
    status = materialize(runs.run_status(parsed), f"{new_work_dir(spark, 'read-counts')}/run_status.parquet")
    return runs.readable_lines(parsed, status).select("run_id", "file", "line_no", "ngram", "r0", "r1")


def read_saved_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed tagged lines of readable runs; failed runs are written to a report."""
    parsed = runs.parse_tags(read_table(spark, base_dir, "saved_tags"))
    status = materialize(runs.run_status(parsed), f"{new_work_dir(spark, 'read-tags')}/run_status.parquet")
    return runs.readable_lines(parsed, status).select("run_id", "file", "line_no", "ngram", "value", "tag")


def read_saved_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed score lines of readable runs; failed runs are written to a report."""
    parsed = runs.parse_scores(read_table(spark, base_dir, "saved_scores"))
    status = materialize(runs.run_status(parsed), f"{new_work_dir(spark, 'read-scores')}/run_status.parquet")
    return runs.readable_lines(parsed, status).select("run_id", "file", "line_no", "ngram", "probability")


def read_saved_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's saved total N and whether it is readable."""
    return runs.parse_totals(read_table(spark, base_dir, "saved_totals"))


def validate_saved_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health report per run and stage: lines, bad lines, repeated lines, usable total."""
    stages = [
        runs.parse_counts(read_table(spark, base_dir, "saved_counts")).select("run_id", "line", "ok", F.lit("counts").alias("stage")),
        runs.parse_tags(read_table(spark, base_dir, "saved_tags")).select("run_id", "line", "ok", F.lit("tags").alias("stage")),
        runs.parse_scores(read_table(spark, base_dir, "saved_scores")).select("run_id", "line", "ok", F.lit("scores").alias("stage")),
    ]
    lines = stages[0].unionByName(stages[1]).unionByName(stages[2])
    per_text = lines.groupBy("run_id", "stage", "line").agg(
        F.count("*").alias("copies"), F.count(F.when(~F.col("ok"), True)).alias("bad")
    )
    per_stage = per_text.groupBy("run_id", "stage").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.sum("bad").cast("bigint").alias("bad_lines"),
        (F.sum("copies") - F.count("*")).cast("bigint").alias("repeated_lines"),
    )
    totals = (
        read_table(spark, base_dir, "saved_totals")
        .where(tsv.total_digits("text"))
        .select("run_id", F.lit(True).alias("has_total"))
    )
    return (
        per_stage.join(broadcast_checked(totals), "run_id", "left")
        .withColumn("has_total", F.coalesce("has_total", F.lit(False)))
        .withColumn("usable", (F.col("bad_lines") == 0) & F.col("has_total"))
        .select("run_id", "stage", "lines", "bad_lines", "repeated_lines", "has_total", "usable")
    )


def _tag_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.parse_tags(read_table(spark, base_dir, "saved_tags")).where("ok")


def union_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union of saved count-of-count rows and held-out rows, aliases resolved."""
    t = _tag_lines(spark, base_dir).select("run_id", "ngram", "value", "tag")
    return estimation.union_stats(t, t).select("run_id", "ngram", "value", "tag")


def _wide_saved(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = _tag_lines(spark, base_dir).select("run_id", "ngram", "value", "tag")
    return estimation.assemble_stats(tagged, keys=("run_id",))


def assemble_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row of saved statistics per run and trigram."""
    return _wide_saved(spark, base_dir).select("run_id", "ngram", "nr0", "nr1", "tr01", "tr10")


def require_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved trigrams that lack any of their four statistics."""
    return estimation.require_complete(_wide_saved(spark, base_dir), keys=("run_id",))


def attach_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide saved statistics with their run's saved total N."""
    totals = runs.parse_totals(read_table(spark, base_dir, "saved_totals"))
    return estimation.attach_total(_wide_saved(spark, base_dir), broadcast_checked(totals)).select(
        "run_id", "ngram", "nr0", "nr1", "tr01", "tr10", "n"
    )


def split_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved scored trigrams split into context and next word (unreadable lines dropped)."""
    parsed = runs.parse_scores(read_table(spark, base_dir, "saved_scores")).where("ok")
    return ordering.split_context(parsed).select("run_id", "file", "line_no", "context", "w3", "probability")


def tag_class_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fused second step over saved counts: all four tags per trigram and run."""
    out = new_work_dir(spark, "tag-class-stats")
    return saved_jobs.tag_class_stats_job(read_table(spark, base_dir, "saved_counts"), out)


def nr_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unfused step over saved counts: the NR0 and NR1 tags."""
    out = new_work_dir(spark, "nr-tags")
    return saved_jobs.tag_class_stats_job(read_table(spark, base_dir, "saved_counts"), out, tags=("NR0", "NR1"))


def tr_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unfused step over saved counts: the TR01 and TR10 tags."""
    out = new_work_dir(spark, "tr-tags")
    return saved_jobs.tag_class_stats_job(read_table(spark, base_dir, "saved_counts"), out, tags=("TR01", "TR10"))


def score_saved_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third step: saved tagged statistics and totals to per-run scores."""
    out = new_work_dir(spark, "score-tags")
    return saved_jobs.score_saved_tags_job(
        read_table(spark, base_dir, "saved_tags"), read_table(spark, base_dir, "saved_totals"), out
    )


def sort_saved_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourth step: each readable run's scores exported in lookup order."""
    out = new_work_dir(spark, "sort-scores")
    return saved_jobs.sort_saved_scores_job(read_table(spark, base_dir, "saved_scores"), f"{out}/work", out)


def model_from_saved_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart: each run's saved counts and total to its sorted model."""
    out = new_work_dir(spark, "model-from-counts")
    return saved_jobs.model_from_saved_counts(
        read_table(spark, base_dir, "saved_counts"), read_table(spark, base_dir, "saved_totals"), f"{out}/work", out
    )


def merge_saved_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold counts of all readable runs summed per trigram, with the number of runs."""
    parsed = runs.parse_counts(read_table(spark, base_dir, "saved_counts"))
    lines = runs.readable_lines(parsed)
    per_run = lines.groupBy("ngram", "run_id").agg(F.sum("r0").alias("r0"), F.sum("r1").alias("r1"))
    return per_run.groupBy("ngram").agg(
        F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1"), F.count("*").alias("runs")
    )


def upsert_latest_scores(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current score per trigram from the latest readable run holding it, merged into a stored table.

    ``table_dir`` holds the table's committed versions; each call merges the
    saved runs into the latest one.  Without it a new table is made.
    """
    parsed = runs.parse_scores(read_table(spark, base_dir, "saved_scores"))
    return runs.merge_scores(runs.readable_lines(parsed), table_dir or new_work_dir(spark, "latest-scores"))


def totals_from_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's total recomputed from its saved counts, against its saved total."""
    parsed = runs.parse_counts(read_table(spark, base_dir, "saved_counts"))
    derived = parsed.groupBy("run_id").agg(
        F.bool_and("ok").alias("readable"), F.sum(F.col("r0") + F.col("r1")).alias("_sum")
    )
    saved = runs.parse_totals(read_table(spark, base_dir, "saved_totals")).select("run_id", F.col("n").alias("saved_n"))
    out = derived.join(broadcast_checked(saved), "run_id", "left").select(
        "run_id",
        "readable",
        F.when(F.col("readable"), F.col("_sum")).cast("bigint").alias("derived_n"),
        "saved_n",
    )
    return out.withColumn("agrees", F.coalesce(F.col("derived_n") == F.col("saved_n"), F.lit(False)))


def compare_run_scores(spark: SparkSession, base_dir: str, old_run: int | None = None, new_run: int | None = None) -> DataFrame:
    """Scores of two saved runs compared trigram by trigram (by default the two latest runs)."""
    saved = read_table(spark, base_dir, "saved_scores")
    if old_run is None or new_run is None:
        latest = [r[0] for r in saved.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()]
        new_run = latest[0] if new_run is None else new_run
        old_run = latest[-1] if old_run is None else old_run
    parsed = runs.parse_scores(saved.where(F.col("run_id").isin(old_run, new_run)))
    return runs.compare_runs(runs.readable_lines(parsed), old_run, new_run)


def incremental_fold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold counts of a stored table into which every record that it lacks is merged."""
    from tristat.plans.incremental import merge_landed

    return merge_landed(_gram_lines(spark, base_dir), new_work_dir(spark, "incremental"))
