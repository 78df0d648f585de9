"""Every table query against its DuckDB statement, on the odd-rows tables and at scale 0.01."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck, same_rows
from tristat.plans import expected_sql as sql
from tristat.plans import over_tables as q
from tristat.streaming import jobs as s

CASES = [
    ("unpivot_folds", q.unpivot_folds, sql.UNPIVOT_FOLDS),
    ("count_of_counts", q.count_of_counts, sql.COUNT_OF_COUNTS),
    ("held_out_totals", q.held_out_totals, sql.HELD_OUT_TOTALS),
    ("class_stats", q.class_stats, sql.CLASS_STATS),
    ("class_members", q.class_members, sql.CLASS_MEMBERS),
    ("tag_stats", q.tag_stats, sql.TAG_STATS),
    ("union_stats", q.union_stats, sql.UNION_STATS),
    ("assemble_stats", q.assemble_stats, sql.ASSEMBLE_STATS),
    ("require_complete", q.require_complete, sql.REQUIRE_COMPLETE),
    ("attach_total", q.attach_total, sql.ATTACH_TOTAL),
    ("deleted_estimate", q.deleted_estimate, sql.DELETED_ESTIMATE),
    ("extract_ngrams", q.extract_ngrams, sql.EXTRACT_NGRAMS),
    ("filter_trigrams", q.filter_trigrams, sql.FILTER_TRIGRAMS),
    ("assign_folds", q.assign_folds, sql.ASSIGN_FOLDS),
    ("fold_counts", q.fold_counts, sql.FOLD_COUNTS),
    ("weighted_fold_counts", q.weighted_fold_counts, sql.WEIGHTED_FOLD_COUNTS),
    ("corpus_total", q.corpus_total, sql.CORPUS_TOTAL),
    ("fold_sizes", q.fold_sizes, sql.FOLD_SIZES),
    ("trigrams_from_documents", q.trigrams_from_documents, sql.TRIGRAMS_FROM_DOCUMENTS),
    ("distinct_trigram_count", q.distinct_trigram_count, sql.DISTINCT_TRIGRAM_COUNT),
    ("context_stats", q.context_stats, sql.CONTEXT_STATS),
    ("context_shard_plan", q.context_shard_plan, sql.CONTEXT_SHARD_PLAN),
    ("heavy_hitter_trigrams", q.heavy_hitter_trigrams, sql.HEAVY_HITTER_TRIGRAMS),
    ("sampled_fold_counts", q.sampled_fold_counts, sql.SAMPLED_FOLD_COUNTS),
    ("multi_seed_model", q.multi_seed_model, sql.MULTI_SEED_MODEL),
    ("next_word_accuracy", q.next_word_accuracy, sql.NEXT_WORD_ACCURACY),
    ("held_out_log_likelihood", q.held_out_log_likelihood, sql.HELD_OUT_LOG_LIKELIHOOD),
    ("ingest_gram_records", q.ingest_gram_records, sql.INGEST_GRAM_RECORDS),
    ("quarantine_gram_records", q.quarantine_gram_records, sql.QUARANTINE_GRAM_RECORDS),
    ("dedupe_gram_records", q.dedupe_gram_records, sql.DEDUPE_GRAM_RECORDS),
    ("ingest_report", q.ingest_report, sql.INGEST_REPORT),
    ("read_saved_counts", q.read_saved_counts, sql.READ_SAVED_COUNTS),
    ("read_saved_tags", q.read_saved_tags, sql.READ_SAVED_TAGS),
    ("read_saved_scores", q.read_saved_scores, sql.READ_SAVED_SCORES),
    ("read_saved_totals", q.read_saved_totals, sql.READ_SAVED_TOTALS),
    ("validate_saved_runs", q.validate_saved_runs, sql.VALIDATE_SAVED_RUNS),
    ("export_counts_tsv", q.export_counts_tsv, sql.EXPORT_COUNTS_TSV),
    ("build_trigram_model", q.build_trigram_model, sql.SORT_MODEL),
    ("build_trigram_model_staged", q.build_trigram_model_staged, sql.SORT_MODEL),
    ("count_trigram_folds", q.count_trigram_folds, sql.FOLD_COUNTS),
    ("tag_class_stats_job", q.tag_class_stats_job, sql.TAG_CLASS_STATS_JOB),
    ("nr_tags_job", q.nr_tags_job, sql.NR_TAGS_JOB),
    ("tr_tags_job", q.tr_tags_job, sql.TR_TAGS_JOB),
    ("score_saved_tags_job", q.score_saved_tags_job, sql.SCORE_SAVED_TAGS_JOB),
    ("sort_saved_scores_job", q.sort_saved_scores_job, sql.SORT_SAVED_SCORES_JOB),
    ("comma_term_count_job", q.comma_term_count_job, sql.TERM_COUNTS),
    ("tail_token_count_job", q.tail_token_count_job, sql.TAIL_TOKEN_COUNT_JOB),
    ("document_trigram_model", q.document_trigram_model, sql.DOCUMENT_TRIGRAM_MODEL),
    ("split_context", q.split_context, sql.SPLIT_CONTEXT),
    ("sort_model", q.sort_model, sql.SORT_MODEL),
    ("next_word_lookup", q.next_word_lookup, sql.NEXT_WORD_LOOKUP),
    ("next_word_entropy", q.next_word_entropy, sql.NEXT_WORD_ENTROPY),
    ("context_top_k", q.context_top_k, sql.CONTEXT_TOP_K),
    ("normalized_next_word", q.normalized_next_word, sql.NORMALIZED_NEXT_WORD),
    ("lookup_request_stats", q.lookup_request_stats, sql.LOOKUP_REQUEST_STATS),
    ("write_by_initial", q.write_by_initial, sql.WRITE_BY_INITIAL),
    ("model_row_rank", q.model_row_rank, sql.MODEL_ROW_RANK),
    ("model_from_saved_counts", q.model_from_saved_counts, sql.MODEL_FROM_SAVED_COUNTS),
    ("merge_saved_counts", q.merge_saved_counts, sql.MERGE_SAVED_COUNTS),
    ("upsert_latest_scores", q.upsert_latest_scores, sql.UPSERT_LATEST_SCORES),
    ("totals_from_counts", q.totals_from_counts, sql.TOTALS_FROM_COUNTS),
    ("compare_run_scores", q.compare_run_scores, sql.COMPARE_RUN_SCORES),
    ("incremental_fold_counts", q.incremental_fold_counts, sql.INCREMENTAL_FOLD_COUNTS),
    ("stream_fold_counts", s.stream_fold_counts, sql.FOLD_COUNTS),
    ("stream_corpus_total", s.stream_corpus_total, sql.STREAM_CORPUS_TOTAL),
    ("stream_trigram_model", s.stream_trigram_model, sql.SORT_MODEL),
    ("stream_term_counts", s.stream_term_counts, sql.TERM_COUNTS),
    ("stream_next_word_answers", s.stream_next_word_answers, sql.NEXT_WORD_LOOKUP),
    ("stream_quarantine", s.stream_quarantine, sql.QUARANTINE_GRAM_RECORDS),
    ("hourly_landing", s.hourly_landing, sql.HOURLY_LANDING),
    ("explode_terms", q.explode_terms, sql.EXPLODE_TERMS),
    ("term_counts", q.term_counts, sql.TERM_COUNTS),
    ("explode_tail_tokens", q.explode_tail_tokens, sql.EXPLODE_TAIL_TOKENS),
    ("tail_token_counts", q.tail_token_counts, sql.TAIL_TOKEN_COUNTS),
    ("document_term_counts", q.document_term_counts, sql.DOCUMENT_TERM_COUNTS),
    ("held_out_perplexity_by_language", q.held_out_perplexity_by_language, sql.HELD_OUT_PERPLEXITY_BY_LANGUAGE),
    ("document_tail_token_counts", q.document_tail_token_counts, sql.DOCUMENT_TAIL_TOKEN_COUNTS),
    ("term_counts_by_source", q.term_counts_by_source, sql.TERM_COUNTS_BY_SOURCE),
    ("smoothing_calibration", q.smoothing_calibration, sql.SMOOTHING_CALIBRATION),
    ("perplexity_by_source", q.perplexity_by_source, sql.PERPLEXITY_BY_SOURCE),
    ("complete_phrases", q.complete_phrases, sql.COMPLETE_PHRASES),
    ("usage_by_decade", q.usage_by_decade, sql.USAGE_BY_DECADE),
    ("find_collocations", q.find_collocations, sql.FIND_COLLOCATIONS),
    ("backoff_language_model", q.backoff_language_model, sql.BACKOFF_LANGUAGE_MODEL),
    ("score_text_lines", q.score_text_lines, sql.SCORE_TEXT_LINES),
    ("record_field_tokens", q.record_field_tokens, sql.RECORD_FIELD_TOKENS),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,statement", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, query, statement):
    df = query(spark, data_dir(scale))
    got = [tuple(r) for r in df.collect()]
    con = duck(scale)
    rel = con.sql(statement)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    want = rel.fetchall()
    problem = same_rows(got, want)
    assert problem is None, f"{name} at {scale}: {problem}"
