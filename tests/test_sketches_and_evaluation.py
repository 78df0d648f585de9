"""Approximate answers within their stated error, and laws of the model queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tristat.operators import counting
from tristat.plans import over_tables


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_estimate_within_five_percent(spark, scale):
    exact = over_tables.fold_counts(spark, data_dir(scale)).count()
    est = over_tables.approx_distinct_trigrams(spark, data_dir(scale)).first().v_estimate
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_context_quantiles_within_rank_error(spark, scale):
    per_ctx = over_tables.context_stats(spark, data_dir(scale)).select("continuations").collect()
    values = sorted(r.continuations for r in per_ctx)
    n = len(values)
    for row in over_tables.approx_context_quantiles(spark, data_dir(scale)).collect():
        lo = sum(1 for v in values if v < row.value)
        hi = sum(1 for v in values if v <= row.value)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_heavy_hitters_bounds(spark, scale):
    counts = over_tables.fold_counts(spark, data_dir(scale))
    n = counting.corpus_total(counts).first().n
    f = {r.ngram: r.r0 + r.r1 for r in counts.collect()}
    got = {r.ngram: r.count_estimate for r in over_tables.heavy_hitter_trigrams(spark, data_dir(scale)).collect()}
    assert {g for g, c in f.items() if c >= 0.001 * n} <= set(got)
    for g, est in got.items():
        assert f[g] >= 0.0005 * n and f[g] <= est <= f[g] + 0.0005 * n


def test_model_laws(spark):
    scores = over_tables.deleted_estimate(spark, data_dir("sf0.01"))
    counts = over_tables.fold_counts(spark, data_dir("sf0.01"))
    joined = scores.join(counts, "ngram")
    bad = joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0
    spread = joined.groupBy("r0", "r1").agg(F.countDistinct("probability").alias("k")).where("k > 1").count()
    assert spread == 0
    stats = over_tables.class_stats(spark, data_dir("sf0.01")).collect()
    n = counting.corpus_total(counts).first().n
    assert sum(r.t_r for r in stats) == n


def test_staged_model_equals_fused_model(spark):
    fused = over_tables.build_trigram_model(spark, data_dir("odd"))
    staged = over_tables.build_trigram_model_staged(spark, data_dir("odd"))
    assert fused.exceptAll(staged).count() == 0 and staged.exceptAll(fused).count() == 0


def test_perplexity_by_language_saves_no_document_windows(spark, tmp_path, monkeypatch):
    rows = [(i, "a b c d e f a b c", "en" if i % 2 else "de") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(over_tables, "materialize", lambda df, path: pytest.fail(f"{path} was saved"))
    got = over_tables.held_out_perplexity_by_language(spark, str(tmp_path)).collect()
    assert {r.lang for r in got} == {"en", "de"}
    assert all(r.scored == r.test_records > 0 for r in got)
