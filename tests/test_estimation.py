"""Class statistics, tagged stages and deleted-estimation scores on hand-computed fixtures."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.conftest import scored_counts
from tristat.operators import counting, estimation, ordering

# (ngram, r0, r1, nr0, nr1, tr01, tr10, probability), listed in lookup order.
FIXTURE = [
    ("a b z", 4, 3, 1, 2, 3, 5, Fraction(8, 60)),
    ("a b c", 1, 3, 4, 2, 5, 5, Fraction(10, 120)),
    ("a b d", 1, 0, 4, 2, 5, 4, Fraction(9, 120)),
    ("a c d", 0, 1, 1, 3, 1, 2, Fraction(3, 80)),
    ("b c d", 1, 1, 4, 3, 5, 2, Fraction(7, 140)),
    ("b c e", 1, 1, 4, 3, 5, 2, Fraction(7, 140)),
    ("é f g", 3, 0, 1, 2, 0, 4, Fraction(4, 60)),
]

CLASSES = {
    (0, 0, 1, 1), (0, 1, 4, 5), (0, 3, 1, 0), (0, 4, 1, 3),
    (1, 0, 2, 4), (1, 1, 3, 2), (1, 3, 2, 5),
}


def _records(spark):
    rows = []
    rid = 0
    for ngram, r0, r1, *_ in FIXTURE:
        for fold, n in ((0, r0), (1, r1)):
            for _ in range(n):
                rows.append((ngram, fold, rid))
                rid += 1
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "ngram string, fold int, rid bigint")


def test_counts_classes_and_scores(spark):
    counts = counting.fold_counts(_records(spark))
    assert counting.corpus_total(counts).first().n == 20
    stats = {tuple(r) for r in counting.class_stats(counts).collect()}
    assert stats == CLASSES
    scored = {r.ngram: r for r in scored_counts(counts).collect()}
    for ngram, r0, r1, nr0, nr1, tr01, tr10, p in FIXTURE:
        row = scored[ngram]
        assert (row.r0, row.r1, row.nr0, row.nr1, row.tr01, row.tr10) == (r0, r1, nr0, nr1, tr01, tr10)
        assert row.probability == pytest.approx(float(p), rel=1e-15)


def test_lookup_order(spark):
    counts = counting.fold_counts(_records(spark))
    scored = scored_counts(counts)
    got = [r.ngram for r in ordering.sort_model(scored).collect()]
    assert got == [row[0] for row in FIXTURE]


def test_count_of_counts_and_held_out_agree_with_class_stats(spark):
    counts = counting.fold_counts(_records(spark))
    a = {(r.fold, r.r): r.n_r for r in counting.count_of_counts(counts).collect()}
    b = {(r.fold, r.r): r.t_r for r in counting.held_out_totals(counts).collect()}
    assert {(f, r, a[(f, r)], b[(f, r)]) for f, r in a} == CLASSES
    members = counting.class_members(counts).groupBy("fold", "r").count().collect()
    assert {(m.fold, m.r, m["count"]) for m in members} == {(f, r, n) for f, r, n, _ in CLASSES}


def _tagged(spark):
    counts = counting.fold_counts(_records(spark))
    stats = counting.class_stats(counts)
    return estimation.tag_stats(estimation.wide_stats(counts, stats, hint=F.broadcast))


def test_tagged_rows_and_order_independent_assembly(spark):
    tagged = _tagged(spark)
    rows = tagged.collect()
    assert len(rows) == 28
    assert {(r.tag, r.value) for r in rows if r.ngram == "a b z"} == {
        ("NR0", 1), ("NR1", 2), ("TR01", 3), ("TR10", 5)
    }
    aliased = tagged.withColumn(
        "tag", F.when(F.col("tag") == "TR01", "TR0").when(F.col("tag") == "TR10", "TR1").otherwise(F.col("tag"))
    )
    shuffled = spark.createDataFrame(random.Random(3).sample(aliased.collect(), 28), aliased.schema)
    a = {tuple(r) for r in estimation.assemble_stats(tagged).collect()}
    b = {tuple(r) for r in estimation.assemble_stats(shuffled).collect()}
    assert a == b and len(a) == 7


def test_missing_tag_fails_scoring(spark):
    rows = _tagged(spark).collect()
    for drop in range(len(rows)):
        kept = spark.createDataFrame(rows[:drop] + rows[drop + 1:], "ngram string, tag string, value bigint")
        wide = estimation.assemble_stats(kept)
        missing = estimation.require_complete(wide).collect()
        assert len(missing) == 1 and missing[0].missing == [rows[drop].tag]
    kept = spark.createDataFrame(rows[1:], "ngram string, tag string, value bigint")
    with pytest.raises(Exception):
        estimation.fail_if_incomplete(estimation.assemble_stats(kept)).count()


def test_split_53_46_scores_half(spark):
    rows = [("a b c", 0, i) for i in range(53)] + [("a b c", 1, 100 + i) for i in range(46)]
    counts = counting.fold_counts(spark.createDataFrame(rows, "ngram string, fold int, rid bigint"))
    r = scored_counts(counts).first()
    assert r.n == 99 and r.probability == 0.5


def test_swapping_folds_changes_no_score(spark):
    recs = _records(spark)
    swapped = recs.withColumn("fold", 1 - F.col("fold"))
    a = {r.ngram: r.probability for r in scored_counts(counting.fold_counts(recs)).collect()}
    b = {r.ngram: r.probability for r in scored_counts(counting.fold_counts(swapped)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-15)


def test_hot_contexts_rank_like_cold_ones(spark):
    import tempfile

    rows = [(f"c{i % 3} x", f"w{i % 17}", float((i * 37) % 11) / 10.0) for i in range(300)]
    df = spark.createDataFrame(rows, "context string, w3 string, probability double")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for ties in (True, False):
        cold = {tuple(r) for r in ordering.rank_in_context(df, work + f"/a{ties}", ties).collect()}
        hot = {tuple(r) for r in ordering.rank_in_context(df, work + f"/b{ties}", ties, hot_rows=0).collect()}
        assert cold == hot
    ranked = ordering.rank_in_context(df, work + "/c", True, hot_rows=50).collect()
    assert {r.n_in_context for r in ranked} == {100}


def test_model_job_over_document_windows(spark):
    import glob
    import os
    import tempfile

    from tristat.operators import documents
    from tristat.plans import model_jobs

    docs = spark.createDataFrame([(1, "a b c a b d a b c"), (2, "a b c x")], "doc_id bigint, text string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model = model_jobs.build_model(documents.trigrams_from_documents(docs), out, id_cols=("doc_id", "pos"))
    rows = model.orderBy("position").collect()
    assert sum(1 for r in rows if r.context == "a b") == 2
    with open(os.path.join(out, "N.txt")) as f:
        assert f.read() == "9"
    assert len(glob.glob(os.path.join(out, "model", "part-*"))) == 1


def test_model_job_keeps_odd_keys_whole(spark, tmp_path):
    from tristat.plans import model_jobs

    # Made-up records: one delivered twice, one without a line, and one whose key holds a line break.
    lines = [(1, "s", "a b c\t1999"), (1, "s", "a b c\t1999"), (2, "s", None), (3, "s", "a b\nx c\t1999"), (4, "s", "a b")]
    model = model_jobs.build_trigram_model(spark.createDataFrame(lines, "record_id bigint, shard string, line string"), f"{tmp_path}/model")
    assert [(r.position, r.context, r.w3) for r in model.orderBy("position").collect()] == [(1, "a b", "c"), (2, "a b\nx", "c")]
    nothing = spark.createDataFrame([], "record_id bigint, shard string, line string")
    assert model_jobs.build_trigram_model(nothing, f"{tmp_path}/nothing").count() == 0


def test_running_total_across_sort_partitions(spark):
    import tempfile

    spark.conf.set("spark.sql.shuffle.partitions", "5")
    rows = [(f"k{i:03d}", (i * 7) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, w bigint")
    out = ordering.running_total(df, [F.col("key").asc()], "w", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
    got = {r.key: r.before for r in out.collect()}
    running = 0
    for key, w in sorted(rows):
        assert got[key] == running
        running += w
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_only_contexts_above_the_limit_are_large(spark, tmp_path):
    model = spark.range(3000).selectExpr("CASE WHEN id < 60 THEN 'a b' WHEN id < 110 THEN 'c d' ELSE concat('x ', id) END AS context")
    assert [r.context for r in ordering.large_contexts(model, 50, f"{tmp_path}/some").collect()] == ["a b"]
    assert ordering.large_contexts(model, 100, f"{tmp_path}/none").count() == 0
