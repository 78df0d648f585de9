"""Document windows and lines on hand-built documents, and totals of the document model."""

from __future__ import annotations

import pytest

from tristat.operators import documents


def test_windows_cross_lines_and_skip_short_documents(spark):
    docs = spark.createDataFrame(
        [(1, "a b\nc\td\r\ne\x0cf"), (2, "one two"), (3, ""), (4, "x\xa0y z w"), (5, "  p  q  r  ")],
        "doc_id bigint, text string",
    )
    got = sorted(tuple(r) for r in documents.trigrams_from_documents(docs).collect())
    assert got == [
        (1, 1, "a b c"), (1, 2, "b c d"), (1, 3, "c d e"), (1, 4, "d e f"),
        (4, 1, "x\xa0y z w"), (5, 1, "p q r"),
    ]


def test_lines_keep_a_final_empty_line(spark):
    docs = spark.createDataFrame([(1, "a,b\nc\n")], "doc_id bigint, text string")
    got = [r.line for r in documents.document_lines(docs).orderBy("line_no").collect()]
    assert got == ["a,b", "c", ""]



@pytest.mark.parametrize(
    "scale,n,fold0,fold1,rows,classes,score_sum,top",
    [
        ("sf0.001", 78647, 39235, 39412, 64870, 77, 0.4963, "is is is"),
        ("sf0.01", 388173, 193794, 194379, 308472, 90, 0.4919, "the the the"),
    ],
)
def test_document_model_totals(spark, scale, n, fold0, fold1, rows, classes, score_sum, top):
    from pyspark.sql import functions as F

    from tests.conftest import data_dir
    from tristat.operators import records
    from tristat.plans import model_jobs, over_tables
    from tristat.sources.tables import read_table
    from tristat.workspace import new_work_dir

    grams = documents.trigrams_from_documents(read_table(spark, data_dir(scale), "documents"))
    stage = model_jobs.counts_stage(records.assign_folds(grams, 42, id_cols=("doc_id", "pos")), new_work_dir(spark, "t"))
    got = stage.counts.agg(F.sum("r0"), F.sum("r1")).first()
    assert (stage.n, got[0], got[1], stage.stats.count()) == (n, fold0, fold1, classes)
    model = over_tables.document_trigram_model(spark, data_dir(scale))
    count, total = model.agg(F.count("*"), F.sum("probability")).first()
    assert count == rows and round(total, 4) == score_sum
    assert model.orderBy(F.desc("probability"), "ngram").first().ngram == top


def test_large_texts_are_dealt_over_more_tasks(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('a b c d ', 100) AS text").coalesce(1)
    parts = documents.in_small_parts(docs, part_bytes=4000)
    assert parts.rdd.getNumPartitions() == 8 and documents.in_small_parts(docs).rdd.getNumPartitions() == 1
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, docs.collect()))
