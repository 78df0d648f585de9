"""A table where one trigram holds a third of all rows and one shard most of them."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import duckdb
import pytest

from tests.conftest import same_rows
from tristat.operators import lookup
from tristat.plans import expected_sql as sql
from tristat.plans import over_tables as q


@pytest.fixture(scope="module")
def skewed_dir(spark):
    # Made-up landed records for the test: a hot trigram, a hot shard and some copies.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    rows = []
    t0 = dt.datetime(2026, 3, 1)
    for i in range(9000):
        shard = "hot-shard" if rng.random() < 0.8 else f"shard-{i % 7}"
        line = "the hot one\t1999\t3\t1\t1" if i % 3 == 0 else " ".join(rng.choice(words) for _ in range(3)) + "\t2000\t1\t1\t1"
        rows.append((i, shard, line, t0 + dt.timedelta(minutes=i)))
    rows += rows[:300]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "record_id bigint, shard string, line string, landed_at timestamp").repartition(4).write.parquet(
        os.path.join(base, "gram_lines.parquet")
    )
    return base


@pytest.mark.parametrize(
    "query,statement",
    [
        (q.fold_counts, sql.FOLD_COUNTS),
        (q.class_stats, sql.CLASS_STATS),
        (q.deleted_estimate, sql.DELETED_ESTIMATE),
        (q.context_stats, sql.CONTEXT_STATS),
        (q.sort_model, sql.SORT_MODEL),
        (q.model_row_rank, sql.MODEL_ROW_RANK),
        (q.ingest_report, sql.INGEST_REPORT),
    ],
)
def test_skewed_table(spark, skewed_dir, query, statement):
    got = [tuple(r) for r in query(spark, skewed_dir).collect()]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW gram_lines AS SELECT * FROM read_parquet('{skewed_dir}/gram_lines.parquet/*.parquet')")
    assert same_rows(got, con.sql(statement).fetchall()) is None


def test_many_next_words_of_a_hot_context(spark):
    # Made-up model: one context with far more next words than any other.
    model = spark.range(6000).selectExpr(
        "if(id % 10 = 0, 'rare one', 'the hot') as context", "concat('w', id) as w3", "double(id % 1000) / 1000 as probability"
    )
    requests = spark.createDataFrame(
        [(1, "the hot", 5000), (2, "the hot", None), (3, "rare one", 3), (4, "unknown one", 2), (5, None, 4), (6, "the hot", 0)],
        "request_id bigint, context string, k int",
    )
    rows = sorted(model.collect(), key=lambda r: (-r.probability, r.w3))
    want = [
        (request, rank, r.w3, r.probability)
        for request, context, k in [(1, "the hot", 5000), (2, "the hot", 10), (3, "rare one", 3)]
        for rank, r in enumerate([r for r in rows if r.context == context][:k], 1)
    ]
    got = [tuple(r) for r in lookup.next_word_lookup(requests, model).collect()]
    assert same_rows(got, want) is None
