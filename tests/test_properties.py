"""Laws of fold counts, class statistics and scores over random count tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import scored_counts
from tristat.operators import counting

COUNT_ROWS = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6)).filter(lambda r: r[0] + r[1] > 0), min_size=1, max_size=40
)


def _counts(spark, rows):
    data = [(f"w{i} x y", r0, r1) for i, (r0, r1) in enumerate(rows)]
    return spark.createDataFrame(data, "ngram string, r0 bigint, r1 bigint")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=COUNT_ROWS)
def test_class_laws(spark, rows):
    counts = _counts(spark, rows)
    stats = counting.class_stats(counts).collect()
    n = sum(a + b for a, b in rows)
    assert sum(s.t_r for s in stats) == n
    for fold in (0, 1):
        mine = [s for s in stats if s.fold == fold]
        assert sum(s.n_r for s in mine) == len(rows)
        assert sum(s.r * s.n_r for s in mine) == sum(r[fold] for r in rows)
        assert sum(s.t_r for s in mine) == sum(r[1 - fold] for r in rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=COUNT_ROWS)
def test_score_laws(spark, rows):
    counts = _counts(spark, rows)
    scored = {r.ngram: r for r in scored_counts(counts).collect()}
    swapped = counts.select("ngram", F.col("r1").alias("r0"), F.col("r0").alias("r1"))
    other = {r.ngram: r.probability for r in scored_counts(swapped).collect()}
    by_pair: dict[tuple[int, int], float] = {}
    for ngram, row in scored.items():
        assert 0.0 <= row.probability <= 1.0
        assert abs(row.probability - other[ngram]) <= 1e-15 * max(1.0, row.probability)
        key = (row.r0, row.r1)
        assert by_pair.setdefault(key, row.probability) == row.probability


def test_input_partitioning_changes_nothing(spark):
    import os

    from tristat.operators import records
    from tristat.sources.tables import SCHEMAS

    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "gram_lines.parquet")
    lines = spark.read.schema(SCHEMAS["gram_lines"]).parquet(path)
    results = []
    for parts in (1, 3, 13):
        counts = counting.fold_counts(records.accepted_records(lines.repartition(parts)))
        results.append({tuple(r) for r in scored_counts(counts).select("ngram", "probability").collect()})
    assert results[0] == results[1] == results[2]
