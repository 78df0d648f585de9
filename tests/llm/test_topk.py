"""Top-k search against a brute-force ranking."""

import numpy as np
import pytest

from tristat.llm.topk import top_k

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string"


def brute(rows, asked, k):
    usable = [
        (i, [int(np.floor(256 * x)) for x in v])
        for i, v in rows
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v)
    ]
    out = set()
    for q, a in usable:
        if asked(q):
            scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b)]
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def search(spark, rows, asked, k, **options):
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(5)
    ids = [i for i, _ in rows if i is not None and asked(i)]
    return {tuple(r) for r in top_k(df, df.where(df.vec_id.isin(ids)), k, **options).collect()}


def test_matches_brute_force_with_ties_nulls_and_other_lengths(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 420)]  # equal vectors
    rows += [(500, None), (501, []), (502, [1.0, None]), (503, [float("nan")] * 6), (504, [float("inf")] * 6)]
    rows += [(510, [1.0, 2.0]), (520, [2.0, 2.0]), (530, [3.0]), (None, [1.0] * 6)]
    want = brute(rows, lambda i: i % 10 == 0, 5)
    assert search(spark, rows, lambda i: i % 10 == 0, 5) == want
    assert search(spark, rows, lambda i: i % 10 == 0, 5, block_queries=7) == want


def test_large_components_count(spark):
    rows = [(i, [float(i), 1.0]) for i in range(20)] + [(20, [600_000.0, 2.0]), (21, [-600_000.0, 0.0])]
    assert search(spark, rows, lambda i: True, 3) == brute(rows, lambda i: True, 3)
    for large in (1e12, 1e300):
        with pytest.raises(Exception, match="64-bit"):
            search(spark, [*rows, (22, [large, 0.0])], lambda i: True, 3)


def test_fewer_candidates_than_k_and_empty_tables(spark):
    rows = [(0, [1.0, -2.0]), (1, [-3.0, 0.25]), (2, [0.0, 0.0])]
    assert search(spark, rows, lambda i: True, 5) == brute(rows, lambda i: True, 5)
    assert search(spark, [(0, [1.0])], lambda i: True, 5) == set()
    assert search(spark, [], lambda i: True, 5) == set()
