"""Interpolated, backed-off and continued next words, against plain Python on small corpora."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tristat.operators import backoff, interpolation, phrases
from tristat.workspace import materialize, materialize_measured, new_work_dir


def corpus(rng: random.Random, n: int, words: int = 12) -> list[tuple[str, str, str]]:
    """Trigrams over a few words, some far more usual than others."""
    names = [f"w{i}" for i in range(words)] + ["é", "Z"]
    weights = [1 / (i + 1) for i in range(len(names))]
    return [tuple(rng.choices(names, weights, k=3)) for _ in range(n)]


def frame(spark, grams):
    return spark.createDataFrame([(" ".join(g),) for g in grams], "ngram string")


def plain_shares(train):
    two, one = defaultdict(Counter), defaultdict(Counter)
    alone = Counter()
    for a, b, w in train:
        two[a, b][w] += 1
        one[b][w] += 1
        alone[w] += 1

    def share(counts, w):
        return counts[w] / sum(counts.values()) if counts else 0.0

    return lambda a, b, w: (share(two.get((a, b)), w), share(one.get(b), w), share(alone, w)), alone


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_learned_weights_are_the_best(spark, seed):
    """No point of a fine grid, and none near the result, makes the held-out records more probable."""
    rng = random.Random(seed)
    train = corpus(rng, 400)
    # In the last case the pair and trigram shares say nothing.
    tests = corpus(rng, 150) if seed < 3 else [("x", "y", w) for _, _, w in corpus(rng, 150)]
    shares = interpolation.word_shares(frame(spark, train), new_work_dir(spark, "shares"))
    got = interpolation.learn_weights(interpolation.held_out_shares(frame(spark, tests), shares))
    of, alone = plain_shares(train)
    rows = np.array([of(*t) for t in tests if t[2] in alone])

    def value(x3, x2):
        p = rows @ np.array([x3, x2, 1 - x3 - x2])
        return np.log(p).sum() if (p > 0).all() else -np.inf

    grid = [(i / 100, j / 100) for i in range(101) for j in range(101 - i)]
    x3, x2 = max(grid, key=lambda x: value(*x))
    for size in (1e-3, 1e-4):
        near = [(x3 + i * size, x2 + j * size) for i in range(-12, 13) for j in range(-12, 13)]
        x3, x2 = max([x for x in near if min(x) >= 0 and sum(x) <= 1], key=lambda x: value(*x))
    assert sum(got) == pytest.approx(1)
    assert got[0] == pytest.approx(x3, abs=6e-4) and got[1] == pytest.approx(x2, abs=6e-4)


def test_interpolated_answers(spark):
    """Short lists give the same answers as scoring every word, ties and unseen contexts included."""
    rng = random.Random(5)
    train = corpus(rng, 300)
    requests = [
        (i, c, k)
        for i, (c, k) in enumerate(
            [("w0 w1", 3), ("w0 w1  ", None), ("w9 w0", 20), ("nobody w2", 5), ("nobody nothing", 4), ("w1", 6), ("w3  w1", 2), (None, 3), ("", 2), ("w0 w1", 0)]
        )
    ]
    shares = interpolation.word_shares(frame(spark, train), new_work_dir(spark, "shares"))
    asked = spark.createDataFrame(requests, "request_id long, context string, k int")
    of, alone = plain_shares(train)
    for weights in ((0.5, 0.3, 0.2), (0.7, 0.3, 0.0), (0.0, 0.0, 1.0)):
        got = interpolation.interpolated_next_word(asked, shares, weights)
        want = {}
        for i, context, k in requests:
            if context is None:
                continue
            a, _, b = context.rstrip(" ").rpartition(" ")
            key = a if " " in context.rstrip(" ") else None
            scored = [(-sum(x * f for x, f in zip(weights, of(key, b, w))), w.encode()) for w in alone]
            for rank, (p, w) in enumerate(sorted(scored)[: 10 if k is None else k], 1):
                want[i, rank] = (w.decode(), -p)
        found = {(r.request_id, r["rank"]): (r.w3, r.p) for r in got.collect()}
        assert found.keys() == want.keys()
        assert all(found[x][1] == pytest.approx(want[x][1]) for x in want)
        # Rounding may part words that tie.
        assert [x for x in want if found[x][0] != want[x][0] and not math.isclose(of_tie(found, want, x), want[x][1], rel_tol=1e-12)] == []


def of_tie(found, want, place):
    """The score that the plain version gives to the word found at ``place``, if it lists that word for the request."""
    return next((p for (i, _), (w, p) in want.items() if i == place[0] and w == found[place][0]), want[place][1])


def test_phrases_stop_and_go_round(spark):
    rows = [("a b", "c", 0.5), ("a b", "d", 0.5), ("b c", "a", 0.1), ("c a", "b", 0.2), ("x y", "z", 0.0), ("a b", "e", 0.4)]
    model = spark.createDataFrame(rows, "context string, w3 string, probability double")
    asked = [(1, "a b"), (2, "a b"), (3, "x y"), (4, "nobody"), (5, None), (6, "a b "), (7, "")]
    requests = spark.createDataFrame(asked, "request_id long, context string")
    got = {r.request_id: (r.phrase, r.added) for r in phrases.complete_phrases(requests, model).collect()}
    assert got == {1: ("a b c a b c a", 5), 2: ("a b c a b c a", 5), 3: ("x y z", 1), 4: ("nobody", 0), 6: ("a b ", 0), 7: ("", 0)}
    short = {r.request_id: r.phrase for r in phrases.complete_phrases(requests, model, words=2).collect()}
    assert all(got[i][0].startswith(p) for i, p in short.items())


def test_backoff_probabilities_sum_to_one(spark):
    grams = corpus(random.Random(8), 200)
    rows = backoff.backoff_model(frame(spark, grams), new_work_dir(spark, "backoff")).collect()
    p = {(r.context, r.word): r.p for r in rows}
    left = {r.context: r.backoff for r in rows if r.n > 1}
    words = {r.word for r in rows if r.n == 1}

    def probability(context: str, word: str) -> float:
        if (context, word) in p:
            return p[context, word]
        return left.get(context, 1.0) * probability(context.partition(" ")[2], word)

    assert {len(c.split()) for c in left} == {1, 2}
    for context in [*left, "", "never seen"]:
        assert sum(probability(context, w) for w in words) == pytest.approx(1)


def test_unknown_word_at_the_end_leaves_the_score(spark):
    model = backoff.backoff_model(frame(spark, corpus(random.Random(9), 100)), new_work_dir(spark, "backoff"))
    lines = [(1, "w0 w1 w0"), (2, "w0 w1 w0 unheard-of"), (3, ""), (4, None), (5, "unheard-of"), (6, "w0 " * 3_000)]
    got = {r.line_no: r for r in backoff.score_lines(spark.createDataFrame(lines, "line_no long, line string"), model, new_work_dir(spark, "lines")).collect()}
    assert got[1].log2_p == pytest.approx(got[2].log2_p) and (got[2].tokens, got[2].unknown) == (4, 1)
    assert [(got[i].tokens, got[i].log2_p, got[i].perplexity) for i in (3, 4, 5)] == [(0, 0.0, None), (0, 0.0, None), (1, 0.0, None)]
    assert got[6].tokens == 3_000 and got[6].perplexity > 1


def test_bonuses_of_grams_add_up_to_their_probability(spark):
    model = backoff.backoff_model(frame(spark, corpus(random.Random(11), 100)), new_work_dir(spark, "backoff"))
    keys = {1: backoff._gram(1, "context"), 2: backoff._gram(2, "context", "word"), 3: backoff._gram(3, "context", "word")}
    rows = model.select("*", *[g.alias(f"g{n}") for n, g in keys.items()]).collect()
    bonus = {(r.h, r.check): r.bonus for r in backoff.gram_bonuses(model).collect()}
    alone = {r.word: math.log2(r.p) for r in rows if r.n == 1}
    left = {r.context: math.log2(r.backoff) for r in rows if r.n == 2}
    pairs = {(r.context, r.word): left[r.context] + alone[r.word] + bonus[r.g2] for r in rows if r.n == 2}
    for r in rows:
        if r.n == 2:
            assert math.isclose(pairs[r.context, r.word], math.log2(r.p), abs_tol=1e-9)
        if r.n == 3:
            got = pairs[r.context.split(" ")[1], r.word] + bonus[r.g1] + bonus[r.g3]
            assert math.isclose(got, math.log2(r.p), abs_tol=1e-9)


def test_bonuses_come_from_one_scan_of_the_model(spark):
    work = new_work_dir(spark, "backoff")
    model = materialize(backoff.backoff_model(frame(spark, corpus(random.Random(12), 100)), work), f"{work}/model")
    leads = model.where("n > 1").groupBy("n", "context").agg({"leads": "count_if"})
    assert {r[2] for r in leads.collect()} == {1}
    plan = backoff.gram_bonuses(model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_lines_without_number_or_with_the_same_one_are_all_kept(spark):
    model = backoff.backoff_model(frame(spark, corpus(random.Random(9), 100)), new_work_dir(spark, "backoff"))
    lines = [(1, "w0 w1 w0"), (2, "w0 w1 w0"), (2, "w0 w1 w0"), (None, "w0 w1"), (None, None)]
    rows = backoff.score_lines(spark.createDataFrame(lines, "line_no long, line string"), model, new_work_dir(spark, "lines")).collect()
    got = sorted((r.line_no or 0, r.tokens, r.log2_p) for r in rows)
    once = next(p for n, _, p in got if n == 1)
    assert got == [(0, 0, 0.0), (0, 2, 0.0), (1, 3, once), *[(2, 3, pytest.approx(2 * once))] * 2]


def test_measures_are_those_of_the_rows_written(spark):
    rows = spark.range(10).groupBy((F.col("id") % 3).alias("k")).agg(F.count("*").alias("c"))
    saved, seen = materialize_measured(rows, f"{new_work_dir(spark, 'measured')}/rows", n=F.count("*"), most=F.max("c"))
    assert (saved.count(), seen) == (3, {"n": 3, "most": 4})
    _, seen = materialize_measured(rows.where("c > 9"), f"{new_work_dir(spark, 'measured')}/rows", n=F.count("*"), most=F.max("c"))
    assert seen == {"n": 0, "most": None}
