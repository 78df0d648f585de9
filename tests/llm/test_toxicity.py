"""Toxicity: the segment scan against brute force, and held-out accuracy."""

import random

import numpy as np

from tristat.llm.toxicity import fit, score_toxicity, segments


def brute(scores, offset=0):
    """Maximal segments: the best one, then those of what lies left and right of it."""
    best = max(
        ((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,), key=lambda x: x[:2]
    )
    if best[0] <= 0:
        return []
    total, _, a, b = best
    return brute(scores[:a], offset) + [(a + offset, b - 1 + offset, total)] + brute(scores[b:], b + offset)


def test_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        # Powers of two make all partial sums exact and different.
        scores = [rng.choice([-1, 1]) * rng.randint(1, 10**6) / 1024 for _ in range(rng.randint(0, 14))]
        assert segments(np.array(scores)) == brute(scores)


def corpus(rng, n):
    """Made-up texts; the toxic ones hold forms of two invented stems."""
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        w = ["".join(rng.choices(["ba", "lo", "mi", "té"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        if toxic:
            for _ in range(3):
                w.insert(rng.randint(0, len(w)), rng.choice(["Grumph", "zork"]) + rng.choice(["el", "ish", "on", "ut", "ak"]) + rng.choice(["a", "o", ""]))
        rows.append((i, " ".join(w), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = corpus(random.Random(7), 1500)
    documents = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (-1, "", "x"), (-2, None, "x"), (-2, None, "x")], "doc_id int, text string, TOXICITY string").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (5, None), (-1, 0), (7, 9)], "doc_id int, toxic int")
    scored = score_toxicity(documents, fit(documents, labels))
    got = {r.doc_id: r for r in scored.collect()}
    assert scored.count() == len(rows) + 4
    held = [(got[i].toxicity >= 0.5) == bool(y) for i, _, y in rows if i % 3 == 0]
    assert sum(held) / len(held) > 0.97
    assert got[-1].toxicity < 0.5 and got[-1].toxic_passages == [] and got[None].toxicity < 0.5
    for i, t, y in rows:
        if y and got[i].toxic_passages:
            p = got[i].toxic_passages[0]
            assert any(w.startswith(("Grumph", "zork")) for w in t.split()[p.first : p.last + 1])


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, toxic int")
    assert score_toxicity(documents, fit(documents, labels)).first().toxicity < 0.5
    assert score_toxicity(documents.limit(0), fit(documents.limit(0), labels)).count() == 0
