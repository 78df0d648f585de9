"""Misprints against a version that compares every n-gram with every other."""

from __future__ import annotations

import random

from tristat.operators.joins import may_match
from tristat.operators.misprints import find_misprints


def one_apart(x: str, y: str) -> bool:
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    short, long = sorted((x, y), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_equals_comparing_all(spark):
    rng = random.Random(4)
    signs = ["a", "b", "é", "é", "😀", " ", "A"]
    counts = {"a b": 500, "": 3, " ": 2, "a b c": 100, "a b d": 100, "a b cc": 10, "a bc": 9, "a b  c": 11, "x" * 3000 + " y z": 1}
    for _ in range(300):
        text = rng.choice(["a b c", "aa b c", "b a é", "😀 b a"])
        for _ in range(rng.randint(0, 2)):
            i = rng.randrange(len(text) + 1)
            text = text[:i] + rng.choice(["", rng.choice(signs)]) + text[i + rng.randint(0, 1) :]
        counts.setdefault(text, rng.choice([1, 2, 9, 10, 40, 400]))
    want = {}
    for x, n in counts.items():
        found = [(-m, y.encode()) for y, m in counts.items() if m >= 10 * n and len(y.rstrip(" ").split(" ")) >= 3 and one_apart(x, y)]
        if found:
            m, y = min(found)
            want[x] = (n, y.decode(), -m)
    rows = spark.createDataFrame(list(counts.items()), "ngram string, records long")
    assert {r.ngram: (r.records, r.correction, r.correction_records) for r in find_misprints(rows).collect()} == want
    assert len(want) > 30


def test_nothing_frequent(spark):
    assert find_misprints(spark.createDataFrame([("a b c", 1), ("a b d", 2)], "ngram string, records long")).count() == 0


def test_keys_without_partner_are_dropped_before_the_join(spark):
    side = spark.range(2000).selectExpr("xxhash64(id) AS key")
    lists = spark.range(0, 40_000, 4).selectExpr("id", "transform(sequence(id, id + 3), x -> xxhash64(x)) AS keys")
    with may_match(side, "key", 2000) as cut:
        kept = {r.id: r.keys for r in lists.select("id", cut("keys").alias("keys")).collect()}
    assert len(kept) == 10_000 and all(len(kept[i]) == 4 for i in range(0, 2000, 4))
    assert sum(map(len, kept.values())) < 2000 + 38_000 / 40
