"""Source mixing: the schedule's deviation, and that every row is placed once."""

import random

from pyspark.sql import functions as F

from tristat.llm.mixing import mix, schedule


def test_deviation_stays_under_one_block():
    rng = random.Random(2)
    for _ in range(30):
        n = rng.randint(1, 9)
        weights = [rng.choice([1, 1, 2, 3, 7, 50]) for _ in range(n)]
        blocks = [rng.randint(1, 200) for _ in range(n)]
        slots = schedule(blocks, weights)
        assert sorted(slots) == [(s, b) for s in range(n) for b in range(blocks[s])]
        done = [0] * n
        for t, (s, b) in enumerate(slots, 1):
            assert b == done[s]
            done[s] += 1
            if all(d < k for d, k in zip(done, blocks)):  # all sources still have blocks
                assert all(abs(d - t * w / sum(weights)) < 1 + 1e-9 for d, w in zip(done, weights))


def test_sources_without_weight_come_last():
    assert [s for s, _ in schedule([2, 3, 2], [1, 0, 1])] in ([0, 2, 0, 2, 1, 1, 1], [2, 0, 2, 0, 1, 1, 1])


def test_every_row_once_and_prefixes_hold_the_mix(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "x" * rng.randint(0, 50), "s") for i in range(6000)]
    rows += [(None, "a", None, "s")] * 3 + [(1, "b", "", "s")] * 2
    documents = spark.createDataFrame(rows, "doc_id int, source string, text string, SLOT string").repartition(5)
    mixed = mix(documents, {"a": 1, "b": 1, "c": 2}, blocks=300)
    out = mixed.collect()
    assert mixed.columns == ["doc_id", "source", "text", "slot"]
    assert sorted(map(repr, (tuple(r)[:3] for r in out))) == sorted(repr(r[:3]) for r in rows)
    assert [r.slot for r in out] == sorted(r.slot for r in out)
    head = out[:1200]
    share = {s: sum(len(r.text or "") + 1 for r in head if r.source == s) for s in ("a", "b", "c", None)}
    total = sum(share.values())
    assert share[None] == 0
    assert abs(share["c"] / total - 0.5) < 0.03 and abs(share["a"] / total - 0.25) < 0.03


def test_runs_without_python_and_on_an_empty_table(spark):
    documents = spark.createDataFrame([(1, "a", "x")], "doc_id int, source string, text string")
    plan = mix(documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert mix(documents.where(F.lit(False))).collect() == []
