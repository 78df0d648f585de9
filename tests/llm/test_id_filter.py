"""The id bitmap never misses a held id."""

import random

from tristat.llm.id_filter import BITS, may_hold


def test_holds_all_ids_and_few_others(spark):
    rng = random.Random(1)
    held = {0, 1, 2, -1, 32767, 32768, 32769, BITS - 1, BITS, 1 << 40, *(rng.randrange(-(1 << 50), 1 << 50) for _ in range(2000))}
    others = {rng.randrange(1 << 50) for _ in range(2000)} - held
    ids = spark.createDataFrame([(i,) for i in held] + [(None,)], "id bigint")
    rows = spark.createDataFrame([(i,) for i in held | others] + [(None,)], "key bigint")
    with may_hold(ids, "id") as test:
        got = {r.key for r in rows.where(test("key")).collect()}
    assert held <= got and None not in got and len(got - held) < 20
