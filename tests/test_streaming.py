"""Streaming jobs: restarts neither lose nor double count, repeated deliveries across batches count once."""

from __future__ import annotations

import os
import tempfile

from tristat.streaming import jobs


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land(spark, base, name, rows):
    spark.createDataFrame(rows, "record_id bigint, shard string, line string, landed_at timestamp").coalesce(1).write.mode(
        "append"
    ).parquet(os.path.join(base, "gram_lines.parquet"))


def test_fold_counts_survive_restart_and_redelivery(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    base, out = _tmp(), os.path.join(_tmp(), "state")
    _land(spark, base, "gram_lines", [(1, "s", "a b c\t1", t), (2, "s", "a b c\t1", t), (3, "s", "x y\t1", t)])
    first = {tuple(r) for r in jobs.stream_fold_counts(spark, base, out).collect()}
    assert sum(r0 + r1 for _, r0, r1 in first) == 2
    # A second batch redelivers record 1 and adds record 4.
    _land(spark, base, "gram_lines", [(1, "s", "a b c\t1", t), (4, "s", "a b c\t1", t), (5, "s", None, t)])
    second = {tuple(r) for r in jobs.stream_fold_counts(spark, base, out).collect()}
    assert sum(r0 + r1 for _, r0, r1 in second) == 3
    # Restarting with nothing new changes nothing.
    again = {tuple(r) for r in jobs.stream_fold_counts(spark, base, out).collect()}
    assert again == second
    total = jobs.stream_corpus_total(spark, base, os.path.join(_tmp(), "total")).first()
    assert (total.n, total.n0 + total.n1) == (3, 3)
    quarantined = jobs.stream_quarantine(spark, base, os.path.join(_tmp(), "q")).collect()
    assert {(r.record_id, r.reason) for r in quarantined} == {(3, "short_ngram"), (5, "null_line")}


def test_model_is_republished_after_each_batch(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    base, out = _tmp(), os.path.join(_tmp(), "model")
    _land(spark, base, "gram_lines", [(i, "s", f"a b w{i % 3}\t1", t) for i in range(30)])
    first = jobs.stream_trigram_model(spark, base, out)
    assert first.count() == 3
    _land(spark, base, "gram_lines", [(100 + i, "s", f"a c w{i % 2}\t1", t) for i in range(10)])
    second = jobs.stream_trigram_model(spark, base, out)
    rows = second.orderBy("position").collect()
    assert [r.context for r in rows] == ["a b"] * 3 + ["a c"] * 2


def test_bounded_state_still_drops_redeliveries(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    base, out = _tmp(), os.path.join(_tmp(), "bounded")
    _land(spark, base, "gram_lines", [(1, "s", "a b c\t1", t), (2, "s", "a b c\t1", t)])
    jobs.stream_fold_counts(spark, base, out, max_delay="7 days")
    _land(spark, base, "gram_lines", [(1, "s", "a b c\t1", t), (3, "s", "a b c\t1", t + dt.timedelta(hours=5))])
    rows = jobs.stream_fold_counts(spark, base, out, max_delay="7 days").collect()
    assert sum(r.r0 + r.r1 for r in rows) == 3


def test_compacted_counts_equal_the_sum_of_batches(spark, monkeypatch):
    import datetime as dt

    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    base, out = _tmp(), os.path.join(_tmp(), "compacted")
    expected = 0
    for k in range(5):
        _land(spark, base, "gram_lines", [(10 * k + i, "s", f"a b w{i}\t1", t) for i in range(3)])
        expected += 3
        rows = jobs.stream_fold_counts(spark, base, out).collect()
        assert sum(r.r0 + r.r1 for r in rows) == expected
    assert os.path.isdir(os.path.join(out, "counts", "snapshot"))


def test_answers_and_landing_report_survive_restart(spark):
    from tests.conftest import data_dir

    base = data_dir("odd")
    out = os.path.join(_tmp(), "answers")
    first = {tuple(r) for r in jobs.stream_next_word_answers(spark, base, out).collect()}
    again = jobs.stream_next_word_answers(spark, base, out).collect()
    assert len(again) == len(first) and {tuple(r) for r in again} == first
    out = os.path.join(_tmp(), "landing")
    report = {tuple(r) for r in jobs.hourly_landing(spark, base, out).collect()}
    assert {tuple(r) for r in jobs.hourly_landing(spark, base, out).collect()} == report


def _landed_twice(spark):
    """A table folder with one batch, and what its counts must add up to."""
    import datetime as dt

    base = _tmp()
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    _land(spark, base, "gram_lines", [(i, "s", f"a b w{i % 3}\t1", t) for i in range(12)])
    return base, 12


def test_first_restart_after_a_stop_behind_the_sink_commit_succeeds(spark):
    base, total = _landed_twice(spark)
    out = os.path.join(_tmp(), "stopped")
    jobs.stream_fold_counts(spark, base, out)
    # As if the query had stopped before it noted the batch as done.
    for name in os.listdir(f"{out}/checkpoint/commits"):
        os.remove(f"{out}/checkpoint/commits/{name}")
    assert sum(r.r0 + r.r1 for r in jobs.stream_fold_counts(spark, base, out).collect()) == total


def test_half_written_marker_loses_nothing(spark):
    base, total = _landed_twice(spark)
    out = os.path.join(_tmp(), "half")
    marker = f"{out}/counts/delta/_commits/batch={0:012d}"
    os.makedirs(os.path.dirname(marker))
    open(marker, "w").close()
    assert sum(r.r0 + r.r1 for r in jobs.stream_fold_counts(spark, base, out).collect()) == total
