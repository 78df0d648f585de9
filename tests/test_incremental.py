"""Incremental counts: any sequence of runs gives the same table as one count of everything."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tristat.operators import counting, records
from tristat.plans import incremental
from tristat.sources.tables import read_table


@pytest.mark.parametrize("cut", ["2026-03-08 12:00:00", "2026-03-10 00:00:00"])
def test_run_during_or_after_a_day_equals_full_count(spark, cut):
    lines = read_table(spark, data_dir("odd"), "gram_lines")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    incremental.merge_landed(lines.where(F.col("landed_at") < F.to_timestamp(F.lit(f"{cut}+00:00"))), table)
    resumed = {tuple(r) for r in incremental.merge_landed(lines, table).collect()}
    again = {tuple(r) for r in incremental.merge_landed(lines, table).collect()}
    once = {tuple(r) for r in incremental.merge_landed(lines, table + "-once").collect()}
    full = {tuple(r) for r in counting.fold_counts(records.accepted_records(lines)).collect()}
    assert resumed == again == once and {r[:3] for r in resumed} == full


def test_run_that_stopped_between_its_commits_is_completed(spark, monkeypatch):
    lines = read_table(spark, data_dir("odd"), "gram_lines")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    commit = incremental.commit_batch

    def stop(df, root, batch):
        if root.endswith("/delta"):
            raise KeyboardInterrupt
        return commit(df, root, batch)

    monkeypatch.setattr(incremental, "commit_batch", stop)
    with pytest.raises(KeyboardInterrupt):
        incremental.merge_landed(lines, table)
    monkeypatch.undo()
    got = {tuple(r)[:3] for r in incremental.merge_landed(lines, table).collect()}
    assert got == {tuple(r) for r in counting.fold_counts(records.accepted_records(lines)).collect()}
