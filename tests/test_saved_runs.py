"""Saved stages of earlier runs: strict reading, run failure, tagging and scoring."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tristat.operators import runs
from tristat.plans import over_tables


def _saved(spark, lines_by_run):
    # Stage lines here are made up for the tests; some are deliberately unreadable.
    rows = [(run, "part-r-00000", i, line) for run, lines in lines_by_run.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "run_id bigint, file string, line_no bigint, line string")


def test_bad_line_fails_only_its_run(spark):
    saved = _saved(spark, {1: ["a b c\t1\t2", "a b d\t 1\t2"], 2: ["a b c\t1\t2\textra", "x y z\t+3\t-1"]})
    parsed = runs.parse_counts(saved)
    status = {r.run_id: r for r in runs.run_status(parsed).collect()}
    assert status[1].readable is False and status[1].bad_line_no == 1
    assert status[2].readable is True
    good = runs.readable_lines(parsed).collect()
    assert {(r.run_id, r.ngram, r.r0, r.r1) for r in good} == {(2, "a b c", 1, 2), (2, "x y z", 3, -1)}


@pytest.mark.parametrize(
    "field,ok",
    [("1.0E-4", True), ("0.05", True), ("NaN", True), ("-Infinity", True), (" 2.5\t", True), ("1e5", True),
     ("", False), ("abc", False), ("1.5d", False), ("inf", False), ("0x1p3", False)],
)
def test_score_formats(spark, field, ok):
    saved = _saved(spark, {1: ["a b c\t" + field]})
    row = runs.parse_scores(saved).first()
    assert row.ok is ok


def test_scoring_tags_fails_conflicts_and_unknown_tags(spark):
    good = ["g h i\t1\tNR0", "g h i\t2\tNR1", "g h i\t3\tTR0", "g h i\t5\tTR1", "g h i\t5\tTR1"]
    conflict = ["g h i\t1\tNR0", "g h i\t2\tNR0", "g h i\t2\tNR1", "g h i\t3\tTR01", "g h i\t5\tTR10"]
    unknown = good[:4] + ["g h i\t5\ttr10"]
    tags = _saved(spark, {1: good, 2: conflict, 3: unknown})
    totals = spark.createDataFrame([(1, " 20\n"), (2, "20"), (3, "20")], "run_id bigint, text string")
    scores, status = runs.score_tagged_runs(runs.parse_tags(tags), totals)
    assert {(r.run_id, r.ngram, r.probability) for r in scores.collect()} == {(1, "g h i", 8 / 60)}
    assert {r.run_id: r.readable for r in status.collect()} == {1: True, 2: False, 3: False}


def test_latest_score_wins_and_nan_only_when_alone(spark):
    rows = [(1, "a b c", 0.5), (2, "a b c", 0.25), (1, "a b d", 0.1), (3, "a b e", float("nan")), (3, "a b e", 0.3),
            (4, "a b f", float("nan"))]
    scores = spark.createDataFrame(rows, "run_id bigint, ngram string, probability double")
    got = {r.ngram: (r.probability, r.run_id) for r in runs.upsert_latest_scores(scores).collect()}
    assert got["a b c"] == (0.25, 2) and got["a b d"] == (0.1, 1) and got["a b e"] == (0.3, 3)
    assert got["a b f"][1] == 4 and got["a b f"][0] != got["a b f"][0]


def test_zero_total_scores_like_double_arithmetic(spark):
    import math

    tags = _saved(spark, {1: ["g h i\t1\tNR0", "g h i\t2\tNR1", "g h i\t3\tTR01", "g h i\t5\tTR10",
                              "z z z\t1\tNR0", "z z z\t2\tNR1", "z z z\t0\tTR01", "z z z\t0\tTR10"]})
    totals = spark.createDataFrame([(1, "0")], "run_id bigint, text string")
    scores, _ = runs.score_tagged_runs(runs.parse_tags(tags), totals)
    got = {r.ngram: r.probability for r in scores.collect()}
    assert got["g h i"] == float("inf") and math.isnan(got["z z z"])


def _written(folder):
    """Lines of every file by run, a list for each file."""
    found = {}
    for path in sorted(folder.glob("run_id=*/part-*")):
        found.setdefault(int(path.parent.name.split("=")[1]), []).append(path.read_text().splitlines())
    return found


def _failed(spark, out):
    return {r.run_id for r in spark.read.parquet(f"{out}/failed_runs").collect()}


def test_runs_with_incomplete_statistics_fail_scoring(spark):
    folder = data_dir("odd")
    tags, totals = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("saved_tags", "saved_totals"))
    listed = over_tables.require_complete(spark, folder).select("run_id").distinct()
    _, status = runs.score_tagged_runs(runs.parse_tags(tags), totals)
    incomplete = {r.run_id for r in listed.collect()}
    assert incomplete and incomplete <= {r.run_id for r in status.where("not readable").collect()}
