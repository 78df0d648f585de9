"""Comma terms and tail tokens on hand-built lines."""

from __future__ import annotations

from tristat.operators import terms

# Text lines made up for the test, with stray commas, tabs and control characters.
COMMA_LINES = ["a,b, a", "hello world", "a,,b,,", ",a", "", ",,", "a, ", "\tx\t,straße"]
COMMA_EXPECTED = {"A": 5, "": 4, "B": 2, "HELLO WORLD": 1, "X": 1, "STRASSE": 1}

TAIL_LINES = ["a b c\t1999\t7", "  a  b", "solo", "", "a b\xa0c"]
TAIL_EXPECTED = {"b": 2, "c": 1, "1999": 1, "7": 1, "b\xa0c": 1}


def _lines(spark, lines):
    return spark.createDataFrame([(i, "f", s) for i, s in enumerate(lines)], "line_no bigint, source string, line string")


def test_comma_terms(spark):
    got = {r.term: r.n for r in terms.term_counts(_lines(spark, COMMA_LINES)).collect()}
    assert got == COMMA_EXPECTED


def test_comma_term_places(spark):
    got = [(r.line_no, r.pos, r.term) for r in terms.explode_terms(_lines(spark, ["a,,b,,", ",,", "", "ﬁ ,İ"])).collect()]
    assert sorted(got) == [(0, 0, "A"), (0, 1, ""), (0, 2, "B"), (2, 0, ""), (3, 0, "FI"), (3, 1, "İ")]


def test_trim_keeps_no_break_and_zero_width_spaces(spark):
    line = "\x01 a\xa0,​b\x1f"
    got = sorted(r.term for r in terms.explode_terms(_lines(spark, [line])).collect())
    assert got == sorted(["A\xa0", "​B"])


def test_tail_tokens(spark):
    got = {r.term: r.n for r in terms.tail_token_counts(_lines(spark, TAIL_LINES)).collect()}
    assert got == TAIL_EXPECTED
    places = [(r.line_no, r.pos, r.term) for r in terms.explode_tail_tokens(_lines(spark, TAIL_LINES)).collect()]
    assert (0, 2, "b") in places and (1, 2, "b") in places and all(p >= 2 for _, p, _ in places)


def test_terms_by_source_shares(spark):
    df = spark.createDataFrame([(1, "x", "a,b"), (2, "x", "a"), (3, "y", "c")], "line_no bigint, source string, line string")
    got = {(r.source, r.term): (r.n, r.share) for r in terms.term_counts_by_source(df).collect()}
    assert got == {("x", "A"): (2, 2 / 3), ("x", "B"): (1, 1 / 3), ("y", "C"): (1, 1.0)}


def test_record_tokens_are_shuffled_once_per_term_not_per_record(spark, capsys):
    rows = [("s", 1, "a b b c"), ("s", 2, "b  b\tc"), ("s", 3, ""), ("s", 4, "a"), ("t", 1, "x c é 😀 é")]
    found = terms.record_field_tokens(spark.createDataFrame(rows, "shard string, record_id long, line string"))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert {(r.term, r.n, r.records) for r in found.collect()} == {("b", 3, 2), ("c", 3, 3), ("é", 2, 1), ("😀", 1, 1)}
