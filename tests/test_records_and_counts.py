"""Record keys, acceptance, folds, fold counts and class statistics on hand-built rows."""

from __future__ import annotations

import hashlib


from tristat.operators import counting, records

# Raw records (made up for the test, several deliberately malformed) and whether the counting job keeps them.
RAW = [
    ("a b c\t1999\t7\t5\t3", "a b c", True),
    ("a b c", "a b c", True),
    ("a b\t1", "a b", False),
    ("a b \t1", "a b ", False),
    (" a b\t1", " a b", True),
    ("a  b\t1", "a  b", True),
    ("a b c \t1", "a b c ", True),
    ("a b c d\t1", "a b c d", True),
    ('" a b\t1', '" a b', True),
    ("א ב ג\t1", "א ב ג", True),
    ("", "", False),
    ("\t\t", "", False),
    ("   \t1", "   ", False),
]


def _lines(spark, rows):
    data = [("s0", i, line) for i, (line, _, _) in enumerate(rows)]
    return spark.createDataFrame(data, "shard string, record_id bigint, line string")


def test_keys_and_acceptance(spark):
    df = _lines(spark, RAW)
    keys = {r.record_id: r.ngram for r in records.extract_ngrams(df).collect()}
    assert [keys[i] for i in range(len(RAW))] == [k for _, k, _ in RAW]
    kept = {r.record_id for r in records.filter_trigrams(records.extract_ngrams(df)).collect()}
    assert kept == {i for i, (_, _, ok) in enumerate(RAW) if ok}
    counts = counting.fold_counts(records.accepted_records(df))
    total = counting.corpus_total(counts).first().n
    assert total == 8
    assert counts.count() == 7


def test_piece_counts_are_reported(spark):
    df = _lines(spark, RAW)
    got = {r.ngram: r.n_tokens for r in records.filter_trigrams(records.extract_ngrams(df)).collect()}
    assert got["a b c d"] == 4
    assert got[" a b"] == 3
    assert got["a b c "] == 3


def test_null_lines_drop_and_copies_count_once(spark):
    data = [("s", 1, "a b c\t1"), ("s", 1, "a b c\t1"), ("s", 2, None), ("t", 1, "a b c\t2")]
    df = spark.createDataFrame(data, "shard string, record_id bigint, line string")
    counts = counting.fold_counts(records.accepted_records(df)).collect()
    assert len(counts) == 1
    assert counts[0].r0 + counts[0].r1 == 2


def test_fold_is_md5_of_seed_and_ids(spark):
    data = [(f"shard-{i % 3}", i * 7919, "a b c") for i in range(200)]
    df = spark.createDataFrame(data, "shard string, record_id bigint, line string")
    got = {(r.shard, r.record_id): r.fold for r in records.accepted_records(df, seed=42).collect()}
    for (shard, rid), fold in got.items():
        digit = hashlib.md5(f"42:{shard}:{rid}".encode()).hexdigest()[0]
        assert fold == (1 if digit >= "8" else 0)
    assert 0 < sum(got.values()) < len(got)


def test_empty_corpus_total_is_zero(spark):
    df = spark.createDataFrame([], "shard string, record_id bigint, line string")
    counts = counting.fold_counts(records.accepted_records(df))
    assert counting.corpus_total(counts).first().n == 0


def test_quarantine_reasons(spark):
    data = [("s", 1, None), ("s", 2, "a b\t1"), ("s", 2, "a b\t1"), ("s", 3, "a b c\t1"), ("s", 4, "a b c")]
    df = spark.createDataFrame(data, "shard string, record_id bigint, line string")
    got = {(r.record_id, r.reason) for r in records.quarantine_records(df).collect()}
    assert got == {(1, "null_line"), (2, "short_ngram"), (3, "short_ngram")}


def test_ingest_fields(spark):
    data = [
        ("s", 1, "a b c\t1999\t7\t5\t3", None),
        ("s", 2, "a b c\t-5\tx\t1.5\t3\r", None),
        ("s", 3, "a b c\t1\t2\t3\t4\textra\tmore", None),
        ("s", 4, None, None),
    ]
    df = spark.createDataFrame(data, "shard string, record_id bigint, line string, landed_at timestamp")
    got = {r.record_id: r for r in records.ingest_records(df).collect()}
    assert (got[1].year, got[1].match_count, got[1].page_count, got[1].volume_count) == (1999, 7, 5, 3)
    assert (got[2].year, got[2].match_count, got[2].page_count, got[2].volume_count) == (-5, None, None, None)
    assert got[3].extra_fields == 2 and got[1].extra_fields == 0
    assert got[4].ngram is None and got[4].is_trigram is False
