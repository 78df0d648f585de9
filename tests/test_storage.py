"""TSV stages, total files, sorted and sharded exports, SequenceFiles: written and read back."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tristat.plans import model_jobs
from tristat.operators import estimation, terms
from tristat.sources import tsv


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_counts_round_trip_byte_for_byte(spark):
    rows = [('" a b', 1, 2), (" a b", 0, 1), ("a b c\r", 3, 0), ("א ב ג", 5, 5), ("a  b", 1, 1)]
    df = spark.createDataFrame(rows, "ngram string, r0 bigint, r1 bigint")
    path = os.path.join(_tmp(), "counts")
    tsv.write_tsv(df, path, "ngram", "r0", "r1")
    back = {tuple(r) for r in tsv.read_stage(spark, path, "counts").collect()}
    assert back == set(rows)
    with pytest.raises(Exception):
        tsv.write_tsv(df, path, "ngram", "r0", "r1")


# Deliberately malformed counts lines, made up for the test.
@pytest.mark.parametrize("line", ["a b c\t1", "a b c\tx\t1", "a b c\t1.5\t2", ""])
def test_unreadable_counts_line_fails(spark, line):
    path = os.path.join(_tmp(), "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-00000"), "w") as f:
        f.write("a b d\t1\t1\n" + line + "\n")
    with pytest.raises(Exception):
        tsv.read_stage(spark, path, "counts").collect()


def test_extra_field_is_ignored(spark):
    path = os.path.join(_tmp(), "extra")
    os.makedirs(path)
    with open(os.path.join(path, "part-00000"), "w") as f:
        f.write("a b c\t1\t2\textra\n")
    assert [tuple(r) for r in tsv.read_stage(spark, path, "counts").collect()] == [("a b c", 1, 2)]


def test_stage_lines_are_split_once(spark):
    path = os.path.join(_tmp(), "tags")
    rows = [("a b c", 3, "NR0"), ("a b c", 4, "TR0"), ("a b c", 5, "other"), ("", 6, "NR1")]
    tsv.write_tsv(spark.createDataFrame(rows, "ngram string, value bigint, tag string"), path)
    read = tsv.read_stage(spark, path, "tagged")
    assert sorted(tuple(r) for r in read.collect()) == sorted(rows)
    wide = estimation.assemble_stats(estimation.union_stats(read, read))
    assert wide._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2
    assert sorted(tuple(r) for r in wide.collect()) == [("", None, 6, None, None), ("a b c", 3, None, 4, None)]


def test_total_is_bare_digits(spark):
    path = os.path.join(_tmp(), "N.txt")
    tsv.write_total(spark.createDataFrame([(20,)], "n bigint"), path)
    with open(path, "rb") as f:
        assert f.read() == b"20"
    assert tsv.read_total(spark, path).first().n == 20


def test_sorted_model_files_in_name_order(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(f"c{i % 37:02d} x w{i % 11}", (i * 7919 % 1000) / 1000.0) for i in range(500)]
    df = spark.createDataFrame(rows, "ngram string, probability double")
    order = [F.split("ngram", " ")[0], F.col("probability").desc(), F.col("ngram")]
    expected = [f"{g}\t{p}" for g, p in sorted(rows, key=lambda r: (r[0].split(" ")[0], -r[1], r[0]))]
    for single in (False, True):
        out = os.path.join(_tmp(), "model")
        tsv.write_sorted_model(df, order, out, single)
        parts = sorted(glob.glob(os.path.join(out, "part-*")))
        assert (len(parts) == 1) == single
        written = []
        for part in parts:
            with open(part, encoding="utf-8") as f:
                written += f.read().splitlines()
        assert written == expected
        read = tsv.lines_in_order(spark, out, os.path.join(_tmp(), "lines")).orderBy("position").collect()
        assert [tuple(r) for r in read] == list(enumerate(expected, 1))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_lines_of_one_model_file_are_numbered_without_reading_it(spark):
    # Made-up keys: two equal rows, and one that ends in a carriage return.
    rows = [("a b d", 0.5), ("a b c", 0.25), ("a b c", 0.25), ("a b e\r", 1e-7)]
    for given in (rows, []):
        out, work = os.path.join(_tmp(), "model"), os.path.join(_tmp(), "lines")
        model = spark.createDataFrame(given, "ngram string, probability double")
        read = tsv.write_sorted_model(model, [F.col("ngram")], out, True, work)
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "Window" not in plan and "Join" not in plan
        expected = ["a b c\t0.25", "a b c\t0.25", "a b d\t0.5", "a b e\r\t1.0E-7"] if given else []
        assert [tuple(r) for r in read.orderBy("position").collect()] == list(enumerate(expected, 1))
        again = tsv.lines_in_order(spark, out, os.path.join(_tmp(), "lines")).orderBy("position").collect()
        assert [tuple(r) for r in again] == list(enumerate(expected, 1))


def test_part_files_come_from_one_global_sort(spark):
    """Blocks of a file that several tasks read keep their order, too."""
    rows = [(f"a b w{i:05d}", i / 7) for i in range(5_000)]
    out = os.path.join(_tmp(), "model")
    tsv.write_sorted_model(spark.createDataFrame(rows, "ngram string, probability double"), [F.col("ngram")], out, True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    read = tsv.lines_in_order(spark, out, os.path.join(_tmp(), "lines"))
    got = [tuple(r) for r in read.orderBy("position").collect()]
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, f"{g}\t{p}") for i, (g, p) in enumerate(rows, 1)]


def test_one_model_file_is_sorted_by_many_tasks(spark):
    elsewhere = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def key(ngram):
        elsewhere.add(TaskContext.get().partitionId())
        return ngram

    model = spark.range(1_000).repartition(4).select(F.format_string("a b w%04d", "id").alias("ngram"), F.lit(0.5).alias("probability"))
    out = os.path.join(_tmp(), "model")
    tsv.write_sorted_model(model, [key("ngram")], out, True)
    assert elsewhere.value > 0
    (part,) = glob.glob(os.path.join(out, "part-*"))
    with open(part, encoding="utf-8") as f:
        assert f.read().splitlines() == [f"a b w{i:04d}\t0.5" for i in range(1_000)]


def test_probabilities_print_like_java(spark):
    df = spark.createDataFrame([("a b c", 1e-4), ("a b d", 0.05), ("a b e", 0.0)], "ngram string, probability double")
    got = [r.v for r in df.select(tsv.tsv_line("ngram", "probability").alias("v")).collect()]
    assert got == ["a b c\t1.0E-4", "a b d\t0.05", "a b e\t0.0"]


def test_write_by_initial_shards(spark):
    lines = spark.createDataFrame([("x b c\t1999\t7",), ("y b Ab",)], "line string")
    freqs = terms.with_initial(terms.tail_token_counts(lines))
    out = os.path.join(_tmp(), "shards")
    tsv.write_by_initial(freqs, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "initial=*")))
    assert folders == ["initial=1", "initial=7", "initial=A", "initial=b", "initial=c"]
    with open(glob.glob(os.path.join(out, "initial=b", "part-*"))[0]) as f:
        assert f.read().splitlines() == ["b\t2"]


def test_sequence_file_records(spark):
    root = os.path.join(_tmp(), "seq files")
    lines = ["a b c\t1\r", "", " a  b\t2 ", "é e\u0301"]
    want = []
    for shard in ("one.seq", "deep/er/a+b c%20.seq"):
        pairs = [(2**40 + i, line) for i, line in enumerate(lines)]
        spark.sparkContext.parallelize(pairs, 2).saveAsSequenceFile(os.path.join(root, shard))
        want += [(shard, *p) for p in pairs]
    assert sorted(tuple(r) for r in tsv.read_records(spark, root).collect()) == sorted(want)


def test_shards_read_in_name_order_are_sorted(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    rows = [(f"a{i:04d}", i) for i in range(400)] + [(f"b{i:03d}", i) for i in range(50)]
    freqs = terms.with_initial(spark.createDataFrame(rows, "term string, n bigint"))
    out = os.path.join(_tmp(), "many")
    tsv.write_by_initial(freqs, out)
    got = []
    for part in sorted(glob.glob(os.path.join(out, "initial=a", "part-*"))):
        with open(part) as f:
            got += [line.split("\t")[0] for line in f.read().splitlines()]
    assert got == [f"a{i:04d}" for i in range(400)]
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_written_model_lines_follow_sorted_model(spark):
    from tests.conftest import data_dir
    from tristat.plans import over_tables

    lines = over_tables.write_sorted_model(spark, data_dir("odd")).orderBy("position").collect()
    model = over_tables.sort_model(spark, data_dir("odd")).orderBy("position").collect()
    assert [r.position for r in lines] == [r.position for r in model] == list(range(1, len(model) + 1))
    for written, row in zip(lines, model):
        ngram, prob = written.line.split("\t")
        assert ngram == row.ngram and float(prob) == row.probability


@pytest.mark.parametrize("text", ["n=20", "", "2.5"])
def test_unreadable_total_fails(spark, text):
    path = os.path.join(_tmp(), "N.txt")
    with open(path, "w") as f:
        f.write(text)
    with pytest.raises(ValueError):
        tsv.read_total(spark, path)


def test_null_total_gives_no_number(spark):
    from tristat.functions.text import ieee_divide

    df = spark.createDataFrame([(1.0, None), (None, 0.0), (1.0, 0.0)], "a double, b double")
    assert [r[0] for r in df.select(ieee_divide(F.col("a"), F.col("b"))).collect()] == [None, None, float("inf")]


def test_plain_text_lines_may_end_in_crlf(spark):
    path = os.path.join(_tmp(), "lines.txt")
    with open(path, "wb") as f:
        f.write(b"a,b,\r\nc\n")
    assert [r.line for r in tsv.read_lines(spark, path).collect()] == ["a,b,", "c"]


def test_scores_of_two_calls_merge_into_one_table(spark):
    from tristat.operators.runs import merge_scores

    schema = "run_id bigint, ngram string, probability double"
    old, new = [(1, "a b c", 0.5), (1, "a b d", 0.1)], [(2, "a b c", 0.25)]
    table = os.path.join(_tmp(), "scores")
    merge_scores(spark.createDataFrame(new, schema), table)
    two = merge_scores(spark.createDataFrame(old, schema), table)
    one = merge_scores(spark.createDataFrame(old + new, schema), table + "-once")
    assert sorted(map(tuple, two.collect())) == sorted(map(tuple, one.collect())) == [("a b c", 0.25, 2), ("a b d", 0.1, 1)]


def test_each_saved_tag_stage_is_written_on_its_own(spark, tmp_path):
    rows = [("s", i, f"a b {'cde'[i % 3]}\t2000\t1") for i in range(12)]
    lines = spark.createDataFrame(rows, "shard string, record_id long, line string")
    assert model_jobs.build_trigram_model_staged(lines, f"{tmp_path}/job").count() == 3
    for name in ("NR", "TR"):
        assert (tmp_path / "job/tags" / f"stage={name}" / "_SUCCESS").exists()
