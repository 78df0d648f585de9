"""Physical plans: pruned scans, broadcast class joins, no Python and no single-task windows."""

from __future__ import annotations

from tests.conftest import data_dir
from tristat.operators import counting, records
from tristat.plans import model_jobs, over_tables
from tristat.sources.tables import read_table
from tristat.workspace import new_work_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_scan_reads_three_columns(spark):
    df = over_tables.fold_counts(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<record_id:bigint,shard:string,line:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_model_joins_class_tables_by_broadcast(spark):
    lines = read_table(spark, data_dir("sf0.001"), "gram_lines")
    stage = model_jobs.counts_stage(records.accepted_records(lines), new_work_dir(spark, "plan-test"))
    scored = model_jobs.score_stage(stage)
    plan = _plan(scored)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "Window" not in plan
    assert stage.n == scored.agg({"r0": "sum"}).first()[0] + scored.agg({"r1": "sum"}).first()[0]


def test_global_positions_do_not_use_a_single_partition_window(spark):
    df = over_tables.sort_model(spark, data_dir("sf0.001"))
    lines = _plan(df).splitlines()
    # The only single-partition step is the running sum over one row per sort partition.
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "keys=[_part" in lines[i + 1]
    rows = df.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.context.encode(), -r.probability, r.w3.encode()) for r in rows]
    assert keys == sorted(keys)


def test_class_table_is_small(spark):
    counts = over_tables.fold_counts(spark, data_dir("sf0.01"))
    n = counting.corpus_total(counts).first().n
    classes = counting.class_stats(counts).groupBy("fold").count().collect()
    for row in classes:
        assert row["count"] <= 1 + (1 + (1 + 8 * n) ** 0.5) / 2


def test_trigram_counts_combine_before_the_shuffle(spark):
    lines = _plan(over_tables.fold_counts(spark, data_dir("sf0.001"))).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(ngram" in line)
    assert any("partial_sum" in line for line in lines[exchange + 1 :])
    assert any("partial_sum" not in line and "HashAggregate(keys=[ngram" in line for line in lines[:exchange])


def test_folds_without_ids_are_coin_flips(spark):
    df = spark.range(2000).withColumnRenamed("id", "x").withColumn("ngram", records.F.lit("a b c"))
    folds = [r.fold for r in records.assign_folds(df, 7, id_cols=()).collect()]
    assert set(folds) == {0, 1} and 800 < sum(folds) < 1200


def test_top_k_limits_before_the_shuffle(spark):
    lines = _plan(over_tables.context_top_k(spark, data_dir("sf0.001"))).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(context" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange + 1 :])


def test_texts_are_split_once(spark):
    grams = over_tables.trigrams_from_documents(spark, data_dir("sf0.001"))
    plan = grams._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert plan.index("split(") < plan.index("Repartition")


def test_lookup_ranks_through_positions(spark):
    plan = _plan(over_tables.next_word_lookup(spark, data_dir("sf0.001")))
    assert "Window [row_number" not in plan and "Window [rank" not in plan
