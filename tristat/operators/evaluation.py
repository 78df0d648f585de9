"""Model quality: split noise across seeds, next-word accuracy and held-out likelihood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import context_of, fold_of, hash_bucket, third_piece
from tristat.operators.estimation import probability
from tristat.operators.joins import BROADCAST_MAX_ROWS, may_match
from tristat.workspace import materialize, new_work_dir


def multi_seed_counts(records: DataFrame, seeds: list[int]) -> DataFrame:
    """Per trigram, its fold counts under every seed's split: ``ngram, r0_<s>, r1_<s>, ...``.

    All seeds share one aggregation, so the records are shuffled once.
    """
    aggs = []
    for s in seeds:
        f = fold_of(s, "shard", "record_id")
        aggs.append(F.sum(F.when(f == 0, 1).otherwise(0)).cast("bigint").alias(f"r0_{s}"))
        aggs.append(F.sum(F.when(f == 1, 1).otherwise(0)).cast("bigint").alias(f"r1_{s}"))
    return records.groupBy("ngram").agg(*aggs)


def multi_seed_class_stats(wide_counts: DataFrame, seeds: list[int]) -> DataFrame:
    """``seed, fold, r, n_r, t_r`` for every seed (a few rows per seed)."""
    pairs = ", ".join(f"{s}, 0, r0_{s}, r1_{s}, {s}, 1, r1_{s}, r0_{s}" for s in seeds)
    long = wide_counts.selectExpr(f"stack({2 * len(seeds)}, {pairs}) AS (seed, fold, r, r_other)")
    return long.groupBy("seed", "fold", "r").agg(
        F.count("*").alias("n_r"), F.sum("r_other").cast("bigint").alias("t_r")
    )


def multi_seed_model(wide_counts: DataFrame, stats: DataFrame, seeds: list[int]) -> DataFrame:
    """Mean, min, max and population standard deviation of each trigram's scores over seeds.

    Every seed's class tables are joined by broadcast (the whole table was
    counted first), so the scores of all seeds sit side by side in one row and
    no shuffle follows the counts.  The spread uses Welford's update, which
    gives exactly 0 when all scores agree.
    """
    small = stats.count() <= BROADCAST_MAX_ROWS

    def hint(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    n = stats.where(F.col("seed") == seeds[0]).agg(F.sum(F.col("r") * F.col("n_r")).cast("bigint").alias("n"))
    out = wide_counts.crossJoin(F.broadcast(n))
    for s in seeds:
        mine = stats.where(F.col("seed") == s)
        s0 = mine.where(F.col("fold") == 0).select(
            F.col("r").alias(f"r0_{s}"), F.col("n_r").alias(f"nr0_{s}"), F.col("t_r").alias(f"tr01_{s}")
        )
        s1 = mine.where(F.col("fold") == 1).select(
            F.col("r").alias(f"r1_{s}"), F.col("n_r").alias(f"nr1_{s}"), F.col("t_r").alias(f"tr10_{s}")
        )
        out = out.join(hint(s0), f"r0_{s}").join(hint(s1), f"r1_{s}")
    scores = F.array(*[probability(f"tr01_{s}", f"tr10_{s}", "n", f"nr0_{s}", f"nr1_{s}") for s in seeds])
    start = F.struct(F.lit(0.0).alias("k"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def step(acc, x):
        k = acc["k"] + 1
        delta = x - acc["mean"]
        mean = acc["mean"] + delta / k
        return F.struct(k.alias("k"), mean.alias("mean"), (acc["m2"] + delta * (x - mean)).alias("m2"))

    moments = F.aggregate(scores, start, step)
    total = F.aggregate(scores, F.lit(0.0), lambda a, x: a + x)
    return out.select(
        "ngram",
        (total / len(seeds)).alias("mean_p"),
        F.array_min(scores).alias("min_p"),
        F.array_max(scores).alias("max_p"),
        F.sqrt(moments["m2"] / moments["k"]).alias("sd_p"),
    )


def is_test_record(shard="shard", record_id="record_id") -> F.Column:
    """Held-out records: md5 of ``test:shard:record_id`` starts with hex 0 or 1 (one eighth)."""
    return hash_bucket("test", shard, record_id).isin("0", "1")


def next_word_accuracy(test_records: DataFrame, model: DataFrame) -> DataFrame:
    """Share of covered held-out records whose next word is the model's top choice.

    Test records are first reduced to ``(context, w3)`` counts and the model to
    one prediction per context (a map-side ``min`` over ``(-p, w3)``), so the
    join sees one row per distinct pair.
    """
    preds = (
        model.select(context_of("ngram").alias("context"), third_piece("ngram").alias("w3"), "probability")
        .groupBy("context")
        .agg(F.min(F.struct((-F.col("probability")).alias("neg"), F.col("w3").alias("w3")))["w3"].alias("pred"))
    )
    tests = test_records.select(
        context_of("ngram").alias("context"), third_piece("ngram").alias("w3")
    ).groupBy("context", "w3").agg(F.count("*").alias("n"))
    j = tests.join(preds, "context", "left")
    out = j.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("test_records"),
        F.coalesce(F.sum(F.when(F.col("pred").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("covered"),
        F.coalesce(F.sum(F.when(F.col("pred") == F.col("w3"), F.col("n"))), F.lit(0)).cast("bigint").alias("correct"),
    )
    return out.withColumn(
        "accuracy",
        F.when(F.col("covered") > 0, F.col("correct").cast("double") / F.col("covered").cast("double")),
    )


def held_out_log_likelihood(test_records: DataFrame, model: DataFrame) -> DataFrame:
    """Mean log2 probability of held-out records whose full key has a positive score."""
    tests = test_records.groupBy("ngram").agg(F.count("*").alias("n"))
    j = tests.join(model.select("ngram", "probability"), "ngram", "left")
    scored = F.col("probability") > 0
    out = j.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("test_records"),
        F.coalesce(F.sum(F.when(scored, F.col("n"))), F.lit(0)).cast("bigint").alias("scored"),
        F.sum(F.when(scored, F.col("n") * F.log2("probability"))).alias("_sum_log"),
    )
    return out.select(
        "test_records",
        "scored",
        F.when(F.col("scored") > 0, F.col("_sum_log") / F.col("scored").cast("double")).alias("mean_log2_p"),
    )



def perplexity_by_group(test_records: DataFrame, model: DataFrame, group: str) -> DataFrame:
    """Per ``group``: held-out records, those with a positive score, mean log2 score and perplexity.

    Test records are reduced to ``(group, ngram)`` counts before the join with
    the model, so a frequent trigram is one row per group.  Of the model, only
    trigrams that may be among them are shuffled.
    """
    work = new_work_dir(test_records.sparkSession, "perplexity-by-group")
    tests = materialize(test_records.groupBy(group, "ngram").agg(F.count("*").alias("n")), f"{work}/tests")
    with may_match(tests.select(F.xxhash64("ngram").alias("h")), "h", tests.count()) as held:
        asked = model.select("ngram", "probability").where(F.size(held(F.array(F.xxhash64("ngram")))) > 0)
        j = tests.join(asked, "ngram", "left")
        scored = F.col("probability") > 0
        out = j.groupBy(group).agg(
            F.sum("n").cast("bigint").alias("test_records"),
            F.coalesce(F.sum(F.when(scored, F.col("n"))), F.lit(0)).cast("bigint").alias("scored"),
            F.sum(F.when(scored, F.col("n") * F.log2("probability"))).alias("_sum_log"),
        )
        out = materialize(out, f"{work}/groups")
    mean = F.when(F.col("scored") > 0, F.col("_sum_log") / F.col("scored").cast("double"))
    return out.select(
        group, "test_records", "scored", mean.alias("mean_log2_p"), F.pow(F.lit(2.0), -mean).alias("perplexity")
    )


def smoothing_calibration(test_records: DataFrame, model: DataFrame) -> DataFrame:
    """Per number ``n`` of training records: distinct trigrams, their summed probability and share of held-out records.

    ``model`` has ``ngram, r0, r1, probability``.  Trigrams found only among the
    held-out records have ``n = 0`` and no probability.
    """
    tests = test_records.groupBy("ngram").agg(F.count("*").alias("tests"))
    scored = model.select("ngram", (F.col("r0") + F.col("r1")).alias("n"), "probability")
    both = scored.join(tests, "ngram", "full").groupBy(F.coalesce("n", F.lit(0).cast("bigint")).alias("n")).agg(
        F.count("*").alias("ngrams"),
        F.sum(F.coalesce("probability", F.lit(0.0))).alias("predicted"),
        F.sum(F.coalesce("tests", F.lit(0))).alias("tests"),
    )
    total = F.broadcast(tests.agg(F.sum("tests").alias("all_tests")))
    return both.crossJoin(total).select("n", "ngrams", "predicted", (F.col("tests") / F.col("all_tests")).alias("observed"))
