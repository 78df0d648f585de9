"""Next-word lookup over a sorted model: top-k answers, conditionals and request stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import utc_day
from tristat.operators.joins import broadcast_checked
from tristat.operators.ordering import (
    best_per_pair,
    lookup_order,
    number_rows,
    rank_by_position,
    running_total,
    top_k_per_context,
)
from tristat.workspace import new_work_dir

DEFAULT_K = 10


def next_word_lookup(requests: DataFrame, model: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Per request, its ``k`` most probable next words: ``request_id, rank, w3, probability``.

    Contexts match byte for byte.  Only contexts that are asked for are ranked,
    by their rows' places in one sort that spreads a hot context over many
    tasks, whatever ``k`` is.
    """
    pairs = best_per_pair(model.join(asked_contexts(requests, default_k), "context", "left_semi"))
    work = new_work_dir(requests.sparkSession, "lookup")
    positioned = number_rows(pairs, lookup_order(), f"{work}/asked.parquet")
    return answer_requests(requests, rank_by_position(positioned, ties_share_rank=False), default_k)


def asked_contexts(requests: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Every context asked for and the most next words wanted of it: ``context, most``."""
    wanted = requests.where(F.col("context").isNotNull()).groupBy("context")
    return broadcast_checked(wanted.agg(F.max(F.coalesce("k", F.lit(default_k))).alias("most")))


def answer_requests(requests: DataFrame, ranked: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Requests answered from ranked next words (``context, rank, w3, probability``).

    Each context is cut to the most next words wanted of it before requests are joined.
    """
    top = ranked.join(asked_contexts(requests, default_k), "context").where(F.col("rank") <= F.col("most"))
    wanted = requests.select("request_id", "context", F.coalesce("k", F.lit(default_k)).alias("k"))
    return (
        wanted.join(top.select("context", "rank", "w3", "probability"), "context")
        .where(F.col("rank") <= F.col("k"))
        .select("request_id", F.col("rank").cast("int").alias("rank"), "w3", "probability")
    )


def context_top_k(model: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best next words of every context: ``context, rank, w3, probability``."""
    return top_k_per_context(best_per_pair(model), k).select(
        "context", F.col("rank").cast("int").alias("rank"), "w3", "probability"
    )


def normalized_next_word(model: DataFrame) -> DataFrame:
    """Scores rescaled to sum to one within each context (null when the sum is 0)."""
    pairs = best_per_pair(model)
    sums = pairs.groupBy("context").agg(F.sum("probability").alias("_sum"))
    return pairs.join(sums, "context").select(
        "context",
        "w3",
        "probability",
        F.when(F.col("_sum") > 0, F.col("probability") / F.col("_sum")).alias("p"),
    )


def lookup_request_stats(requests: DataFrame, model_contexts: DataFrame) -> DataFrame:
    """Per UTC day: requests, requests whose context is in the model, null contexts, top context.

    Requests are first reduced to one row per (day, context), so a context
    asked very often is a single row.  The distinct asked contexts (counted,
    then broadcast when small) are matched against the model's contexts with
    an inner join that leaves the model side unshuffled.
    """
    per_ctx = requests.groupBy(utc_day("asked_at").alias("day"), "context").agg(F.count("*").alias("n"))
    asked = broadcast_checked(per_ctx.where(F.col("context").isNotNull()).select("context").distinct())
    known = model_contexts.select("context").join(asked, "context").distinct().withColumn("_known", F.lit(True))
    marked = per_ctx.join(broadcast_checked(known), "context", "left")
    return marked.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.sum(F.when(F.col("context").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_context"),
        F.min(
            F.when(
                F.col("context").isNotNull(),
                F.struct((-F.col("n")).alias("neg"), F.col("context").alias("c")),
            )
        )["c"].alias("top_context"),
    )


def next_word_entropy(model: DataFrame) -> DataFrame:
    """Per context: continuations and the entropy (bits) of its next-word distribution.

    With ``s`` the sum of a context's scores ``p``, the entropy of the shares
    ``p / s`` is ``log2(s) - sum(p * log2(p)) / s``, so one aggregation that
    combines before the shuffle gives it.  Contexts whose scores sum to 0 have
    no distribution and get a null entropy.  A low
    entropy marks a context whose next word is nearly certain, a high one a
    context where a lookup must return many candidates.
    """
    p = F.col("probability")
    sums = best_per_pair(model).groupBy("context").agg(
        F.count("*").alias("continuations"),
        F.count_if(p > 0).alias("_seen"),
        F.sum(p).alias("_sum"),
        F.sum(F.when(p > 0, p * F.log2(p)).otherwise(F.lit(0.0))).alias("_logs"),
        F.max(p).alias("_top"),
    )
    # A single word has no entropy; rounding must not give it any.
    bits = F.when(F.col("_seen") == 1, F.lit(0.0)).otherwise(F.log2("_sum") - F.col("_logs") / F.col("_sum"))
    return sums.select(
        "context",
        "continuations",
        F.when(F.col("_sum") > 0, bits).alias("entropy_bits"),
        F.when(F.col("_sum") > 0, F.col("_top") / F.col("_sum")).alias("top_p"),
    )


def context_shard_plan(per_context: DataFrame, capacity: int, work: str) -> DataFrame:
    """Assign contexts, in UTF-8 byte order, to lookup shards of about ``capacity`` continuations.

    A context goes to shard ``floor(continuations of all earlier contexts /
    capacity)``, so shards are contiguous context ranges (a lookup finds its
    shard by range) and each holds at most ``capacity`` plus one context's
    continuations.  The running total is computed without a single-task window.
    """
    totals = running_total(
        per_context.select("context", "continuations"),
        [F.col("context").asc()],
        "continuations",
        f"{work}/ordered.parquet",
    )
    return totals.select(
        "context",
        F.col("continuations").cast("bigint").alias("continuations"),
        F.floor(F.col("before") / F.lit(capacity)).cast("bigint").alias("shard"),
    )
