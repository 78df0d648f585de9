"""Next words for any context, from a mix of trigram, word-pair and word frequencies.

A word ``w`` after ``a b`` gets ``p = x3 * f3 + x2 * f2 + x1 * f1``: its share of
the training records after ``a b``, after ``b``, and of all.  The weights are
those that make held-out records most probable.

A request never meets the whole vocabulary.  ``p`` is at least what a shorter
context alone gives, and equal to it for words never seen after the longer one.
So the ``k`` best words are among the ``k`` best of three lists: the context's
own, that of its second word, and that of all words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tristat.functions.text import context_of, third_piece
from tristat.operators.joins import broadcast_checked
from tristat.operators.lookup import DEFAULT_K, answer_requests, asked_contexts
from tristat.operators.ordering import lookup_order, number_rows, rank_by_position
from tristat.workspace import materialize, new_work_dir


@dataclass
class Shares:
    """Shares of training records: ``context, b, w, f3``; ``b, w, f2, f1``; and ``w, f1``."""

    after_two: DataFrame
    after_one: DataFrame
    alone: DataFrame


def split_grams(records: DataFrame) -> DataFrame:
    """``context, b, w`` of each record: pieces one and two of its key, piece two, and piece three."""
    context = context_of("ngram")
    return records.select(context.alias("context"), F.substring_index(context, " ", -1).alias("b"), third_piece("ngram").alias("w"))


def word_shares(train: DataFrame, work: str) -> Shares:
    """Count training records once and derive the shares of all three lengths."""
    grams = materialize(split_grams(train).groupBy("context", "b", "w").agg(F.count("*").alias("n")), f"{work}/grams")
    pairs = materialize(grams.groupBy("b", "w").agg(F.sum("n").alias("n")), f"{work}/pairs")
    words = materialize(pairs.groupBy("w").agg(F.sum("n").alias("n")), f"{work}/words")

    def share(counts: DataFrame, of: list[str], name: str) -> DataFrame:
        total = counts.groupBy(*of).agg(F.sum("n").alias("total"))
        joined = counts.join(total, of) if of else counts.crossJoin(F.broadcast(total))
        return joined.withColumn(name, F.col("n") / F.col("total")).drop("n", "total")

    alone = materialize(share(words, [], "f1"), f"{work}/f1")
    after_one = materialize(share(pairs, ["b"], "f2").join(alone, "w").select("b", "w", "f2", "f1"), f"{work}/f2")
    return Shares(share(grams, ["context"], "f3"), after_one, alone)


def held_out_shares(tests: DataFrame, shares: Shares) -> DataFrame:
    """``f3, f2, f1, n`` of each distinct held-out trigram whose word occurs in training; 0 where a share is missing."""
    grams = split_grams(tests).groupBy("context", "b", "w").agg(F.count("*").alias("n"))
    found = (
        grams.join(shares.alone, "w")
        .join(shares.after_one.drop("f1"), ["b", "w"], "left")
        .join(shares.after_two.drop("b"), ["context", "w"], "left")
    )
    return found.select(F.coalesce("f3", F.lit(0.0)).alias("f3"), F.coalesce("f2", F.lit(0.0)).alias("f2"), "f1", "n")


def best_step(gradient: np.ndarray, curvature: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The step that makes a concave quadratic greatest, keeping both weights and their rest non-negative.

    The best point is that of the whole plane if it is allowed, else it lies on an edge or a corner of the triangle.
    """
    flat = curvature + 1e-12 * np.trace(curvature) * np.eye(2)
    steps = [np.linalg.solve(flat, -gradient)] if np.linalg.det(flat) else []
    corners = np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    for i in range(3):
        start, along = corners[i] - at, corners[(i + 1) % 3] - corners[i]
        bend = along @ curvature @ along
        rise = along @ (gradient + curvature @ start)
        t = np.clip(-rise / bend, 0, 1) if bend < 0 else float(rise > 0)
        steps.append(start + t * along)
    allowed = [s for s in steps if (at + s).min() >= -1e-15 and (at + s).sum() <= 1 + 1e-15]
    return max(allowed, key=lambda s: gradient @ s + s @ curvature @ s / 2)


def learn_weights(held_out: DataFrame, rounds: int = 100) -> tuple[float, float, float]:
    """Weights ``x3, x2, x1`` that maximise the records' summed log probability, to three decimals.

    Each round is one aggregation over ``f3, f2, f1, n``: the sum, its slope and
    its curvature at a point.  The sum is concave, so Newton steps within the
    allowed weights, halved when they don't improve it, lead to the maximum.
    Without held-out records the weights stay equal.
    """
    d3, d2 = F.col("f3") - F.col("f1"), F.col("f2") - F.col("f1")

    def measure(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        p = F.lit(float(x[0])) * F.col("f3") + F.lit(float(x[1])) * F.col("f2") + F.lit(float(max(0.0, 1 - x.sum()))) * F.col("f1")
        possible = F.when(p > 0, p)

        def total(c: Column) -> Column:
            return F.sum(F.col("n") * c)

        row = held_out.agg(
            F.count("*"), F.count_if(p <= 0), total(F.ln(possible)), total(d3 / possible), total(d2 / possible),
            total(-d3 * d3 / possible / possible), total(-d3 * d2 / possible / possible), total(-d2 * d2 / possible / possible),
        ).first()
        if not row[0]:
            return 0.0, np.zeros(2), np.zeros((2, 2))
        if row[1]:
            return -np.inf, np.zeros(2), np.zeros((2, 2))
        return row[2], np.array(row[3:5]), np.array([[row[5], row[6]], [row[6], row[7]]])

    x = np.array([1 / 3, 1 / 3])
    value, gradient, curvature = measure(x)
    step = best_step(gradient, curvature, x) if gradient.any() else np.zeros(2)
    for _ in range(rounds):
        if abs(step).max() < 1e-7:
            break
        tried = measure(x + step)
        if tried[0] < value:
            step = step / 2
            continue
        x, (value, gradient, curvature) = x + step, tried
        step = best_step(gradient, curvature, x)
    x3, x2 = (round(float(v), 3) for v in x)
    return x3, x2, round(1 - x3 - x2, 3)


def interpolated_next_word(requests: DataFrame, shares: Shares, weights: tuple[float, float, float], default_k: int = DEFAULT_K) -> DataFrame:
    """``request_id, rank, w3, p``: the ``k`` training words of highest ``p`` for each request.

    Trailing spaces of a context don't count; one without a space has no first
    word.  Requests with a null context have no rows.
    """
    work = new_work_dir(requests.sparkSession, "interpolated")
    x3, x2, x1 = (F.lit(x) for x in weights)
    cleaned = requests.withColumn("context", F.rtrim("context"))
    asked = asked_contexts(cleaned, default_k)
    asked = materialize(asked.withColumn("b", F.substring_index("context", " ", -1)), f"{work}/asked")
    seconds = broadcast_checked(asked.select("b").distinct())

    # One sort ranks the lists of all contexts, of all second words, and of all words.
    after_one = shares.after_one.join(seconds, "b", "left_semi")
    after_two = shares.after_two.join(broadcast_checked(asked.select("context")), "context", "left_semi").join(after_one, ["b", "w"])
    lists = [
        after_two.select(F.concat(F.lit("3"), "context").alias("context"), F.col("w").alias("w3"), (x3 * F.col("f3") + x2 * F.col("f2") + x1 * F.col("f1")).alias("probability")),
        after_one.select(F.concat(F.lit("2"), "b").alias("context"), F.col("w").alias("w3"), (x2 * F.col("f2") + x1 * F.col("f1")).alias("probability")),
        shares.alone.select(F.lit("1").alias("context"), F.col("w").alias("w3"), (x1 * F.col("f1")).alias("probability")),
    ]
    positioned = number_rows(lists[0].unionByName(lists[1]).unionByName(lists[2]), lookup_order(), f"{work}/lists")
    ranked = rank_by_position(positioned, ties_share_rank=False).select(F.col("context").alias("list"), "rank", "w3", "probability")
    most = asked.agg(F.max("most")).first()[0] or 0
    ranked = materialize(ranked.where(F.col("rank") <= most), f"{work}/ranked")

    keyed = asked.select("context", "most", F.explode(F.array(F.concat(F.lit("3"), "context"), F.concat(F.lit("2"), "b"))).alias("list"))
    own = keyed.join(ranked, "list").where(F.col("rank") <= F.col("most"))
    usual = broadcast_checked(ranked.where("list = '1'").select("rank", "w3", "probability"))
    ranks = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("most").cast("bigint")))
    common = asked.where("most > 0").select("context", ranks.alias("rank")).join(usual, "rank")
    columns = ["context", "w3", "probability"]
    merged = own.select(*columns).unionByName(common.select(*columns)).groupBy("context", "w3").agg(F.max("probability").alias("probability"))
    # Three times the words wanted, at most.
    place = F.row_number().over(Window.partitionBy("context").orderBy(F.col("probability").desc(), F.col("w3").asc()))
    answers = answer_requests(cleaned, merged.withColumn("rank", place), default_k)
    return answers.withColumnRenamed("probability", "p")
