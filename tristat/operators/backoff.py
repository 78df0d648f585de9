"""A language model that backs off to shorter contexts, and scores of running text.

A word's probability after two words takes a little from every word seen there
(absolute discounting) and spreads it by the word's probability after one word,
which is made the same way from that of the word alone.  Below the longest
context a word counts by how many different words stand before it, not by how
often it occurs, as that says more about new contexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import whitespace_tokens
from tristat.operators.interpolation import split_grams
from tristat.operators.joins import broadcast_checked, may_match
from tristat.workspace import materialize, materialize_measured


def discount(counts: DataFrame, path: str) -> tuple[DataFrame, float]:
    """Write ``counts`` to ``path``; return them and what each count ``c`` gives up.

    That is ``u1 / (u1 + 2 * u2)`` for ``u1`` rows of count 1 and ``u2`` of count 2; 0.5 without ``u1``.
    """
    counts, rows = materialize_measured(counts, path, once=F.count_if(F.col("c") == 1), twice=F.count_if(F.col("c") == 2))
    return counts, rows["once"] / (rows["once"] + 2 * rows["twice"]) if rows["once"] else 0.5


def with_backoff(counts: DataFrame, given_up: float, shorter: DataFrame, context: str, on: list[str]) -> DataFrame:
    """Add ``backoff``, ``p`` and ``leads`` to counts ``c`` of words ``w`` after ``context``; ``shorter`` holds their probability ``q``.

    ``leads`` is true in one row of each context, the one whose word has the largest hash.
    """
    d, word = F.lit(given_up), F.xxhash64("w")
    sums = counts.groupBy(context).agg(F.sum("c").alias("s"), F.count("*").alias("k"), F.max(word).alias("lead"))
    sums = sums.select(context, "s", (d * F.col("k") / F.col("s")).alias("backoff"), "lead")
    p = (F.col("c") - d) / F.col("s") + F.col("backoff") * F.col("q")
    return counts.join(sums, context).withColumn("leads", word == F.col("lead")).join(shorter, on).withColumn("p", p)


def backoff_model(records: DataFrame, work: str) -> DataFrame:
    """``n, context, word, p, backoff, shorter, leads`` for every seen word after two words, one word and none.

    A word without a row after a context has ``backoff`` times its probability
    after the context less its first word, which ``shorter`` holds for words that
    have a row.  Both are null for ``n = 1``.  ``leads`` is true in one row of each
    context of one or two words, where what holds for the context can be read once.
    """
    three, d3 = discount(split_grams(records).groupBy("context", "b", "w").agg(F.count("*").alias("c")), f"{work}/three")
    two, d2 = discount(three.groupBy("b", "w").agg(F.count("*").alias("c")), f"{work}/two")
    one = two.groupBy("w").agg(F.count("*").alias("c"))
    total = F.broadcast(one.agg(F.sum("c").alias("s")))
    one = materialize(one.crossJoin(total).select("w", (F.col("c") / F.col("s")).alias("p")), f"{work}/one")
    two = with_backoff(two, d2, one.withColumnRenamed("p", "q"), "b", ["w"]).select("b", "w", "p", "backoff", "q", "leads")
    two = materialize(two, f"{work}/after-one")
    three = with_backoff(three, d3, two.select("b", "w", F.col("p").alias("q")), "context", ["b", "w"])

    def rows(df: DataFrame, n: int, context: Column) -> DataFrame:
        return df.select(F.lit(n).alias("n"), context.alias("context"), F.col("w").alias("word"), "p", "backoff", F.col("q").alias("shorter"), "leads")

    alone = one.withColumns({"backoff": F.lit(None).cast("double"), "q": F.lit(None).cast("double"), "leads": F.lit(False)})
    return (
        rows(three, 3, F.col("context"))
        .unionByName(rows(two, 2, F.col("b")))
        .unionByName(rows(alone, 1, F.lit("")))
    )


def _gram(length: int | Column, *parts: str) -> Column:
    """``h, check``: 96 bits that stand for a gram, so that its text need not be shuffled."""
    return F.struct(F.xxhash64(F.lit(length), *parts).alias("h"), F.hash(*parts, F.lit(length)).alias("check"))


def gram_bonuses(model: DataFrame) -> DataFrame:
    """``h, check, bonus``: what each gram of the model adds to the log2 probability that shorter ones give a word.

    A word's log2 probability is that of the word alone, plus the backoff of each
    of its contexts, plus what is left to add if the word was seen there.
    """
    seen = F.log2("p") - F.log2("backoff") - F.log2("shorter")
    kinds = F.when(F.col("n") == 2, F.array(F.lit(2))).when(F.col("leads"), F.array(F.lit(3), F.lit(1))).otherwise(F.array(F.lit(3)))
    rows, kind = model.where("n > 1").withColumn("kind", F.explode(kinds)), F.col("kind")
    gram = F.when(kind == 1, _gram(1, "context")).otherwise(_gram(kind, "context", "word"))
    return rows.select(gram.alias("g"), F.when(kind == 1, F.log2("backoff")).otherwise(seen).alias("bonus")).select("g.*", "bonus")


def score_lines(lines: DataFrame, model: DataFrame, work: str, key: str = "line_no", text: str = "line") -> DataFrame:
    """``key, tokens, unknown, log2_p, perplexity`` of every line under a backoff model.

    Words are runs of anything but white space.  Those the model doesn't know
    only serve as context.  A null line counts as empty.  Only hashes of word
    runs that the model may hold are shuffled, each once.
    """
    model, size = materialize_measured(model, f"{work}/model", rows=F.count("*"))
    words = lines.select(key, whitespace_tokens(F.coalesce(text, F.lit(""))).alias("words"))
    before = F.transform("words", lambda w, i: F.struct(F.get("words", i - 2).alias("a"), F.get("words", i - 1).alias("b"), w.alias("w")))
    alone = model.where("n = 1").select(F.col("word").alias("w"), F.log2("p").alias("alone"))
    after_one = model.where("n = 2 and leads").select(F.col("context").alias("b"), F.log2("backoff").alias("left"))
    tokens = words.select(key, F.explode(before).alias("g")).select(key, "g.*").join(broadcast_checked(alone), "w", "left")
    by_word = tokens.join(broadcast_checked(after_one), "b", "left").groupBy(key).agg(
        F.count_if(F.col("alone").isNull()).alias("unknown"), F.sum(F.col("alone") + F.coalesce("left", F.lit(0.0))).alias("log2_p")
    )

    bonuses = gram_bonuses(model)
    context = tokens.where("alone is not null and b is not null").withColumn("ab", F.concat_ws(" ", "a", "b"))
    pair = F.array(_gram(2, "b", "w"))
    grams = context.select(key, F.when(F.col("a").isNull(), pair).otherwise(F.concat(pair, F.array(_gram(1, "ab"), _gram(3, "ab", "w")))).alias("grams"))
    with may_match(bonuses, "h", 2 * size["rows"]) as held:
        grams = grams.withColumn("held", held(F.col("grams.h")))
        asked = grams.select(key, F.explode(F.filter("grams", lambda g: F.array_contains("held", g["h"]))).alias("g")).select(key, "g.*")
        by_gram = asked.join(bonuses, ["h", "check"]).groupBy(key).agg(F.sum("bonus").alias("log2_p"))
        by_gram = materialize(by_gram, f"{work}/by-gram")

    per_line = by_word.unionByName(by_gram.withColumn("unknown", F.lit(0).cast("bigint"))).groupBy(key).agg(
        F.sum("unknown").alias("unknown"), F.sum("log2_p").alias("log2_p")
    )
    known = F.col("tokens") - F.col("unknown")
    return (
        words.select(key, F.size("words").alias("tokens"))
        .join(per_line, key, "left")
        .select(key, "tokens", F.coalesce("unknown", F.lit(0)).cast("int").alias("unknown"), F.coalesce("log2_p", F.lit(0.0)).alias("log2_p"))
        .withColumn("perplexity", F.when(known > 0, F.pow(F.lit(2.0), -F.col("log2_p") / known)))
    )
