"""How words are used over the years and which words belong together, by match counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import context_of

# The likelihood ratio that chance exceeds once in a thousand cases.
SIGNIFICANT = 10.83


def count_field(line: Column | str, place: int) -> Column:
    """Tab-separated field ``place`` (from 0) as a 64-bit number if it is ASCII digits only, else null."""
    field = F.get(F.split(line, "\t"), place)
    return F.when(field.rlike(r"^[0-9]+\z"), field.try_cast("bigint"))


def usage_by_decade(records: DataFrame) -> DataFrame:
    """``ngram, decade, occurrences, share`` from records ``ngram, year, matches``.

    ``share`` is of all occurrences in the decade, null if it has none.  Records
    without a readable year or count are left out.
    """
    dated = records.where(F.col("year").isNotNull() & F.col("matches").isNotNull())
    used = dated.groupBy("ngram", (F.col("year") - F.col("year") % 10).alias("decade")).agg(F.sum("matches").alias("occurrences"))
    decades = used.groupBy("decade").agg(F.sum("occurrences").alias("total"))
    share = F.when(F.col("total") > 0, F.col("occurrences") / F.col("total"))
    return used.join(decades, "decade").select("ngram", "decade", "occurrences", share.alias("share"))


def collocations(records: DataFrame, least: float = SIGNIFICANT) -> DataFrame:
    """``w1, w2, occurrences, expected, g2`` of word pairs seen more often than chance explains.

    ``g2`` is the log-likelihood ratio of the pair's contingency table against
    independent words.  Records are ``ngram, matches``; those without a readable
    count are left out.  Pairs are counted first, so a very common word is a row
    for each of its partners when its own total is joined.
    """
    context = context_of("ngram")
    pairs = (
        records.where(F.col("matches").isNotNull())
        .groupBy(F.substring_index(context, " ", 1).alias("w1"), F.substring_index(context, " ", -1).alias("w2"))
        .agg(F.sum("matches").alias("occurrences"))
    )
    counted = (
        pairs.join(pairs.groupBy("w1").agg(F.sum("occurrences").alias("first")), "w1")
        .join(pairs.groupBy("w2").agg(F.sum("occurrences").alias("second")), "w2")
        .crossJoin(F.broadcast(pairs.agg(F.sum("occurrences").alias("total"))))
    )
    both, first, second, total = (F.col(c) for c in ("occurrences", "first", "second", "total"))
    cells = [
        (both, first, second),
        (first - both, first, total - second),
        (second - both, total - first, second),
        (total - first - second + both, total - first, total - second),
    ]
    terms = [F.when(o > 0, o * F.ln(o / (r.cast("double") * c / total))).otherwise(F.lit(0.0)) for o, r, c in cells]
    expected = F.when(total > 0, first.cast("double") * second / total)
    found = counted.select("w1", "w2", "occurrences", expected.alias("expected"), (2 * (terms[0] + terms[1] + terms[2] + terms[3])).alias("g2"))
    return found.where((F.col("occurrences") > F.col("expected")) & (F.col("g2") >= least))
