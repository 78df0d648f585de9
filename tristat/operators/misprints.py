"""Find n-grams that are probably misprints of a far more frequent trigram, one character off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import is_trigram
from tristat.operators.joins import broadcast_checked, may_match
from tristat.workspace import materialize, new_work_dir


def without_one(text: str) -> Column:
    """An array of ``text`` less each of its characters in turn."""
    c = F.col(text)
    return F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))


def find_misprints(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``ngram, records, correction, correction_records`` of n-grams with a likely correction.

    ``counts`` has one row per ``ngram`` with its ``records``.  A correction is a
    trigram with at least ``ratio`` times as many records that differs by one
    character added, removed or replaced; of several, the most frequent, then the
    smallest in UTF-8 bytes.

    Two texts are one replacement apart if they are equal once the character at
    the same place is left out, and one addition apart if leaving out a character
    of one gives the other.  So texts meet in a join on hashes of what is left,
    and never with all others.  Only trigrams frequent enough to correct anything
    are listed on the other side, n-grams too long for any of them are left out,
    and of the others only hashes that a frequent trigram may have are shuffled.
    """
    frequent = counts.where((F.col("records") >= ratio) & is_trigram("ngram") & (F.length("ngram") > 0))
    longest, n_keys = frequent.agg(F.max(F.length("ngram")), F.sum(2 * F.length("ngram") + 1)).first()
    rare = counts.where((F.length("ngram") > 0) & (F.length("ngram") <= (longest or 0) + 1))

    def keys(df: DataFrame, whole: str, shorter: str) -> DataFrame:
        left = df.withColumn("left", without_one("ngram"))
        replaced = F.transform("left", lambda t, i: F.xxhash64(F.lit("replaced"), t, i))
        longer = F.transform("left", lambda t: F.xxhash64(F.lit(shorter), t))
        return left.select("ngram", "records", F.concat(replaced, longer, F.array(F.xxhash64(F.lit(whole), "ngram"))).alias("keys"))

    work = new_work_dir(counts.sparkSession, "misprint-keys")
    # The outer explode keeps the planner from making the keys of all n-grams to filter on them.
    known = keys(frequent, "removed", "added").select(
        F.col("ngram").alias("correction"), F.col("records").alias("correction_records"), F.explode_outer("keys").alias("key")
    )
    known = materialize(known, f"{work}/known")
    with may_match(known, "key", n_keys or 0) as known_keys:
        asked = keys(rare, "added", "removed").select("ngram", "records", F.explode(known_keys("keys")).alias("key"))
        asked = materialize(asked, f"{work}/asked")
    met = asked.join(broadcast_checked(known), "key")
    good = (F.col("correction_records") >= ratio * F.col("records")) & (F.levenshtein("ngram", "correction", 1) == 1)
    best = F.min(F.struct((-F.col("correction_records")).alias("neg"), F.col("correction").alias("correction"))).alias("best")
    return met.where(good).groupBy("ngram", "records").agg(best).select(
        "ngram", "records", F.col("best.correction").alias("correction"), (-F.col("best.neg")).alias("correction_records")
    )
