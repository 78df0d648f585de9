"""Deleted estimation: class statistics per trigram, tagged stages and scores.

For a trigram with fold counts ``(r0, r1)``:

* ``nr0``, ``tr01`` are ``n_r`` and ``t_r`` of class ``(0, r0)``,
* ``nr1``, ``tr10`` are ``n_r`` and ``t_r`` of class ``(1, r1)``,
* ``probability = (tr01 + tr10) / (N * (nr0 + nr1))``, each operand a double.

Scores are not normalized per context, 0 is a legal score and unseen trigrams
get no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import ieee_divide

TAGS = ["NR0", "NR1", "TR01", "TR10"]
# Older stages wrote the held-out tags under these names.
TAG_ALIASES = {"TR0": "TR01", "TR1": "TR10"}


def class_lookup(stats: DataFrame, keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split class statistics into the fold-0 table (by ``r0``) and the fold-1 table (by ``r1``)."""
    s0 = stats.where(F.col("fold") == 0).select(
        *keys, F.col("r").alias("r0"), F.col("n_r").alias("nr0"), F.col("t_r").alias("tr01")
    )
    s1 = stats.where(F.col("fold") == 1).select(
        *keys, F.col("r").alias("r1"), F.col("n_r").alias("nr1"), F.col("t_r").alias("tr10")
    )
    return s0, s1


def wide_stats(counts: DataFrame, stats: DataFrame, keys: tuple[str, ...] = (), hint=None) -> DataFrame:
    """Each trigram with its four class statistics, by two equi-joins on its counts.

    ``hint`` wraps each class table (for example ``F.broadcast`` after a size
    check), so the trigram side is never shuffled for these joins.
    """
    s0, s1 = class_lookup(stats, keys)
    if hint is not None:
        s0, s1 = hint(s0), hint(s1)
    return counts.join(s0, [*keys, "r0"], "left").join(s1, [*keys, "r1"], "left")


def probability(tr01="tr01", tr10="tr10", n="n", nr0="nr0", nr1="nr1") -> Column:
    """``(tr01 + tr10) / (n * (nr0 + nr1))`` with every operand cast to double first."""
    def d(c: str) -> Column:
        return F.col(c).cast("double")

    return ieee_divide(d(tr01) + d(tr10), d(n) * (d(nr0) + d(nr1)))


def deleted_estimate(wide: DataFrame, total: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Score every row of ``wide`` against the one-row (or one-row-per-key) ``total``."""
    if keys:
        joined = wide.join(total, list(keys))
    else:
        joined = wide.crossJoin(F.broadcast(total.select("n")))
    return joined.withColumn("probability", probability())


def tag_stats(wide: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Four tagged rows per trigram: ``NR0``, ``NR1``, ``TR01`` and ``TR10``."""
    return wide.selectExpr(
        *keys,
        "ngram",
        "stack(4, 'NR0', nr0, 'NR1', nr1, 'TR01', tr01, 'TR10', tr10) AS (tag, value)",
    ).withColumn("value", F.col("value").cast("bigint"))


def canonical_tag(tag: Column | str) -> Column:
    """The tag with aliases resolved; null for anything else (case-sensitive)."""
    c = F.col(tag) if isinstance(tag, str) else tag
    out = F.when(c.isin(*TAGS), c)
    for alias, name in TAG_ALIASES.items():
        out = out.when(c == alias, F.lit(name))
    return out


def union_stats(nr_rows: DataFrame, tr_rows: DataFrame) -> DataFrame:
    """Bag union of count-of-count rows and held-out rows, aliases resolved."""
    nr = nr_rows.where(F.col("tag").isin("NR0", "NR1"))
    tr = tr_rows.where(F.col("tag").isin("TR01", "TR10", *TAG_ALIASES)).withColumn(
        "tag", canonical_tag("tag")
    )
    return nr.unionByName(tr)


def assemble_stats(tagged: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per trigram from its tagged rows, in any arrival order.

    A conditional ``max`` per tag is order independent and combines map-side;
    a missing tag leaves its column null.
    """
    t = tagged.withColumn("tag", canonical_tag("tag")).where(F.col("tag").isNotNull())
    return t.groupBy(*keys, "ngram").agg(
        *[F.max(F.when(F.col("tag") == tag, F.col("value"))).alias(tag.lower()) for tag in TAGS]
    )


def missing_tags(wide: DataFrame) -> Column:
    """Array of the absent tags, in the order NR0, NR1, TR01, TR10."""
    flags = F.array(*[F.when(F.col(t.lower()).isNull(), F.lit(t)) for t in TAGS])
    return F.filter(flags, lambda x: x.isNotNull())


def require_complete(wide: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The rows that lack any of their four statistics, with the missing tags."""
    return wide.select(*keys, "ngram", missing_tags(wide).alias("missing")).where(F.size("missing") > 0)


def fail_if_incomplete(wide: DataFrame, what: str = "trigram statistics") -> DataFrame:
    """Pass ``wide`` through, failing the job when a row lacks a statistic.

    The check sits in a filter, so column pruning cannot drop it.
    """
    complete = F.col("nr0").isNotNull() & F.col("nr1").isNotNull()
    complete = complete & F.col("tr01").isNotNull() & F.col("tr10").isNotNull()
    return wide.where(F.assert_true(complete, F.lit(f"incomplete {what}")).isNull())


def attach_total(wide: DataFrame, totals: DataFrame, keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Give every wide row its run's scalar total ``n``; rows of runs without one drop."""
    return wide.join(totals.where(F.col("n").isNotNull()).select(*keys, "n"), list(keys))
