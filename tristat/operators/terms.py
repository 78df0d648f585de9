"""Term and token counting over text lines.

Two tokenizations are supported:

* comma terms: split on commas only (trailing empty pieces dropped), full
  Unicode upper-casing (``ß`` becomes ``SS``), then characters U+0000 to U+0020
  stripped at both ends;
* tail tokens: maximal runs of characters other than space, tab, LF, CR and
  form feed, without the first token of each line; case is kept.

Counting explodes the pieces and aggregates with map-side combining, so a very
frequent term never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import comma_pieces, java_trim, whitespace_tokens
from tristat.operators.joins import broadcast_checked


def normalize_term(piece) -> F.Column:
    """Upper-case with full Unicode mapping, then strip U+0000-U+0020 at both ends."""
    return java_trim(F.upper(piece))


def explode_terms(lines: DataFrame, keys: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One row per comma piece: ``*keys, pos`` (0-based) and the normalized ``term``."""
    return lines.select(*keys, F.posexplode(comma_pieces("line")).alias("pos", "piece")).select(
        *keys, F.col("pos").cast("int").alias("pos"), normalize_term(F.col("piece")).alias("term")
    )


def explode_tail_tokens(lines: DataFrame, keys: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One row per whitespace token after the first of its line, ``pos`` 1-based (>= 2)."""
    return (
        lines.select(*keys, F.posexplode(whitespace_tokens("line")).alias("pos", "term"))
        .where(F.col("pos") > 0)
        .select(*keys, (F.col("pos") + 1).cast("int").alias("pos"), "term")
    )


def count_terms(terms: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each distinct ``term`` (per ``by`` group)."""
    return terms.groupBy(*by, "term").agg(F.count("*").alias("n"))


def term_counts(lines: DataFrame) -> DataFrame:
    """Counts of normalized comma-separated terms, the empty term included."""
    pieces = lines.select(F.explode(comma_pieces("line")).alias("piece"))
    return count_terms(pieces.select(normalize_term(F.col("piece")).alias("term")))


def tail_token_counts(lines: DataFrame) -> DataFrame:
    """Counts of whitespace tokens that are not first on their line."""
    return count_terms(explode_tail_tokens(lines.select("line"), keys=()))


def term_counts_by_source(lines: DataFrame) -> DataFrame:
    """Per source: each term's count and its share of the source's pieces.

    The totals of the sources come from the lines and are broadcast if small,
    so the terms of a large source never meet in one task.
    """
    counts = count_terms(explode_terms(lines, keys=("source",)), by=("source",))
    totals = lines.groupBy("source").agg(F.sum(F.size(comma_pieces("line"))).alias("pieces"))
    return counts.join(broadcast_checked(totals), "source").select(
        "source", "term", "n", (F.col("n").cast("double") / F.col("pieces").cast("double")).alias("share")
    )


def record_field_tokens(lines: DataFrame) -> DataFrame:
    """Tail-token counts of distinct records: occurrences and records containing each token.

    ``lines`` must hold one row per record (``shard, record_id, line``).  A
    record's tokens are sorted within its row, where the first of equal ones
    stands for the record, so only totals per token are kept and shuffled.
    """
    tail = lines.select(F.sort_array(F.slice(whitespace_tokens("line"), 2, F.length("line") + 1)).alias("tail"))
    first = F.transform("tail", lambda t, i: F.struct(t.alias("term"), (~t.eqNullSafe(F.get("tail", i - 1))).cast("int").alias("first")))
    toks = tail.select(first.alias("toks")).select(F.explode_outer("toks").alias("t")).where(F.col("t.term").isNotNull())
    return toks.groupBy("t.term").agg(F.count("*").alias("n"), F.sum("t.first").cast("bigint").alias("records"))


def with_initial(freqs: DataFrame) -> DataFrame:
    """Add ``initial``: the first Unicode code point of ``term``."""
    return freqs.withColumn("initial", F.substring("term", 1, 1))
