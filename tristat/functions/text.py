"""Column expressions for record keys, folds, tokens and strict parsing.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token characters: everything except space, tab, LF, CR and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A 64-bit integer field: an optional sign followed by ASCII digits, nothing else.
LONG_PATTERN = r"^[+-]?[0-9]+\z"

# A double field: optional ASCII whitespace, sign, then NaN, Infinity or a
# decimal number with an optional exponent (either case of E).
DOUBLE_PATTERN = (
    r"^[ \t\n\r\f\x0B]*[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)"
    r"[ \t\n\r\f\x0B]*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ngram_of(line: Column | str) -> Column:
    """Text before the first tab, verbatim; the whole line when it has no tab."""
    return F.substring_index(_col(line), "\t", 1)


def piece_count(ngram: Column | str) -> Column:
    """Number of single-space pieces once trailing empty pieces are dropped.

    Counting the spaces left after removing trailing spaces gives the same
    number as splitting, without building an array per row.  An empty or
    all-space key has no pieces.
    """
    body = F.rtrim(_col(ngram))
    spaces = F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit("")))
    return F.when(F.length(body) == 0, F.lit(0)).otherwise(spaces + 1).cast("int")


def is_trigram(ngram: Column | str) -> Column:
    """True when the key has at least three single-space pieces (null stays null)."""
    return piece_count(ngram) >= 3


def context_of(ngram: Column | str) -> Column:
    """Pieces one and two of a key, joined by their single space."""
    return F.substring_index(_col(ngram), " ", 2)


def third_piece(ngram: Column | str) -> Column:
    """Piece three of a key; later pieces are ignored."""
    return F.split_part(_col(ngram), F.lit(" "), F.lit(3))


def cut_trigram(ngram: Column | str) -> Column:
    """The key cut to its first three pieces."""
    return F.concat_ws(" ", context_of(ngram), third_piece(ngram))


def hash_bucket(salt: str, *ids: Column | str) -> Column:
    """First hex digit of md5 over ``salt:id1:id2...`` (UTF-8), as a string."""
    parts: list[Column] = [F.lit(salt)]
    for c in ids:
        parts.append(_col(c).cast("string"))
    return F.substring(F.md5(F.concat_ws(":", *parts)), 1, 1)


def fold_of(seed, *ids: Column | str) -> Column:
    """Fold 1 when md5 of ``seed:ids`` starts with hex 8-f, else fold 0.

    The fold depends on the record's ids only, never on its key, so the records
    of one trigram spread over both folds and copies of a record agree.
    """
    return (hash_bucket(str(seed), *ids) >= F.lit("8")).cast("int")


def strict_long(field: Column | str) -> Column:
    """The field as a 64-bit integer when it is a sign and ASCII digits, else null."""
    c = _col(field)
    return F.when(c.rlike(LONG_PATTERN), c.try_cast("bigint"))


def strict_double(field: Column | str) -> Column:
    """The field as a double in decimal or exponent form (NaN, Infinity allowed), else null."""
    c = _col(field)
    stripped = F.regexp_replace(c, r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z", "")
    return F.when(c.rlike(DOUBLE_PATTERN), stripped.try_cast("double"))


def java_trim(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def comma_pieces(line: Column | str) -> Column:
    """Split on commas with trailing empty pieces dropped.

    ``''`` gives one empty piece, ``',,'`` gives none and ``'a,,b,,'`` gives
    ``['a', '', 'b']``.
    """
    c = _col(line)
    return F.when(c.rlike(r"^,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, r",+\z", ""), ",")
    )


# Separator runs between tokens.
SEPARATOR_PATTERN = r"[ \t\n\r\f]+"


def whitespace_tokens(line: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed.

    Splitting on separator runs and dropping the empty pieces at either end
    gives the same tokens as extracting every match of ``TOKEN_PATTERN``, at
    a fraction of the cost.
    """
    return F.filter(F.split(_col(line), SEPARATOR_PATTERN), lambda t: t != "")


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def ieee_divide(num: Column, den: Column) -> Column:
    """``num / den`` on doubles with IEEE 754 results for a zero divisor.

    ANSI mode raises on division by zero; a saved total of 0 must instead
    give Infinity (or NaN for 0/0), as double arithmetic does.  Null if either is null.
    """
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
