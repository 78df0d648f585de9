"""Raw documents as trigram records and as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import whitespace_tokens


def trigrams_from_documents(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every window of three consecutive whitespace tokens: ``doc_id, pos, ngram``.

    Tokens run across line breaks and are numbered from 1.  Each token is
    exploded with its place and joined to the next two tokens of its own
    document's array, so the work splits by document and stays in generated
    code (no shuffle, no window).  ``carry`` names document columns to keep on
    every window.

    The outer explode keeps the planner from adding filters on the array, each
    of which would split every text once more; the filter on places drops short
    documents.
    """
    toks = documents.select("doc_id", *carry, whitespace_tokens("text").alias("w"))
    starts = toks.select("doc_id", *carry, "w", F.posexplode_outer("w").alias("i", "t")).where(
        F.col("i") < F.size("w") - 2
    )
    return starts.select(
        "doc_id",
        *carry,
        (F.col("i") + 1).cast("int").alias("pos"),
        F.concat_ws(" ", "t", F.get("w", F.col("i") + 1), F.get("w", F.col("i") + 2)).alias("ngram"),
    )


# Text whose trigrams one task counts in memory before they are shuffled.
PART_BYTES = 16 << 20


def in_small_parts(documents: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``documents`` in parts of about ``part_bytes`` of text, as its trigrams take many times its size."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes)
    return documents if parts <= documents.rdd.getNumPartitions() else documents.repartition(parts, "doc_id")


def document_lines(documents: DataFrame) -> DataFrame:
    """The LF-separated lines of every document (a final LF gives a final empty line)."""
    return documents.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
