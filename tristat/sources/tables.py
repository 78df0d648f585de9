"""Input tables with declared schemas.

Every table is read with an explicit ``StructType`` (never inferred), so a
schema drift in the landed files fails loudly instead of silently retyping a
column, and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    # Landed n-gram records: "w1 w2 w3<TAB>year<TAB>match<TAB>pages<TAB>volumes".
    "gram_lines": _schema(
        ("record_id", LongType()),
        ("shard", StringType()),
        ("line", StringType()),
        ("landed_at", TimestampType()),
    ),
    # Plain text lines.
    "term_lines": _schema(("line_no", LongType()), ("source", StringType()), ("line", StringType())),
    # Saved text stages of earlier runs, one row per written line.
    "saved_counts": _schema(
        ("run_id", LongType()), ("file", StringType()), ("line_no", LongType()), ("line", StringType())
    ),
    "saved_tags": _schema(
        ("run_id", LongType()), ("file", StringType()), ("line_no", LongType()), ("line", StringType())
    ),
    "saved_scores": _schema(
        ("run_id", LongType()), ("file", StringType()), ("line_no", LongType()), ("line", StringType())
    ),
    # Whole contents of each run's saved total file.
    "saved_totals": _schema(("run_id", LongType()), ("text", StringType())),
    # Next-word lookup requests.
    "lookup_requests": _schema(
        ("request_id", LongType()),
        ("context", StringType()),
        ("k", IntegerType()),
        ("asked_at", TimestampType()),
    ),
    # Raw documents.
    "documents": _schema(
        ("doc_id", LongType()),
        ("text", StringType()),
        ("lang", StringType()),
        ("source", StringType()),
        ("n_chars", LongType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Natural keys of the large tables.  When a scan yields fewer splits than the
# cluster has cores (one big row group, a handful of files), the rows are hash
# partitioned on this key so per-row work runs on every core.  For landed
# records the key is the record id, so the same exchange also serves the
# de-duplication that follows.  Large inputs with many splits are left as read.
SPREAD_KEYS: dict[str, list[str]] = {
    "gram_lines": ["shard", "record_id"],
    "documents": ["doc_id"],
    "term_lines": ["line_no"],
}


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread(df, SPREAD_KEYS[name]) if name in SPREAD_KEYS else df
