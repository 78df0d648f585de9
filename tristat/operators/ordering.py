"""Next-word lookup order: context ascending, probability descending, next word ascending.

Strings compare by UTF-8 bytes (Spark's default binary collation).  Global
positions come from a range-partitioned sort: each sorted partition counts its
rows, a running sum over the (few) partitions gives each one's offset, and a
row's position is its offset plus its index inside the partition.  Ranks
within a context come from a window only for contexts of bounded size and
from these positions for larger ones, so no step gathers a hot context, or
the whole table, into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tristat.functions.text import context_of, cut_trigram, is_trigram, third_piece
from tristat.workspace import materialize


def lookup_order(*prefix: str) -> list:
    """Sort expressions of the lookup order, after optional leading columns."""
    return [*[F.col(c).asc() for c in prefix], F.col("context").asc(), F.col("probability").desc(), F.col("w3").asc()]


def split_context(model: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Add ``context`` (pieces 1-2) and ``w3`` (piece 3); drop keys of under three pieces."""
    return (
        model.where(is_trigram(ngram))
        .withColumn("context", context_of(ngram))
        .withColumn("w3", third_piece(ngram))
    )


def sort_keys(model: DataFrame) -> DataFrame:
    """Model rows cut to three pieces: ``ngram, context, w3, probability``.

    Keys of four or more pieces may repeat a trigram after the cut; every row is kept.
    """
    return split_context(model).select(
        cut_trigram("ngram").alias("ngram"), "context", "w3", "probability"
    )


def sort_model(model: DataFrame) -> DataFrame:
    """Model rows in lookup order (a global, range-partitioned sort)."""
    return sort_keys(model).orderBy(*lookup_order())


def number_rows(df: DataFrame, order: list, path: str, name: str = "position") -> DataFrame:
    """Add a 1-based global ``position`` in ``order``, computed without a single-task window.

    The sorted rows are written once to ``path`` with their sort partition and
    in-partition index, which fixes the order durably; positions are then a
    broadcast join against one offset row per partition.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    tagged.write.mode("errorifexists").parquet(path)
    tagged = spark.read.parquet(path)
    parts = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    pos = (F.col("_offset") + (F.col("_row") - F.col("_first")) + 1).cast("bigint").alias(name)
    cols = [c for c in df.columns]
    return tagged.join(F.broadcast(offsets), "_part").select(pos, *cols)


def running_total(df: DataFrame, order: list, weight: str, path: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each row in ``order``.

    Rows are range-sorted and written once with their sort partition and
    in-partition index; each partition's total and a running sum over the
    (few) partitions give its offset, and a window inside each sort partition
    (balanced by the range sampler, never one key's group) adds the local part.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    )
    tagged.write.mode("errorifexists").parquet(path)
    tagged = spark.read.parquet(path)
    parts = tagged.groupBy("_part").agg(F.sum(weight).alias("_w"))
    before_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_w").over(before_parts), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_offset") + F.coalesce(F.sum(weight).over(local), F.lit(0))
    return tagged.join(F.broadcast(offsets), "_part").select(*df.columns, total.cast("bigint").alias(name))


def with_previous(df: DataFrame, order: list, columns: list[str], path: str, name: str = "previous") -> DataFrame:
    """Add ``name``: a struct of ``columns`` from the row before in ``order``, null in the first row.

    Rows are range-sorted and written once.  A window inside each sort partition
    finds the row before; a partition's first row takes the last of the one before it.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    )
    tagged.write.mode("errorifexists").parquet(path)
    tagged = spark.read.parquet(path)
    row = F.struct(*columns)
    ends = tagged.groupBy("_part").agg(F.max_by(row, "_row").alias("_end"))
    edges = ends.select("_part", F.lag("_end").over(Window.orderBy("_part")).alias("_edge"))
    before = F.lag(row).over(Window.partitionBy("_part").orderBy("_row"))
    return tagged.join(F.broadcast(edges), "_part").select(*df.columns, F.coalesce(before, "_edge").alias(name))


def rank_by_position(positioned: DataFrame, ties_share_rank: bool = True) -> DataFrame:
    """Add ``rank`` within each context and ``n_in_context`` from global positions.

    ``positioned`` carries ``position`` in lookup order, so the rows of one
    context are consecutive: a row's rank is its position minus the context's
    first position, plus one.  With ``ties_share_rank`` identical rows (same
    context, probability and next word) take the rank of the first of them.
    Both lookups are aggregations joined back on their keys, which adaptive
    execution splits when one context is very large; no task ever holds a
    whole context.
    """
    ctx = positioned.groupBy("context").agg(
        F.min("position").alias("_ctx_first"), F.count("*").cast("bigint").alias("n_in_context")
    )
    out = positioned.join(ctx, "context")
    first = F.col("position")
    if ties_share_rank:
        ties = positioned.groupBy("context", "probability", "w3").agg(F.min("position").alias("_tie_first"))
        out = out.join(ties, ["context", "probability", "w3"])
        first = F.col("_tie_first")
    return out.withColumn("rank", (first - F.col("_ctx_first") + 1).cast("bigint"))


# Contexts with more rows than this are ranked through global positions
# rather than a per-context window, so no task ever holds a larger group.
HOT_CONTEXT_ROWS = 1_000_000

# Contexts are first counted in this many groups by their hash.
CONTEXT_GROUPS = 65_536


def large_contexts(model: DataFrame, hot_rows: int, path: str) -> DataFrame:
    """The contexts of more than ``hot_rows`` rows.

    Only contexts of groups that are as large themselves are counted one by one,
    so mostly no context is shuffled.
    """
    grouped = model.select("context", F.pmod(F.xxhash64("context"), F.lit(CONTEXT_GROUPS)).alias("_group"))
    sizes = grouped.groupBy("_group").agg(F.count("*").alias("_rows"))
    groups = materialize(sizes.where(F.col("_rows") > hot_rows).select("_group"), f"{path}-groups.parquet")
    if groups.isEmpty():
        return groups.select(F.lit("").alias("context"))
    counted = grouped.join(F.broadcast(groups), "_group", "left_semi").groupBy("context").agg(F.count("*").alias("_rows"))
    return materialize(counted.where(F.col("_rows") > hot_rows).select("context"), f"{path}.parquet")


def rank_in_context(
    model: DataFrame, work: str, ties_share_rank: bool = True, hot_rows: int = HOT_CONTEXT_ROWS
) -> DataFrame:
    """Add ``rank`` within each context (probability desc, w3 asc) and ``n_in_context``.

    With ``ties_share_rank`` identical rows share a rank (SQL ``rank``), else
    rows are numbered (``row_number``).  Contexts of at most ``hot_rows`` rows
    are ranked by a window partitioned by context, so each window group is
    bounded.  Larger contexts -- at most ``rows / hot_rows`` of them, so their
    list is small by construction and is broadcast -- are ranked from global
    positions of a range-partitioned sort, which spreads one context over many
    tasks (see ``rank_by_position``).
    """
    hot = large_contexts(model, hot_rows, f"{work}/hot-list")
    n_hot = hot.count()
    w = Window.partitionBy("context").orderBy(F.col("probability").desc(), F.col("w3").asc())
    fn = F.rank() if ties_share_rank else F.row_number()
    cold = model if n_hot == 0 else model.join(F.broadcast(hot), "context", "left_anti")
    cold = cold.withColumn("rank", fn.over(w).cast("bigint")).withColumn(
        "n_in_context", F.count("*").over(Window.partitionBy("context")).cast("bigint")
    )
    if n_hot == 0:
        return cold
    hot_part = model.join(F.broadcast(hot), "context", "left_semi")
    positioned = number_rows(hot_part, lookup_order(), f"{work}/hot-contexts.parquet")
    ranked = rank_by_position(positioned, ties_share_rank)
    return cold.unionByName(ranked.select(*cold.columns))


def best_per_pair(model: DataFrame) -> DataFrame:
    """One row per ``(context, w3)`` with its highest probability."""
    return model.groupBy("context", "w3").agg(F.max("probability").alias("probability"))


def top_k_per_context(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` most probable next words per context with their ``rank``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``k`` rows per context.
    """
    w = Window.partitionBy("context").orderBy(F.col("probability").desc(), F.col("w3").asc())
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
