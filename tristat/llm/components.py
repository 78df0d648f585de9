"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.workspace import materialize, new_work_dir

# A graph of at most so many links (a few MB) is joined by one task, as shuffles would take far longer than the work.
FEW_LINKS = 200_000


def components(links: DataFrame) -> DataFrame:
    """``id, class_id`` of every node in ``links`` (``a, b``), named after its component's smallest node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones.  Each step
    is an aggregation and a join, so no task gathers a node's neighbours, and
    the number of rounds grows with the logarithm of the graph.  Rounds over few
    links are not shuffled.
    """
    work = new_work_dir(links.sparkSession, "components")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before, turn = materialize(edges, f"{work}/0"), None, 0
    few = edges.count() <= FEW_LINKS
    while True:
        both = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        if few:
            both = both.coalesce(1)
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(low.where("m != u").select("u", F.col("m").alias("v"))).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        turn += 1
        edges = materialize(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), f"{work}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("class_id")).distinct()
    )
