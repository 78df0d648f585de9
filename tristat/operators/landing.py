"""Landing monitors: rows, records and late arrivals per shard and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import utc_hour
from tristat.operators.ordering import with_previous


def hourly_landing(rows: DataFrame, work: str) -> DataFrame:
    """Per shard and UTC hour: rows landed, distinct records and late rows.

    A row is late when it landed more than one hour after the shard's record
    with the next smaller ``record_id``.  Records (copies share every column)
    are sorted by ``(shard, record_id)`` over many tasks, and each is compared
    with the one before it: no shard is ever gathered into one task.
    """
    recs = rows.groupBy("shard", "record_id").agg(
        F.min("landed_at").alias("landed_at"), F.count("*").alias("copies")
    )
    order = [F.col("shard").asc(), F.col("record_id").asc()]
    paired = with_previous(recs, order, ["shard", "landed_at"], f"{work}/ordered.parquet")
    late = (F.col("previous.shard") == F.col("shard")) & (
        F.col("landed_at") > F.col("previous.landed_at") + F.expr("INTERVAL 1 HOUR")
    )
    return paired.groupBy("shard", utc_hour("landed_at").alias("hour")).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count("*").alias("records"),
        F.coalesce(F.sum(F.when(late, F.col("copies"))), F.lit(0)).cast("bigint").alias("late"),
    )
