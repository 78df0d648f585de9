"""Durable scratch space for jobs that write stages or cut lineage.

Jobs write their intermediate stages under the folder that the cluster names
in ``spark.checkpoint.dir`` (shared storage such as HDFS or an object store),
so a lost executor never loses a finished stage.  Only when the setting is
absent and Spark runs in local mode does this module create a local folder and
register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    root = tempfile.mkdtemp(prefix="tristat-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    This cuts the lineage at a durable copy: later stages start from the files
    instead of recomputing (or re-shuffling) everything that led to them.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_measured(df: DataFrame, path: str, **measures: Column) -> tuple[DataFrame, dict]:
    """``materialize``, and the values of aggregates over all rows, taken while they are written instead of by another scan."""
    seen = Observation()
    saved = materialize(df.observe(seen, *[value.alias(name) for name, value in measures.items()]), path)
    return saved, seen.get
