"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tristat.plans import model_jobs
from tristat.workspace import new_work_dir

TABLES = [
    "gram_lines",
    "term_lines",
    "saved_counts",
    "saved_tags",
    "saved_scores",
    "saved_totals",
    "lookup_requests",
    "documents",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tristat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.local.dir", f"{scratch}/local")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def scored_counts(counts: DataFrame) -> DataFrame:
    """Fold counts scored as the model jobs do it."""
    stage = model_jobs.counts_stage_from_counts(counts, new_work_dir(counts.sparkSession, "scored"))
    return model_jobs.score_stage(stage)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir(scale), f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-12 * max(abs(a), abs(b))
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> str | None:
    """None when both are the same multiset of rows (floats to 1e-12 relative), else a message."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
    if len(g) != len(w):
        return f"row counts differ: got {len(g)}, want {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            missing = [r for r in w if r not in set(g)][:3]
            extra = [r for r in g if r not in set(w)][:3]
            return f"rows differ; first got {a!r} want {b!r}; missing {missing}; extra {extra}"
    return None
