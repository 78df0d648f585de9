"""Append-only batch commits for incremental and streaming sinks.

A batch is written by an *attempt* into a folder of its own; it becomes
visible when a commit marker naming that attempt appears.  A marker is written
aside and renamed into place, so it is whole or absent, and one that stands is
never replaced: a replayed batch is written again but commits only once.
Nothing is deleted: readers ignore attempts that no marker names.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` in one step; False when it already exists.

    An empty file, which an interrupted writer may have left, counts as absent.
    Any other storage error is raised.
    """
    if read_text(spark, path):
        return False
    folder, _, name = path.rpartition("/")
    aside = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hpath = _fs(spark, aside)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    sc = spark.sparkContext
    how = sc._jvm.org.apache.hadoop.fs.Options.Rename
    options = sc._gateway.new_array(how, 1)
    options[0] = how.OVERWRITE if exists(spark, path) else how.NONE
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    try:
        context.rename(hpath, sc._jvm.org.apache.hadoop.fs.Path(path), options)
    except Py4JJavaError as e:
        if e.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False  # another writer was first
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    """Whole contents of a small file, or None when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def commit_batch(df: DataFrame, root: str, batch: str) -> str:
    """Write ``df`` as a new attempt of ``batch`` under ``root`` and commit it once.

    ``df`` is always evaluated, also when the batch had been committed before:
    a streaming query that replays a batch needs its state written again.
    Returns the committed attempt's folder (this attempt's, or the earlier one's).
    """
    spark = df.sparkSession
    marker = f"{root}/_commits/{batch}"
    attempt = f"{root}/{batch}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)
    create_once(spark, marker, attempt)
    return read_text(spark, marker)


def committed(spark: SparkSession, root: str, after: str = "") -> dict[str, str]:
    """Committed batches under ``root`` named later than ``after``: batch name to attempt folder."""
    out = {}
    for name in list_names(spark, f"{root}/_commits"):
        if name.startswith(".") or name <= after:
            continue
        text = read_text(spark, f"{root}/_commits/{name}")
        if text:
            out[name] = text
    return out


def latest(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """Name and attempt folder of the last committed batch; opens no other marker."""
    for name in reversed(list_names(spark, f"{root}/_commits")):
        if not name.startswith(".") and (text := read_text(spark, f"{root}/_commits/{name}")):
            return name, text
    return None


def read_committed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of all committed attempts under ``root``."""
    paths = list(committed(spark, root).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_merged(spark: SparkSession, root: str, schema: str, keys: list[str], sums: list[str]) -> DataFrame:
    """A keyed count table: the latest committed snapshot plus the deltas committed after it.

    Deltas live under ``root/delta`` and snapshots under ``root/snapshot``,
    both named by zero-padded batch ids, so name order is batch order.
    """
    from pyspark.sql import functions as F

    last, snapshot = latest(spark, f"{root}/snapshot") or ("", None)
    deltas = committed(spark, f"{root}/delta", after=last)
    paths = ([snapshot] if snapshot else []) + [p for _, p in sorted(deltas.items())]
    if not paths:
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(schema).parquet(*paths)
    if not keys:
        return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums])
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def compact(spark: SparkSession, root: str, batch: str, schema: str, keys: list[str], sums: list[str]) -> None:
    """Commit a snapshot of the merged table as of ``batch`` (earlier folders stay untouched)."""
    commit_batch(read_merged(spark, root, schema, keys, sums), f"{root}/snapshot", batch)
