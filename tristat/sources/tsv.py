"""Tab-separated text stages, total files and sharded exports.

Stages are written with Spark's text writer, not the CSV writer: the CSV
writer would quote leading double quotes and the CSV reader would swallow
tabs after them, so a key such as ``'" a b'`` would not survive a round trip.
Lines are read back with ``\\n`` as the only separator, so a carriage return
inside a key stays part of the key.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tristat.functions.text import strict_double, strict_long
from tristat.workspace import materialize

# Field layouts of the saved stages, in file order.
STAGE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "counts": [("ngram", "string"), ("r0", "bigint"), ("r1", "bigint")],
    "tagged": [("ngram", "string"), ("value", "bigint"), ("tag", "string")],
    "model": [("ngram", "string"), ("probability", "double")],
}


def tsv_line(*cols: Column | str) -> Column:
    """One headerless, unquoted TSV line; numbers print in Spark's (Java's) form."""
    return F.concat_ws("\t", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def write_tsv(df: DataFrame, path: str, *cols: str) -> None:
    """Write ``cols`` of ``df`` as TSV part files; fails if ``path`` exists."""
    cols = cols or tuple(df.columns)
    df.select(tsv_line(*cols).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files, ended by LF, CRLF or CR: ``line string``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_stage_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a saved stage, split on LF only, so a CR inside a key stays part of it: ``line string``."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def parse_stage_line(line: Column | str, kind: str) -> list[Column]:
    """Typed fields of one stage line; unreadable fields come out null."""
    return stage_fields(F.split(F.col(line) if isinstance(line, str) else line, "\t"), kind)


def stage_fields(parts: Column, kind: str) -> list[Column]:
    """Typed fields of a stage line that is split into ``parts``; unreadable fields come out null."""
    out = []
    for i, (name, typ) in enumerate(STAGE_FIELDS[kind]):
        raw = F.get(parts, i)
        if typ == "bigint":
            out.append(strict_long(raw).alias(name))
        elif typ == "double":
            out.append(strict_double(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return out


def read_stage(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Load a saved TSV stage as typed columns; a short or non-numeric line fails the job.

    Extra fields after the declared ones are ignored.
    """
    # Exploding keeps the split apart from later filters; Spark would move those below it and split a line anew for each.
    lines = read_stage_lines(spark, path).select(F.explode(F.array(F.split("line", "\t"))).alias("parts"))
    df = lines.select(*stage_fields(F.col("parts"), kind))
    ok = F.lit(True)
    for name, _ in STAGE_FIELDS[kind]:
        ok = ok & F.col(name).isNotNull()
    return df.where(F.assert_true(ok, F.lit(f"unreadable line in {kind} stage at {path}")).isNull())


def write_scalar_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as the whole contents of one file, with no trailing newline.

    Spark's text writer ends every row with a separator, so small side files
    such as a run's total go through the Hadoop file system API instead.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_total(total: DataFrame, path: str) -> int:
    """Store the one-row total ``n`` as bare decimal digits without a newline."""
    n = total.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint")).first()[0]
    write_scalar_file(total.sparkSession, path, str(int(n)))
    return int(n)


def total_digits(text: Column | str) -> Column:
    """True when a saved total, stripped of ASCII whitespace, is digits only."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+\z", "").rlike(r"^[0-9]+\z")


def parse_total(text: Column | str) -> Column:
    """A saved total: ASCII whitespace stripped, then digits only (within 64 bits), else null."""
    c = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    return F.when(body.rlike(r"^[0-9]+\z"), body.try_cast("bigint"))


def read_total(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stored total as a one-row ``n bigint`` frame; ``ValueError`` if the file isn't a whole number."""
    whole = spark.read.option("wholetext", "true").text(path)
    total = whole.select(parse_total("value").alias("n")).first()
    if total is None or total.n is None:
        raise ValueError(f"unreadable total at {path}")
    return spark.createDataFrame([total], "n bigint")


def write_sorted_model(
    model: DataFrame, order: list, path: str, single_file: bool = False, work: str | None = None
) -> DataFrame | None:
    """Write ``ngram<TAB>probability`` lines in ``order``, sorted once; with ``work``, return them as ``lines_in_order`` does.

    Rows are range partitioned by the sort, and each partition writes its own
    part file, so part files read in name order give the global order.  With
    ``single_file`` the sorted partitions are kept on disk, and one task copies
    them one after another.  It sorts and holds nothing, and fails if a line
    isn't in its place, as Spark promises no order among partitions that are merged.
    """
    lines = model.orderBy(*order).select(tsv_line("ngram", "probability").alias("value"))
    if not single_file:
        lines.write.mode("errorifexists").text(path)
        return lines_in_order(model.sparkSession, path, work) if work else None
    lines = lines.select("value", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    lines = lines.persist(StorageLevel.DISK_ONLY)
    try:
        parts = lines.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first")).orderBy("_part").collect()
        before = accumulate((p["_n"] for p in parts), initial=0)
        offsets = [(p["_part"], n - p["_first"]) for p, n in zip(parts, before)]
        offsets = model.sparkSession.createDataFrame(offsets, "_part int, _offset bigint")
        placed = lines.join(F.broadcast(offsets), "_part").select((F.col("_row") + F.col("_offset")).alias("_place"), "value")
        merged = placed.coalesce(1)
        in_place = F.monotonically_increasing_id() == F.col("_place")
        checked = F.when(in_place, F.col("value")).otherwise(F.raise_error(F.lit("sorted lines were merged out of order")))
        merged.select(checked.alias("value")).write.mode("errorifexists").text(path)
        numbered = placed.select((F.col("_place") + 1).alias("position"), F.col("value").alias("line"))
        return lines_in_order(model.sparkSession, path, work, numbered) if work else None
    finally:
        lines.unpersist()


def lines_in_order(spark: SparkSession, path: str, work: str, numbered: DataFrame | None = None) -> DataFrame:
    """Lines of the part files in ``path`` read in name order: ``position, line``, counted from 1.

    The lines are copied once, to ``work``, with the file and block they came from
    and their place there; offsets of the (few) blocks give the rest.  Where the same
    lines are at hand with their positions, ``numbered`` is copied and no file is read.
    """
    if numbered is not None:
        return materialize(numbered, work)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    lines = materialize(lines, work)
    blocks = lines.groupBy("_file", "_start").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_start", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return lines.join(F.broadcast(offsets), ["_file", "_start"]).select(
        (F.col("_row") + F.col("_offset")).cast("bigint").alias("position"), "line"
    )


def write_by_initial(freqs: DataFrame, path: str) -> None:
    """Shard token counts into one folder per first character, sorted by term inside.

    Rows are range partitioned on ``(initial, term)`` and each task writes its
    slice into the folders of the initials it holds, so the files of one
    folder, read in name order, give that shard's terms in order, and a very
    common initial is written by many tasks.
    """
    (
        freqs.select("initial", "term", tsv_line("term", "n").alias("value"))
        .orderBy("initial", "term")
        .select("initial", "value")
        .write.mode("errorifexists")
        .partitionBy("initial")
        .text(path)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Scan all SequenceFiles of (long, text) records below ``path``: ``shard, record_id, line``.

    ``shard`` is the file's path below ``path``; part files of one folder share
    the folder's.  Record ids are only unique within a shard.  Texts keep every
    byte.  Records go from Hadoop's reader straight into rows, not through Python.
    """
    sc, jvm = spark.sparkContext, spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    conf = jvm.org.apache.hadoop.conf.Configuration(sc._jsc.hadoopConfiguration())
    conf.set("mapreduce.input.fileinputformat.input.dir.recursive", "true")
    root = folder.getFileSystem(conf).makeQualified(folder).toString()
    kinds = [
        jvm.java.lang.Class.forName(f"org.apache.hadoop.{name}")
        for name in ("mapreduce.lib.input.SequenceFileInputFormat", "io.LongWritable", "io.Text")
    ]
    plain = jvm.org.apache.spark.api.python.WritableToJavaConverter(None)
    pairs = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(sc._jsc.newAPIHadoopFile(path, *kinds, conf).rdd(), plain, plain)
    encoders = jvm.org.apache.spark.sql.Encoders
    rows = spark._jsparkSession.createDataset(pairs, encoders.tuple(encoders.LONG(), encoders.STRING()))
    shard = F.regexp_replace(F.substring(F.input_file_name(), len(root) + 2, 1 << 30), r"(^|/)part-[^/]*\z", "")
    return DataFrame(rows.toDF(), spark).select(shard.alias("shard"), F.col("_1").alias("record_id"), F.col("_2").alias("line"))
