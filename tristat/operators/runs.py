"""Saved text stages of earlier runs: strict reading, run health and merges.

Each saved table holds one row per written line with its ``run_id``, ``file``
and ``line_no``.  A run whose stage holds any unreadable line is failed as a
whole: it contributes no rows and is reported with its first bad line.  Run
verdicts are a per-run aggregation (one row per run, combined map-side); they
are joined back by broadcast after a size check, so a large run is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tristat.functions.text import strict_double, strict_long
from tristat.operators.estimation import canonical_tag, probability
from tristat.operators.joins import broadcast_checked
from tristat.sources.commits import commit_batch, latest
from tristat.sources.tsv import parse_total
from tristat.workspace import materialize, new_work_dir

LINE_KEY = ["run_id", "file", "line_no"]


def _fields(line: str = "line") -> Column:
    return F.split(F.col(line), "\t")


def parse_counts(saved: DataFrame) -> DataFrame:
    """``ngram, r0, r1`` of each counts line with ``ok`` (both counts readable)."""
    parts = _fields()
    return saved.select(
        *LINE_KEY,
        "line",
        F.get(parts, 0).alias("ngram"),
        strict_long(F.get(parts, 1)).alias("r0"),
        strict_long(F.get(parts, 2)).alias("r1"),
    ).withColumn("ok", F.col("r0").isNotNull() & F.col("r1").isNotNull())


def parse_tags(saved: DataFrame) -> DataFrame:
    """``ngram, value, tag`` of each tagged line with ``ok`` (value readable, tag present)."""
    parts = _fields()
    return saved.select(
        *LINE_KEY,
        "line",
        F.get(parts, 0).alias("ngram"),
        strict_long(F.get(parts, 1)).alias("value"),
        F.get(parts, 2).alias("tag"),
    ).withColumn("ok", F.col("value").isNotNull() & F.col("tag").isNotNull())


def parse_scores(saved: DataFrame) -> DataFrame:
    """``ngram, probability`` of each scores line with ``ok`` (probability readable)."""
    parts = _fields()
    return saved.select(
        *LINE_KEY,
        "line",
        F.get(parts, 0).alias("ngram"),
        strict_double(F.get(parts, 1)).alias("probability"),
    ).withColumn("ok", F.col("probability").isNotNull())


def parse_totals(saved_totals: DataFrame) -> DataFrame:
    """``run_id, n, valid``: the total when the stripped text is digits only."""
    return saved_totals.select("run_id", parse_total("text").alias("n")).withColumn(
        "valid", F.col("n").isNotNull()
    )


def run_status(parsed: DataFrame) -> DataFrame:
    """Per run: ``readable``, ``bad_lines`` and the first bad line (by file, line number)."""
    bad = ~F.col("ok")
    first_bad = F.min(F.when(bad, F.struct("file", "line_no", "line")))
    return parsed.groupBy("run_id").agg(
        F.bool_and("ok").alias("readable"),
        F.count(F.when(bad, True)).alias("bad_lines"),
        first_bad.alias("first_bad"),
    ).select(
        "run_id",
        "readable",
        "bad_lines",
        F.col("first_bad.file").alias("bad_file"),
        F.col("first_bad.line_no").alias("bad_line_no"),
        F.col("first_bad.line").alias("bad_line"),
    )


def readable_lines(parsed: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Lines of runs without any bad line (a semi join against the run verdicts)."""
    status = run_status(parsed) if status is None else status
    good = status.where("readable").select("run_id")
    return parsed.join(broadcast_checked(good), "run_id", "left_semi")


def failed_runs(status: DataFrame) -> DataFrame:
    """The runs that failed, with their first bad line."""
    return status.where(~F.col("readable"))


def run_class_stats(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per run, the fold-0 classes ``(run_id, r0, nr0, tr01)`` and fold-1 classes ``(run_id, r1, nr1, tr10)``.

    Every line counts, repeated lines included.
    """
    s0 = lines.groupBy("run_id", "r0").agg(
        F.count("*").alias("nr0"), F.sum("r1").cast("bigint").alias("tr01")
    )
    s1 = lines.groupBy("run_id", "r1").agg(
        F.count("*").alias("nr1"), F.sum("r0").cast("bigint").alias("tr10")
    )
    return s0, s1


def run_wide_stats(lines: DataFrame) -> DataFrame:
    """Each readable counts line with its run's four class statistics.

    ``lines`` feeds both class tables and the join, so it is written once
    rather than parsed again for each.
    """
    lines = materialize(lines, f"{new_work_dir(lines.sparkSession, 'run-lines')}/lines.parquet")
    s0, s1 = run_class_stats(lines)
    return lines.join(broadcast_checked(s0), ["run_id", "r0"]).join(broadcast_checked(s1), ["run_id", "r1"])


def tag_rows(wide: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """One row per run, distinct ngram and tag with its value."""
    cols = {"NR0": "nr0", "NR1": "nr1", "TR01": "tr01", "TR10": "tr10"}
    pairs = ", ".join(f"'{t}', {cols[t]}" for t in tags)
    long = wide.selectExpr("run_id", "ngram", f"stack({len(tags)}, {pairs}) AS (tag, value)")
    return long.groupBy("run_id", "ngram", "tag").agg(F.max("value").cast("bigint").alias("value"))


def score_tagged_runs(parsed_tags: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score every run of saved tagged statistics against its saved total.

    A run fails when a line is unreadable or carries an unknown tag, when a
    trigram lacks a tag or holds one tag with two different values, or when
    the run has no valid total.  Exact repeated lines count once.  Returns
    ``(scores, status)``: ``run_id, ngram, probability`` of passing runs, and
    one verdict row per run.
    """
    t = parsed_tags.withColumn("canon", canonical_tag("tag"))
    line_ok = F.col("ok") & F.col("canon").isNotNull()
    line_status = t.groupBy("run_id").agg(F.bool_and(line_ok).alias("lines_ok"))
    good = t.where(line_ok)
    aggs = []
    for tag in ("NR0", "NR1", "TR01", "TR10"):
        v = F.when(F.col("canon") == tag, F.col("value"))
        aggs += [F.min(v).alias(f"{tag.lower()}"), F.max(v).alias(f"{tag.lower()}_hi")]
    wide = good.groupBy("run_id", "ngram").agg(*aggs)
    consistent = F.lit(True)
    for tag in ("nr0", "nr1", "tr01", "tr10"):
        consistent = consistent & F.col(tag).isNotNull() & (F.col(tag) == F.col(f"{tag}_hi"))
    # Both the run verdicts and the scores read this table; write it instead of aggregating twice.
    work = new_work_dir(parsed_tags.sparkSession, "run-tags")
    wide = materialize(wide.withColumn("complete", consistent), f"{work}/wide.parquet")
    ngram_status = wide.groupBy("run_id").agg(F.bool_and("complete").alias("ngrams_ok"))
    status = (
        line_status.join(ngram_status, "run_id", "left")
        .join(parse_totals(totals), "run_id", "left")
        .select(
            "run_id",
            "n",
            (F.col("lines_ok") & F.coalesce("ngrams_ok", F.lit(True)) & F.coalesce("valid", F.lit(False))).alias(
                "readable"
            ),
        )
    )
    ok_runs = status.where("readable").select("run_id", "n")
    scores = wide.join(broadcast_checked(ok_runs), "run_id").select(
        "run_id", "ngram", probability().alias("probability")
    )
    return scores, status


def best_score(p: str = "probability") -> Column:
    """Largest non-NaN score of a group; NaN only when every score is NaN."""
    return F.coalesce(F.max(F.when(~F.isnan(p), F.col(p))), F.max(p))


def upsert_latest_scores(scores: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge runs' scores into a table keyed by ngram; a higher ``run_id`` replaces a lower one.

    ``scores`` holds ``run_id, ngram, probability`` lines; ``current`` is an
    earlier state of the table (``ngram, probability, run_id``).  Merging by a
    per-ngram ``max`` over ``(run_id, probability)`` gives the same table as
    applying the runs one by one in ascending order.
    """
    per_run = scores.groupBy("run_id", "ngram").agg(best_score().alias("probability"))
    if current is not None:
        per_run = per_run.unionByName(current.select("run_id", "ngram", "probability"))
    latest = per_run.groupBy("ngram").agg(F.max(F.struct("run_id", "probability")).alias("s"))
    return latest.select("ngram", F.col("s.probability").alias("probability"), F.col("s.run_id").alias("run_id"))


def merge_scores(scores: DataFrame, table_dir: str) -> DataFrame:
    """Merge runs' scores into the table kept at ``table_dir`` and return its new version."""
    spark = scores.sparkSession
    before = latest(spark, table_dir)
    current = spark.read.parquet(before[1]) if before else None
    version = int(before[0].partition("=")[2]) + 1 if before else 0
    return spark.read.parquet(commit_batch(upsert_latest_scores(scores, current), table_dir, f"version={version:012d}"))


def compare_runs(scores: DataFrame, old_run: int, new_run: int) -> DataFrame:
    """Trigram-by-trigram comparison of two runs: ``added``, ``removed``, ``changed`` or ``same``.

    Equality is bit equality (or both NaN): two doubles print the same in
    Java's shortest form exactly when they are the same value.
    """
    per = scores.where(F.col("run_id").isin(old_run, new_run)).groupBy("ngram").agg(
        F.max(F.when(F.col("run_id") == old_run, F.col("probability"))).alias("old_p"),
        F.max(F.when(F.col("run_id") == new_run, F.col("probability"))).alias("new_p"),
        F.max((F.col("run_id") == old_run).cast("int")).alias("_in_old"),
        F.max((F.col("run_id") == new_run).cast("int")).alias("_in_new"),
    )
    change = (
        F.when(F.col("_in_old") == 0, F.lit("added"))
        .when(F.col("_in_new") == 0, F.lit("removed"))
        .when(F.col("old_p").cast("string") == F.col("new_p").cast("string"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per.select("ngram", "old_p", "new_p", change.alias("change"))

