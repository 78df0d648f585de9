"""From raw documents to a training corpus: filter, de-duplicate, decontaminate and mix.

Each stage takes ``(spark, docs, base_dir)`` and works on what the stage before
kept; ``run`` writes each stage's result as Parquet and reads it for the next.
``base_dir`` holds the tables ``labels`` and ``benchmark`` that some stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tristat.llm.contamination import mark_contaminated
from tristat.llm.mixing import mix
from tristat.llm.near_duplicates import near_duplicates
from tristat.llm.queries import held_out, table
from tristat.llm.repeats import remove_repeats
from tristat.llm.toxicity import fit, score_toxicity
from tristat.sources.tables import table_path
from tristat.workspace import materialize, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of the labels."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(~held_out())
    return score_toxicity(docs, fit(docs, labels)).where("toxicity < 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each class of near copies.

    Rows without an id are kept.
    """
    keepers = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    named = docs.join(keepers, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items."""
    benchmark = spark.read.parquet(table_path(base_dir, "benchmark"))
    return mark_contaminated(docs, benchmark).where("not contaminated").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put all documents in an order that holds the target mix of sources throughout."""
    return mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    work = new_work_dir(spark, "corpus")
    docs = table(spark, base_dir, "documents", "doc_id", "text", "lang", "source", "n_chars")
    for k, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, base_dir), f"{work}/{k}")
    return docs
