"""The training-data operators over a folder of Parquet tables, with their production settings.

Every query is a function of ``(spark, base_dir)`` and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tristat.llm.alignment import align
from tristat.llm.contamination import mark_contaminated
from tristat.llm.licenses import find_licenses
from tristat.llm.main_text import extract_main_text
from tristat.llm.manifest import folded, leaf_hash, manifest, proof_hash
from tristat.llm.mixing import mix
from tristat.llm.near_duplicates import near_duplicates
from tristat.llm.repeats import remove_repeats
from tristat.llm.simhash import simhash_components
from tristat.llm.token_counts import count_tokens
from tristat.llm.topk import top_k
from tristat.llm.toxicity import fit, score_toxicity
from tristat.llm.warc import read_archives, write_archives
from tristat.sources.tables import spread, table_path
from tristat.workspace import new_work_dir


def table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Columns of a table, spread over the cores if it has fewer splits; the first column is its key."""
    return spread(spark.read.parquet(table_path(base_dir, name)).select(*columns), [columns[0]])


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best inner products of every fiftieth vector with all others."""
    vectors = table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def page_number(record_id: str) -> Column:
    return F.substring_index(record_id, ":", -1).cast("bigint")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's labels are kept from every model: one in five, by its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, by a model of the labels that aren't held out."""
    documents = table(spark, base_dir, "documents", "doc_id", "text")
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(~held_out())
    scored = score_toxicity(documents, fit(documents, labels), keep_text=False)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_passages",
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    pages = table(spark, base_dir, "pages", "page_id", "url", "html")
    folder = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(pages, folder, date="2026-03-01T00:00:00Z")
    return read_archives(spark, folder, with_payload=False).select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number("refers_to").alias("refers_to"),
        "error",
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its slot in a mix where a source weighs the square root of its size."""
    documents = table(spark, base_dir, "documents", "doc_id", "source", "text")
    sized = documents.select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return mix(sized, size=F.col("n_bytes"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents: where it stands and how it differs from the known wording."""
    documents = table(spark, base_dir, "documents", "doc_id", "text")
    return find_licenses(documents, keep_text=False).select("doc_id", F.inline("licenses"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, base_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages, keep_html=False).withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document when passages of earlier ones are removed."""
    return remove_repeats(table(spark, base_dir, "documents", "doc_id", "text"), keep_text=False)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates(table(spark, base_dir, "documents", "doc_id", "text"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that contaminates it."""
    documents = table(spark, base_dir, "documents", "doc_id", "text")
    benchmark = spark.read.parquet(table_path(base_dir, "benchmark"))
    marked = mark_contaminated(documents, benchmark, keep_text=False)
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    documents = table(spark, base_dir, "documents", "doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(documents, tokenizer, keep_text=False)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    documents = table(spark, base_dir, "documents", "doc_id", "text")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align(documents, *files)[0]


def simhash_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of near copies it belongs to."""
    return simhash_components(table(spark, base_dir, "documents", "doc_id", "text"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on a copy of the corpus in which half of the documents lost their line ends."""
    documents = table(spark, base_dir, "documents", "doc_id", "source", "lang", "n_chars", "text")
    fields = ["doc_id", "source", "lang", "n_chars"]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaves = documents.select(
        "doc_id", "source", leaf_hash(*fields, "text").alias("leaf"),
        F.when(damaged, leaf_hash(*fields, F.replace("text", F.lit("\n"), F.lit("")))).alias("damaged"),
    )
    proven = manifest(leaves).withColumn("given", F.coalesce("damaged", "leaf")).withColumn("folded_root", folded("given"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_hash().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
