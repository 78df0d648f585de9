"""The queries over small tables: their columns and the rules that they add to the operators."""

from __future__ import annotations

import hashlib
import tempfile
import zlib

import pytest

from tristat.llm import queries as q

# Documents made up for the test; the second repeats a passage of the first, the third a benchmark item.
PASSAGE = "a passage of some length that two of these documents share word for word"
DOCUMENTS = [
    (1, f"First.\n{PASSAGE}\n", "en", "s"),
    (2, f"Second, {PASSAGE}!", "en", None),
    (3, "what is the capital of france", "en", "s"),
    (4, None, None, "t"),
    (5, "", "de", "t"),
    (6, "word " * 1100, "en", "t"),
]


@pytest.fixture(scope="module")
def tables(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")

    documents = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in DOCUMENTS]
    write("documents", documents, "doc_id long, text string, lang string, source string, n_chars long")
    write("benchmark", [("b2", "Capital of FRANCE"), ("b1", "nothing like it"), ("b0", None)], "item_id string, text string")
    write("pages", [(1, "u", "<p>x</p>"), (2, "v", "<p>x</p>"), (3, "w", None)], "page_id long, url string, html string")
    write("embeddings", [(i, [float(i), 1.0]) for i in (0, 1, 2, 50)], "vec_id long, embedding array<float>")
    return base


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_nearest_vectors(spark, tables):
    got = rows(q.nearest_vectors(spark, tables), "query_id", "rank", "vec_id", "score")
    one = 256 * 256
    assert got == [(0, 1, 1, one), (0, 2, 2, one), (0, 3, 50, one), (50, 1, 2, 101 * one), (50, 2, 1, 51 * one), (50, 3, 0, one)]


def test_archived_pages(spark, tables):
    got = rows(q.archived_pages(spark, tables), "page_id", "payload_bytes", "record_type", "refers_to")
    assert got == [(1, 8, "revisit", 2), (2, 8, "response", None), (3, 0, "response", None)]


def test_repeated_passages(spark, tables):
    got = {r.doc_id: r for r in q.repeated_passages(spark, tables).collect()}
    shared = len(PASSAGE) + 1  # and the space or line end before it differs
    assert got[1].n_removed == 0 and got[2].n_spans == 1 and got[2].n_removed in (shared - 1, shared)
    assert got[4].n_bytes == 0 and got[4].kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_benchmark_contamination(spark, tables):
    got = {r.doc_id: r for r in q.benchmark_contamination(spark, tables).collect()}
    assert (got[3].n_words, got[3].n_hit, got[3].n_items, got[3].contaminated) == (6, 3, 1, True)
    assert got[3].items_sha256 == hashlib.sha256(b"b2").hexdigest()
    assert [i for i in got if got[i].contaminated] == [3]


def test_document_tokens(spark, tables):
    got = {r.doc_id: r for r in q.document_tokens(spark, tables).collect()}
    assert [i for i in got if got[i].over_limit] == [6]
    assert (got[4].n_bytes, got[4].n_tokens) == (0, 0)


def test_aligned_tokens(spark, tables):
    df = q.aligned_tokens(spark, tables)
    assert df.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r.doc_id: r for r in df.collect()}
    assert tuple(got[4]) == (4, 0, 0, 0, 0, 0, 0, "")
    assert got[3].n_groups == 7  # six words, of which both tokenizers cut "france" in two


def test_document_manifest(spark, tables):
    """Only documents that are damaged and had a line end fail."""
    got = {r.doc_id: r for r in q.document_manifest(spark, tables).collect()}
    changed = {i for i, t, *_ in DOCUMENTS if zlib.crc32(str(i).encode()) % 2 == 0 and "\n" in (t or "")}
    assert {i for i in got if not got[i].verified} == changed
    assert len({r.root for r in got.values()}) == 1 and len({r.subroot for r in got.values()}) == 3
    assert got[4].leaf == hashlib.sha256(b"1:4" + b"1:t" + b"---").hexdigest()


def test_simhash_documents(spark, tables):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in q.simhash_documents(spark, tables).collect()}
    assert got[4] == got[5] == ("0" * 16, 4) and got[3][1] == 3


def test_license_notices(spark):
    # Documents made up for the test.
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [(1, "Code.\nReleased under the\nMIT License.\n"), (2, None), (3, "none"), (4, "SPDX-License-Identifier: ISC\nLicensed under CC BY 4.0.")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{base}/documents.parquet")
    got = rows(q.license_notices(spark, base), "doc_id", "first_line", "last_line", "license", "differing_words")
    assert got == [(1, 1, 2, "MIT", 0), (4, 0, 0, "ISC", 0), (4, 1, 1, "CC-BY-4.0", 0)]


def test_page_texts(spark):
    # Pages made up for the test.
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    page = "<nav><a href=/>Home</a></nav><article><h1>Caf&eacute; 😀</h1><p>It  opens\nat nine.</p></article>"
    spark.createDataFrame([(1, "u", page), (2, None, None), (3, "w", "")], "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    got = {r.page_id: tuple(r) for r in q.page_texts(spark, base).select("page_id", "url", "text", "n_chars").collect()}
    assert got == {1: (1, "u", "Café 😀 It opens at nine.", 24), 2: (2, None, "", 0), 3: (3, "w", "", 0)}


def test_mixed_sources(spark, tables):
    got = q.mixed_sources(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == [d[0] for d in DOCUMENTS]
    assert [r.slot for r in got] == sorted(r.slot for r in got)
