"""The command line lists the table queries and runs one into a new Parquet folder."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import data_dir
from tristat.__main__ import main, table_queries


def test_lists_every_query(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert names == sorted(table_queries()) and "build_trigram_model" in names and "stream_table" not in names


def test_runs_a_query(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top3")
    main(["query", "context_top_k", "--tables", data_dir("odd"), "--out", out])
    rows = spark.read.parquet(out)
    assert rows.columns == ["context", "rank", "w3", "probability"] and rows.count() > 0
