"""Licence notices: every known wording is found, others aren't."""

import textwrap

from tristat.llm.license_texts import WORDINGS
from tristat.llm.licenses import find_licenses, notices_in


def found(spark, texts):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, licenses string")
    return {r.doc_id: r.licenses for r in find_licenses(documents).collect()}


CASES = [(name, " ".join(text.split())) for name, texts in WORDINGS.items() for text in texts]


def test_every_wording_in_its_place(spark):
    texts = [f"Some words before.\n{t}\nAnd after." for _, t in CASES] + [t.upper() for _, t in CASES]
    for i, notices in found(spark, texts).items():
        line = int(i < len(CASES))
        assert [tuple(n)[:3] for n in notices if n.license == CASES[i % len(CASES)][0]] == [(CASES[i % len(CASES)][0], line, line)], texts[i]
        assert len(notices) == 1 and notices[0].differing_words == 0, texts[i]


def test_wrapped_wordings():
    prose = "the quick brown fox jumps over the lazy dog\n" * 300
    for name, text in CASES:
        for width in (12, 30, 50, 72):
            for mark in ("", "# ", "     * "):
                lines = textwrap.wrap(text, width, break_long_words=False, break_on_hyphens=False)
                got = notices_in(prose + "\n".join(mark + line for line in lines) + "\n" + prose)
                assert [(n.license, n.differing) for n in got] == [(name, 0)], (name, width, mark, got)


def test_neighbouring_statements():
    # Made-up lists of third-party notices.
    short = {name: text for name, text in reversed(CASES) if len(text) < 110}
    assert len(short) >= 10
    listed = "\n".join(f"library {i}: {text}" for i, text in enumerate(short.values()))
    assert [n.license for n in notices_in(listed)] == list(short)
    assert [n.license for n in notices_in("\n".join(text for _, text in CASES))] == [name for name, _ in CASES]
    twice = "Released under the MIT License.\nlogo\nReleased under the MIT License.\n"
    assert [n.license for n in notices_in(twice)] == ["MIT", "MIT"]
    assert [n.license for n in notices_in(twice * 2000)] == ["MIT"] * 4000
    assert [n.license for n in notices_in("// SPDX-License-Identifier: Apache-2.0\n")] == ["Apache-2.0"]


def test_changed_wordings_and_odd_rows(spark):
    mit = " ".join(WORDINGS["MIT"][2].split())
    texts = [
        mit.replace("free of charge", "at no charge").replace("Software", "Program", 1),
        "Licensed under the Apache License, Version 1.1.",
        "Your driving license must be shown.",
        None,
        "",
        "copyright " * 5000,
        "Released under the MIT License.\n\n\n\n\nLicensed under CC BY-NC 4.0.",
    ]
    got = found(spark, texts)
    assert [n.license for n in got[0]] == ["MIT"] and 0 < got[0][0].differing_words <= 8
    assert got[1] == got[2] == got[3] == got[4] == got[5] == []
    assert [(n.license, n.first_line) for n in got[6]] == [("MIT", 0), ("CC-BY-NC-4.0", 5)]
