"""Find licence notices in documents by conditional compression.

A block of text that repeats a known wording shrinks more when that wording is
the compressor's dictionary.  The surroundings of every word that speaks of
licences are compressed with each wording; wordings that save bytes are ranked,
and each place where one stands is confirmed word by word.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tristat.llm.batches import with_text_columns
from tristat.llm.license_texts import TELLING, WORDINGS

# Every wording has one of these, and no word of it is further than REACH characters from one,
# however narrow its lines are.
HINTS = ("licens", "licenc", "copyright", "permission", "redistribut", "unencumbered")
HINT = re.compile("|".join(HINTS), re.I)
REACH = 800
WORD = re.compile(r"\w+")

# Longer blocks are cut, so that a short wording's saving stands out; the parts
# overlap by more than the longest wording.
BLOCK = 8000
OVERLAP = 2500

# Share of a long wording's words that may differ; a short one must stand there as it is.
MAY_DIFFER = 0.1
SHORT = 20

NOTICES = ArrayType(
    StructType(
        [
            StructField("license", StringType()),
            StructField("first_line", IntegerType()),
            StructField("last_line", IntegerType()),
            StructField("saved", DoubleType()),
            StructField("differing_words", IntegerType()),
        ]
    )
)


class Wording(NamedTuple):
    license: str
    words: list[str]
    telling: set[str]
    press: zstandard.ZstdCompressor  # primed with the wording


class Notice(NamedTuple):
    license: str
    start: int  # characters of the text
    end: int
    same: int  # words as in the wording
    differing: int
    saved: float


@lru_cache(1)
def wordings() -> list[Wording]:
    out = []
    for name, texts in WORDINGS.items():
        for text in [*texts, f"SPDX-License-Identifier: {name}"]:
            primed = zstandard.ZstdCompressionDict(" ".join(text.split()).lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words = WORD.findall(text.lower())
            out.append(Wording(name, words, telling(words, True), zstandard.ZstdCompressor(level=3, dict_data=primed)))
    return out


def telling(words: list[str], numbers: bool) -> set[str]:
    """The words that tell one licence from another: parts of names and, if asked for, version numbers."""
    return {w for w in words if w in TELLING or (numbers and w.isdecimal())}


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of ``text`` that may hold a notice."""
    lower = text.lower()
    if not any(hint in lower for hint in HINTS):  # much faster than the pattern, and true of most texts
        return
    start, end = 0, -1
    for hint in HINT.finditer(text):
        if hint.start() - REACH > end:
            if end >= 0:
                yield from parts(start, end)
            start = max(0, hint.start() - REACH)
        end = min(len(text), hint.end() + REACH)
    if end >= 0:
        yield from parts(start, end)


def parts(start: int, end: int) -> Iterator[tuple[int, int]]:
    while end - start > BLOCK:
        yield start, start + BLOCK
        start += BLOCK - OVERLAP
    yield start, end


def compared(wording: list[str], words: list[str]) -> tuple[int, int, int, int] | None:
    """Where ``words`` follow ``wording`` best: first word, end, equal words and words missing or put between."""
    matched = [m for m in SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks() if m.size]
    if not matched:
        return None
    # Start from the longest match; a stray common word far away isn't part of the notice.
    core = max(matched, key=lambda m: m.size)
    near = [m for m in matched if abs((m.b - core.b) - (m.a - core.a)) <= len(wording) * MAY_DIFFER]
    same, first, end = sum(m.size for m in near), near[0].b, near[-1].b + near[-1].size
    return first, end, same, len(wording) - same + end - first - same


def places(wording: list[str], words: list[str], triples: dict[tuple[str, ...], list[int]]) -> Iterator[tuple[int, int, int, int]]:
    """Every place where ``wording`` stands in ``words``: first word, end, equal and differing words.

    ``triples`` holds the positions of each three words in a row.  Each triple
    that a wording shares with the text says where the wording would start; where
    over half of them agree, the words are compared.
    """
    n = len(wording)
    if n < SHORT:
        for i in triples.get(tuple(wording[:3]), ()):
            if words[i : i + n] == wording:
                yield i, i + n, n, 0
        return
    slack = int(n * MAY_DIFFER)
    starts = sorted(i - k for k in range(n - 2) for i in triples.get(tuple(wording[k : k + 3]), ()))
    at = 0
    while at < len(starts):
        after = bisect_right(starts, starts[at] + slack)
        if after - at <= n // 2:
            at += 1
            continue
        low = max(0, starts[at] - slack)
        found = compared(wording, words[low : starts[after - 1] + n + slack])
        if found and found[3] <= slack:
            yield found[0] + low, found[1] + low, found[2], found[3]
        at = after


def notices_in(text: str) -> list[Notice]:
    """Notices of ``text`` in order; of wordings that fit the same place, the one with most equal words."""
    found = []
    for start, end in blocks(text):
        block = text[start:end]
        data = " ".join(block.split()).lower().encode("utf-8", "replace")
        plain = len(zstandard.ZstdCompressor(level=3).compress(data))
        saved = [(plain - len(w.press.compress(data)), w) for w in wordings()]
        spans = [m.span() for m in WORD.finditer(block)]
        words = [block[a:b].lower() for a, b in spans]
        triples = defaultdict(list)
        for i in range(len(words) - 2):
            triples[tuple(words[i : i + 3])].append(i)
        for bytes_saved, w in sorted(saved, key=lambda s: -s[0]):
            # A short wording may save nothing beside others like it; looking it up costs little.
            if bytes_saved <= 0 and len(w.words) >= SHORT:
                continue
            for a, b, same, differing in places(w.words, words, triples):
                if telling(words[a:b], any(t.isdecimal() for t in w.telling)) == w.telling:
                    found.append(Notice(w.license, start + spans[a][0], start + spans[b - 1][1], same, differing, max(0, bytes_saved) / plain))
    kept: list[Notice] = []
    ends: list[tuple[int, int]] = []  # of kept notices, which never overlap, with their starts
    for n in sorted(found, key=lambda n: (n.differing - n.same, n.start, -n.saved)):
        at = bisect_right(ends, (n.start, n.end))
        if at == len(ends) or n.end <= ends[at][1]:
            ends.insert(at, (n.end, n.start))
            kept.append(n)
    return sorted(kept, key=lambda n: n.start)


def find_licenses(documents: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``licenses``: the licence notices of each text, in order.

    For each notice: the licence's SPDX identifier, its first and last line (from
    0), the share of the surrounding block's compressed size that the wording
    saves, and how many words differ from it.  Names and versions never differ.
    Each place has one notice, that of the closest wording; a licence stated
    twice has two.  Texts without a notice, null ones included, have an empty
    list.  An input column called ``licenses`` is replaced.
    """

    def row(value: str) -> list[dict]:
        found = notices_in(value)
        if not found:
            return []
        breaks = [m.start() for m in re.finditer("\n", value)]
        return [
            {
                "license": n.license,
                "first_line": bisect_right(breaks, n.start),
                "last_line": bisect_right(breaks, n.end - 1),
                "saved": n.saved,
                "differing_words": n.differing,
            }
            for n in found
        ]

    def find(texts: pa.Array) -> list:
        return [[row(value.as_py() or "") for value in texts]]

    return with_text_columns(documents, text, StructType([StructField("licenses", NOTICES)]), lambda: find, keep_text)
