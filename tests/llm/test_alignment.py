"""Token alignment against a plain version that goes byte by byte."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tristat.llm.alignment import align, byte_of_sign

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]
PIECES = ["'", "s", "re", "é", "ß", "12", "½", " ", " ", " ", "  ", "\n", "\t", "\xa0", "́", "!", "_", "世界", "\x1c", "　", "😀", "the", "word", "<|endoftext|>", "<s>", "</s>", "<0x41>", "ing"]


def paths() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]


def plain(texts: list) -> tuple[list[tuple], dict]:
    """Rows and pair counts, with the libraries' own encodings of whole texts."""
    a = Tokenizer.from_file(paths()[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    byte = byte_of_sign()

    def piece(i: int) -> bytes:
        sign = b.id_to_piece(i)
        return bytes([int(sign[3:5], 16)]) if b.is_byte(i) else sign.replace("▁", " ").encode()

    found = []
    for text in texts:
        sides = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            sides.append([(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids])
            sides.append([(i, piece(i)) for i in b.encode(text)])
        if not text or any(b"".join(x for _, x in s) != (" " + text).encode() for s in sides):
            found.append(([], [], []))
            continue
        ends = []
        for side in sides:
            at, own = 0, []
            for _, x in side:
                at += len(x)
                own.append(at)
            ends.append(own)
        groups = []
        start = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), e in zip(s, o) if start < e <= end] for s, o in zip(sides, ends)])
            start = end
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        found.append((sides, groups, links))
    held = Counter(p for _, _, links in found for p in set(links))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    rows = []
    for i, (sides, groups, links) in enumerate(found):
        written = ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups)
        rows.append((
            i, len(sides[0]) if sides else 0, len(sides[1]) if sides else 0, len(groups), len(links),
            sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if sides else "",
        ))
    total = Counter(p for _, _, links in found for p in links)
    return rows, {p: (n, total[p]) for p, n in held.items()}


def test_equals_a_plain_version(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [" ".join(rng.choices(["the", "nearest", "Wörter", "x-ray", "don't", "1234567"], k=rng.randint(1, 300))) for _ in range(300)]
    texts += [None, "", " ", "\n", " x", "x ", "x\n", "\nx", "a▁b", "the " * 300, "ab" * 500, "0" * 999, "same text"] + ["same text"] * 20
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, N_A string").repartition(3)
    each, pairs = align(documents, *paths())
    rows, counts = plain(texts)
    got = sorted(tuple(r) for r in each.collect())
    assert [g for g, w in zip(got, rows) if g != w][:3] == []
    assert len(got) == len(rows)
    assert {(r.a, r.b): (r.n_documents, r.n_links) for r in pairs.collect()} == counts


def test_usual_pairs_and_repeated_keys(spark):
    """A pair that all of more documents than one range holds share; keys repeat or are null."""
    documents = spark.range(20_000).selectExpr("if(id % 3 = 0, null, id % 7) as doc_id", "repeat('the ', int(id % 4)) || 'end' as text").coalesce(1)
    rows, counts = plain(["the " * k + "end" for k in range(4)])
    each, pairs = align(documents, *paths())
    got = {(r.n_a, r.n_links, r.count_sum) for r in each.collect()}
    assert each.count() == 20_000
    assert {r.n_documents for r in pairs.collect()} == {15_000, 20_000}
    assert got == {(k + 1, k + 1, 15_000 * k + 20_000) for k in range(4)}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_no_tokens(spark, texts):
    documents = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("1L as doc_id", "text")
    each, pairs = align(documents, *paths())
    assert [tuple(r) for r in each.collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * len(texts)
    assert pairs.count() == 0
