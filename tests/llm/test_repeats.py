"""Repeated passages, to the byte, against a search of every fifty-byte string."""

import hashlib
import random

from tristat.llm.repeats import remove_repeats


def brute(texts):
    """Bytes, removed bytes, removed ranges and hash of the rest, by document."""
    first = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    out = {}
    for i, text in texts.items():
        data, cut = (text or "").encode(), set()
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                cut |= set(range(p, p + 50))
        rest = bytes(b for p, b in enumerate(data) if p not in cut)
        out[i] = (len(data), len(cut), sum(p - 1 not in cut for p in cut), hashlib.sha256(rest).hexdigest())
    return out


def corpus(rng):
    letters = "abc é"
    passages = ["".join(rng.choices(letters, k=rng.randint(40, 90))) for _ in range(12)] + ["ab" * 60, "a" * 130, "x" * 49, "y" * 50]
    texts = []
    for _ in range(150):
        parts = ["".join(rng.choices(letters, k=rng.randint(0, 80)))]
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            parts += [p[rng.randint(0, 5) :], "".join(rng.choices(letters, k=rng.randint(0, 60)))]
        texts.append("".join(parts))
    return texts + texts[:20] + [None, "", "short"]


def test_matches_brute_force(spark):
    rng = random.Random(11)
    texts = corpus(rng)
    ids = rng.sample(range(-1000, 1000), len(texts))
    by_id = dict(zip(ids, texts))
    rows = [(i, t, "x", 7) for i, t in by_id.items()]
    documents = spark.createDataFrame(rows + rows[:3], "doc_id int, text string, lang string, N_SPANS int").repartition(7)
    out = remove_repeats(documents)
    assert out.columns == ["doc_id", "text", "lang", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    got = out.collect()
    assert len(got) == len(rows) + 3
    assert {r.doc_id: tuple(r)[3:] for r in got} == brute(by_id)
    for r in got:
        assert r.text == by_id[r.doc_id] if not r.n_spans else len(r.text.encode()) <= r.n_bytes - r.n_removed


def test_rows_without_id_and_empty_table(spark):
    documents = spark.createDataFrame([(None, "z" * 80), (1, "z" * 80), (2, "z" * 80)], "doc_id int, text string")
    assert {(r.doc_id, r.n_removed) for r in remove_repeats(documents).collect()} == {(None, 0), (1, 0), (2, 80)}
    assert remove_repeats(documents.limit(0)).count() == 0
