"""Benchmark passages in documents, against a plain search of word windows."""

import random
import re

from tristat.llm.contamination import mark_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    w, hit, found = words(text), set(), set()
    for item, item_text in items:
        v = words(item_text)
        size = min(13, len(v))
        for window in {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if v else ():
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) == window:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    return len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "B", "été", "ÉTÉ", "x1", "the", "7", "né e", "\x85"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", " "]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([13, 20, 30, 14, 5, 8, 40])] + [(7, None), (8, ""), (9, "..."), (10, text(20))]
    items.append((11, items[10][1]))  # the same text twice
    texts = [text(rng.randint(0, 60)) for _ in range(150)] + [None, "", "!!"]
    for _, t in items:
        texts += [t, f"{text(9)}{t}{text(300)}", (t or "").upper()]
    documents = spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(texts)], "doc_id int, text string, N_HIT int, items string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block in (1_000_000, 25):
        marked = mark_contaminated(documents, benchmark, block_windows=block)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in marked.collect()}
        assert got == {i: brute(t, items) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    row = mark_contaminated(documents, benchmark).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
    assert mark_contaminated(documents.limit(0), benchmark).count() == 0
