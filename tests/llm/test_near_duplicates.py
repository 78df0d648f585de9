"""Near copies, against all pairs compared by plain Python."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

import tristat.llm.components as graph
from tristat.llm import near_duplicates as near
from tristat.llm.components import components
from tristat.llm.near_duplicates import near_duplicates, shingles, similarity, sketch


def weighted(text):
    w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def exact(a, b):
    """Probability Jaccard similarity by its definition."""
    p, q = ({k: n / sum(c.values()) for k, n in c.items()} for c in (a, b))
    return sum(
        1 / sum(max(p.get(y, 0) / p[x], q.get(y, 0) / q[x]) for y in p.keys() | q.keys()) for x in p.keys() & q.keys()
    )


def classes(texts, least=0.8):
    name = {i: i for i in texts}
    sets = {i: weighted(t) for i, t in texts.items()}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and exact(sets[i], sets[j]) >= least:
                old, new = sorted((name[i], name[j]), reverse=True)
                name = {k: new if v == old else v for k, v in name.items()}
    return name


def corpus(rng):
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß"]
    texts = []
    for _ in range(25):
        w = rng.choices(vocabulary, k=rng.randint(30, 200))
        if rng.random() < 0.3:
            w += w[:20] * 4  # repeated passages weigh more
        texts.append(" ".join(w))
        for _ in range(rng.choice([0, 1, 4])):
            v = list(w)
            for _ in range(rng.randint(0, 4)):
                v[rng.randrange(len(v))] = rng.choice(vocabulary)
            texts.append(", ".join(v).upper())
    return texts


def test_similarity_and_sketch():
    rng = random.Random(2)
    texts = corpus(rng)[:30]
    owner, hashes, weights, _ = shingles(pa.array(texts))
    sets = [(hashes[owner == i], weights[owner == i]) for i in range(len(texts))]
    registers = sketch(owner, hashes, weights, len(texts), 4096)
    for i in range(len(texts)):
        for j in range(i):
            want = exact(weighted(texts[i]), weighted(texts[j]))
            assert abs(similarity(sets[i], sets[j]) - want) < 1e-9
            assert abs((registers[i] == registers[j]).mean() - want) < 0.05


def test_classes_match_all_pairs(spark):
    texts = dict(enumerate(corpus(random.Random(3)) + ["", None, "...", "one two", "One, two!", "one two three", None]))
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "one two", "x"), (0, texts[0], "x")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, class_id string").repartition(6)
    got = near_duplicates(documents).collect()
    assert {r.doc_id: r.class_id for r in got} == classes(texts)
    assert len(got) == len(texts)


def test_large_group_of_near_copies_is_one_class(spark):
    rng = random.Random(5)
    base = [f"v{i}" for i in range(150)]
    texts = []
    for _ in range(600):
        w = list(base)
        w[rng.randrange(150)] = f"n{rng.random()}"
        texts.append(" ".join(w))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.class_id for r in near_duplicates(documents).collect()} == {0}


def test_copies_that_resemble_only_their_original_are_one_class(spark):
    rng = random.Random(6)
    base = [f"v{i}" for i in range(200)]
    texts = [" ".join(base)]
    for k in range(1500):
        w = list(base)
        for part in range(4):
            w[50 * part + rng.randrange(5, 45)] = f"n{k}x{part}"
        texts.append(" ".join(w))
    assert exact(weighted(texts[0]), weighted(texts[1])) > 0.8 > exact(weighted(texts[1]), weighted(texts[2]))
    documents = spark.createDataFrame([(1500 - i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    assert {r.class_id for r in near_duplicates(documents).collect()} == {0}


@pytest.mark.parametrize("few", [0, graph.FEW_LINKS])
def test_components_of_paths_and_stars(spark, monkeypatch, few):
    monkeypatch.setattr(graph, "FEW_LINKS", few)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (8, 9), (9, 8)]
    got = {r.id: r.class_id for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]} | {8: 8, 9: 8}
    assert got == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_all_pairs_of_a_band_value_meet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near, "CHUNK", 7)
    rng = random.Random(8)
    base = [f"v{i}" for i in range(100)]
    texts = []
    for _ in range(60):
        w = list(base)
        for _ in range(3):
            w[rng.randrange(100)] = f"n{rng.random()}"
        texts.append(" ".join(w))
    drawn = near.sketches(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "doc_id", "text")
    rows = {r.id: r for r in drawn.collect()}
    group = {i: i % 3 if i < 40 else i for i in rows}
    agree = {
        (a, b): sum(x == y for x, y in zip(rows[a].sketch, rows[b].sketch))
        for a in rows
        for b in rows
        if a < b and group[a] != group[b] and any(x == y for x, y in zip(rows[a].bands, rows[b].bands))
    }
    want = {pair for pair, n in agree.items() if n >= 0.6 * near.REGISTERS}
    classes = spark.createDataFrame([(i, group[i]) for i in range(40)], "id long, class_id long")
    got = near.between_classes(drawn, classes, 0.6, False, f"{tmp_path}/all")
    assert {(r.a, r.b) for r in got.collect()} == want
    assert len(want) > 100
    assert got.count() == len(want)
    strongest = {(r.a, r.b) for r in near.between_classes(drawn, classes, 0.6, True, f"{tmp_path}/best").collect()}
    assert strongest <= want
    for i in {i for pair in want for i in pair}:
        most = max(n for pair, n in agree.items() if i in pair)
        assert any(i in pair and agree[pair] == most for pair in strongest)


def test_few_pairs_are_left_within_a_large_group(spark, monkeypatch):
    rng = random.Random(9)
    base = [f"v{i}" for i in range(150)]
    texts = []
    for _ in range(300):
        w = list(base)
        for _ in range(rng.randint(1, 6)):
            w[rng.randrange(150)] = f"n{rng.random()}"
        texts.append(" ".join(w))
    compared = []
    check = near.verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return check(pairs, *rest)

    monkeypatch.setattr(near, "verified", counted)
    owner, hashes, weights, _ = shingles(pa.array(texts))
    sets = [(hashes[owner == i], weights[owner == i]) for i in range(len(texts))]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if want[i] != want[j] and similarity(sets[i], sets[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(documents).collect()} == dict(enumerate(want))
    assert sum(compared) < 10 * len(texts)


def test_pair_that_shares_many_values_is_returned_once():
    bands = list(range(near.BANDS))
    n = 2 * len(bands)
    batch = pa.RecordBatch.from_pydict(
        {
            "band": [b for b in bands for _ in range(2)],
            "block": [0] * n,
            "chunk": [0] * n,
            "own": [True] * n,
            "id": [1, 2] * len(bands),
            "class_id": [1, 2] * len(bands),
            "bands": [bands] * n,
            "sketch": [bytes(near.REGISTERS)] * n,
        }
    )
    assert sum(met.num_rows for met in near._meeting(0.6, False, 0.0)(iter([batch]))) == 1
