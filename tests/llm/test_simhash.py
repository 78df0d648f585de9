"""SimHash components against a version that compares all pairs one by one."""

import random
import re

import numpy as np
import pytest
import xxhash

from tristat.llm.simhash import linked, links, simhash_components


def plain_fingerprint(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(ids: list, values: list[int], radius: int) -> list:
    found = list(range(len(ids)))

    def root(i: int) -> int:
        while found[i] != i:
            i = found[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius:
                found[root(i)] = root(j)
    least: dict = {}
    for i, key in enumerate(ids):
        least[root(i)] = min(least.get(root(i), key), key)
    return [least[root(i)] for i in range(len(ids))]


def near(rng: random.Random, value: int, bits: int) -> int:
    for i in rng.sample(range(64), bits):
        value ^= 1 << i
    return value


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_linked_values(radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [near(rng, v, rng.randint(0, 9)) for v in rng.choices(values, k=400)]
    rng.shuffle(values)
    ends = np.repeat([1, 130, 131, len(values)], [1, 129, 1, len(values) - 131])
    got = linked(np.array(values, np.uint64), ends, radius)
    want = []
    for a, b in ((0, 1), (1, 130), (130, 131), (131, len(values))):
        want += plain_components(list(range(a, b)), values[a:b], radius)
    assert got.tolist() == want


def test_documents(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)] + ["Straße", "İx", "a\xa0b", "😀"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for text in rng.choices(texts, k=300):
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = rng.choice(words).upper()
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(parts))
    texts += [None, "", " \t\n", "word", "WORD", "long text " * 30_000]
    rng.shuffle(texts)
    ids = [i * 7 - 100 for i in range(len(texts))]
    rows = [(i, t, "x") for i, t in zip(ids, texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, Fingerprint string").repartition(3)
    values = [plain_fingerprint(t) for t in texts]
    want = [(i, f"{v:016x}", c) for i, v, c in zip(ids, values, plain_components(ids, values, 4))]
    assert sorted(tuple(r) for r in simhash_components(documents).collect()) == want


def test_large_groups_are_dealt_without_losing_links(spark):
    """Fingerprints around one centre, compared in chunks of ten."""
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    values = sorted({near(rng, centre, rng.randint(1, 5)) & (1 << 63) - 1 for _ in range(400)})
    distinct = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, fingerprint long")
    found = [(r.a, r.b) for r in links(distinct, chunk=10).collect()]
    assert all((values[a] ^ values[b]).bit_count() <= 64 for a, b in found)
    got = list(range(len(values)))
    for _ in range(len(values)):
        before = list(got)
        for a, b in found:
            got[a] = got[b] = min(got[a], got[b])
        if got == before:
            break
    assert got == plain_components(list(range(len(values))), values, 4)


def test_repeated_and_missing_keys(spark):
    rows = [(5, "one two"), (5, "three four"), (None, "one two"), (9, "three four"), (None, "five")]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash_components(documents).collect()), key=str)
    assert got == [(5, 5), (5, 5), (9, 5), (None, 5), (None, None)]


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
