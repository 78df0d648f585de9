"""Which tokens of two tokenizers stand for the same text, and how usual each pairing is.

Both tokenizers encode a text.  Where tokens of both end at the same byte, the
text is cut into groups; every token of one tokenizer is linked with every
token of the other in its group.  How many documents hold an id pair linked
says how far one id can stand for the other, for example to carry embeddings
or log-probabilities from one vocabulary to the other.

The counts come from an inverted index.  For each pair of ids it holds the
documents as compressed bitmaps, and bitmaps for the binary digits of how often
a document holds the pair beyond once:

1. Tasks encode texts and write their index beside the texts' own figures.
2. Bitmaps of one pair and range of documents are OR-merged and counted.
3. Counts, summed over ranges, return to the documents through the bitmaps.

A range of documents is a bounded unit of work, however usual a pair is.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tristat.llm.batches import ranges, slices, whole_runs
from tristat.llm.doc_bitmaps import RANGE, RANGE_BITS, compress, members
from tristat.workspace import materialize, new_work_dir

# An id pair is one number: the first tokenizer's id, then 22 bits for the second's.
ID_BITS = 22

# Text encoded at once in a task.
SLICE_BYTES = 4 << 20

# Words whose encodings a worker remembers, and how many it encodes in one go.
KNOWN_WORDS = 1 << 19
WORDS_AT_ONCE = 64

# Splits a text into pre-tokens, as byte-level BPE vocabularies of this family do.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space next to a space, or a space at either end.
ODD_SPACES = r"[\pZ\s\x0b\x1c-\x1f\x{85}] | [\pZ\s\x0b\x1c-\x1f\x{85}]|^ | $|\A | \z"

FIGURES = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string()}


def byte_of_sign() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevel:
    """Byte-level BPE from a ``tokenizers`` JSON file, without special tokens."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, special = model["model"]["vocab"], {t["content"] for t in model.get("added_tokens", [])}
        byte = byte_of_sign()
        ranks = {bytes(byte[c] for c in sign): i for sign, i in vocabulary.items() if sign not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        made = [vocabulary[a + b] for a, b in merges]
        before = model.get("pre_tokenizer") or {}
        if made != sorted(made) or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or model.get("normalizer"):
            raise ValueError("not a byte-level BPE whose ids follow its merges")
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[int]:
        return self.encoding.encode_ordinary(" " + " ".join(texts))


class Pieces:
    """A ``sentencepiece`` BPE model, which itself adds the space before a text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        signs = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        if any("▁" in s.lstrip("▁") for s in signs):
            raise ValueError("the model has pieces that go on after a space")
        self.bytes = [
            bytes([int(s[3:5], 16)]) if self.processor.is_byte(i) else s.replace("▁", " ").encode() for i, s in enumerate(signs)
        ]

    def encode(self, texts: list[str]) -> list[int]:
        # The library takes longer for each word the longer its text is.
        parts = [" ".join(texts[i : i + WORDS_AT_ONCE]) for i in range(0, len(texts), WORDS_AT_ONCE)]
        return list(chain.from_iterable(self.processor.encode(parts, num_threads=1)))


@dataclass
class Units:
    """Figures of pieces of text that both tokenizers encode alone."""

    good: np.ndarray  # whether the tokens give back the text
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray  # id pairs of all units, end to end
    written: list[bytes]  # groups as ``a1,a2|b1;``

    @staticmethod
    def joined(parts: list[Units]) -> Units:
        arrays = [np.concatenate([getattr(p, f) for p in parts]) for f in ("good", "n_a", "n_b", "n_groups", "n_links", "links")]
        return Units(*arrays, [w for p in parts for w in p.written])


class Aligner:
    """Both tokenizers of a worker."""

    def __init__(self, a: str, b: bytes):
        self.a, self.b = ByteLevel(a), Pieces(b)
        self.sizes = [np.array([len(x) for x in t.bytes], np.int64) for t in (self.a, self.b)]
        self.known: dict[str, int] = {}
        self.stored = self.units([])
        names = [str(i).encode() for i in range(max(map(len, self.sizes)))]
        # Room for a sign after the last digit.
        self.digits = np.array(names, f"S{len(names[-1]) + 1}").view(np.uint8).reshape(len(names), -1)
        self.n_digits = np.array([len(x) for x in names], np.int64)

    def units(self, texts: list[str]) -> Units:
        """Encode ``texts``, which both tokenizers cut at the space between them."""
        if not texts:
            return Units(np.zeros(0, bool), *[np.zeros(0, np.int64)] * 5, [])
        source = (" " + " ".join(texts)).encode()
        found = [self.a.encode(texts), self.b.encode(texts)]
        good = all(b"".join(map(t.bytes.__getitem__, got)) == source for t, got in zip((self.a, self.b), found))
        ids = [np.array(got, np.int64) for got in found]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        unit_ends = np.cumsum([1 + len(t.encode()) for t in texts])
        if good:
            last = np.zeros((2, len(source) + 1), bool)
            for side in (0, 1):
                last[side, ends[side]] = True
            both = last[0] & last[1]
            good = bool(both[unit_ends].all())
        if not good:
            if len(texts) > 1:
                half = len(texts) // 2
                return Units.joined([self.units(texts[:half]), self.units(texts[half:])])
            return Units(np.zeros(1, bool), *[np.zeros(1, np.int64)] * 4, np.zeros(0, np.int64), [b""])

        closes = [both[e] for e in ends]
        group = [np.cumsum(c) - c for c in closes]
        n_groups = int(closes[0].sum())
        n = [np.bincount(g, minlength=n_groups) for g in group]
        before = [np.cumsum(x) - x for x in n]
        # Every token of one side with every token of the other in its group.
        partners = n[1][group[0]]
        links = (np.repeat(ids[0], partners) << ID_BITS) | ids[1][ranges(before[1][group[0]], partners)]

        # The groups as text: each token's digits and the sign after it.
        place = [np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + (before[0] + n[0])[group[1]]]
        order, sign = np.zeros(len(ids[0]) + len(ids[1]), np.int64), np.full(len(ids[0]) + len(ids[1]), ord(","), np.uint8)
        for side, mark in ((0, "|"), (1, ";")):
            order[place[side]] = ids[side]
            sign[place[side][closes[side]]] = ord(mark)
        signs, width = self.digits[order], self.n_digits[order]
        signs[np.arange(len(order)), width] = sign
        written = signs[np.arange(signs.shape[1]) <= width[:, None]].tobytes()
        written_ends = np.cumsum(width + 1)[place[1][closes[1]]]

        unit = np.searchsorted(unit_ends, ends[0][closes[0]])  # of each group
        last_group = np.flatnonzero(np.append(unit[1:] != unit[:-1], True))

        def per_unit(of_group: np.ndarray) -> np.ndarray:
            return np.bincount(unit, of_group, len(texts)).astype(np.int64)

        cuts = np.concatenate([[0], written_ends[last_group]]).tolist()
        return Units(
            np.ones(len(texts), bool), per_unit(n[0]), per_unit(n[1]), np.bincount(unit, minlength=len(texts)),
            per_unit(n[0] * n[1]), links, [written[x:y] for x, y in zip(cuts[:-1], cuts[1:])],
        )

    def words(self, words: list[str]) -> np.ndarray:
        """Where ``self.stored`` holds each of the distinct ``words``."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.stored = {}, self.units([])
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.stored = Units.joined([self.stored, self.units(new)])
        return np.array([self.known[w] for w in words], np.int64)

    def texts(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """Figures of each text, and text number and id pair of every link."""
        texts = pc.fill_null(texts, "")
        some = pc.greater(pc.binary_length(texts), 0)
        odd = pc.and_(some, pc.match_substring_regex(texts, ODD_SPACES))
        plain = pc.and_not(some, odd)
        # Texts of single spaces between words share their words' encodings.
        words = pc.split_pattern(texts.filter(plain), " ")
        named = words.flatten().dictionary_encode()
        at = self.words(named.dictionary.to_pylist())
        units = Units.joined([self.stored, *[self.units([t]) for t in texts.filter(odd).to_pylist()]])
        plain, odd = (np.flatnonzero(x.to_numpy(zero_copy_only=False)) for x in (plain, odd))
        n_words = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        unit = np.concatenate([at[named.indices.to_numpy()], len(self.stored.good) + np.arange(len(odd))])
        text = np.concatenate([np.repeat(plain, n_words), odd]).astype(np.int64)

        lost = np.bincount(text, ~units.good[unit], len(texts)) > 0
        stays = ~lost[text]
        unit, text = unit[stays], text[stays]
        figures = [np.bincount(text, x[unit], len(texts)).astype(np.int64) for x in (units.n_a, units.n_b, units.n_groups)]
        digests, order = [""] * len(texts), np.argsort(text, kind="stable")
        own = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))]).tolist()
        ordered = unit[order].tolist()
        for i in np.flatnonzero(figures[0]).tolist():
            written = b"".join([units.written[u] for u in ordered[own[i] : own[i + 1]]])
            digests[i] = hashlib.sha256(written[:-1]).hexdigest()
        n_links = units.n_links[unit]
        first = np.cumsum(units.n_links) - units.n_links
        return [*figures, digests], np.repeat(text, n_links), units.links[ranges(first[unit], n_links)]


def postings(documents: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The index of links between document numbers and id pairs.

    Plane 0 holds the documents with a pair, plane i those where bit i - 1 of
    the number of further links is set.
    """
    for part in np.unique(documents >> RANGE_BITS).tolist():
        here = documents >> RANGE_BITS == part
        keys = np.sort((pairs[here] << RANGE_BITS) | (documents[here] & (RANGE - 1)))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        further, keys = np.diff(np.append(starts, len(keys))) - 1, keys[starts]
        on, plane = keys, 0
        while True:
            pair, bitmaps, sizes = compress(on >> RANGE_BITS, on & (RANGE - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair), pa.array(np.full(len(pair), part)), pa.array(np.full(len(pair), plane)), bitmaps, pa.array(sizes)],
                names=["pair", "range", "plane", "bitmap", "n"],
            )
            if not further.any():
                break
            on, further, plane = keys[further & 1 > 0], further >> 1, plane + 1


INDEX = "pair bigint, range bigint, plane bigint, bitmap binary, n bigint"


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """OR-merge the bitmaps of each pair, range and plane, which come sorted so, and count their documents."""
    names = ["pair", "range", "plane"]
    for batch in whole_runs(batches, *names):
        keys = [batch.column(k).to_numpy() for k in names]
        new = np.ones(batch.num_rows, bool)
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        rows, places = members(batch.column("bitmap"))
        held = np.unique(((np.cumsum(new) - 1)[rows] << RANGE_BITS) | places)
        sets, bitmaps, sizes = compress(held >> RANGE_BITS, held & (RANGE - 1))
        first = np.flatnonzero(new)[sets]
        yield pa.RecordBatch.from_arrays([*[pa.array(k[first]) for k in keys], bitmaps, pa.array(sizes)], names=[*names, "bitmap", "n"])


def returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each document's links, from bitmaps sorted by range that carry their pair's count."""
    held: dict[int, np.ndarray] = {}

    def done(part: int) -> pa.RecordBatch:
        sums = held.pop(part)
        places = np.flatnonzero(sums[0])
        columns = [np.full(len(places), part), places, *sums[:, places]]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["range", "place", "n_links", "n_best", "count_sum"])

    for batch in batches:
        part, plane, count = (batch.column(c).to_numpy() for c in ("range", "plane", "n_documents"))
        best = batch.column("best").to_numpy(zero_copy_only=False)
        rows, places = members(batch.column("bitmap"))
        links = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0))
        for own in np.unique(part).tolist():
            here = part[rows] == own
            at, row = places[here], rows[here]
            sums = held.setdefault(own, np.zeros((3, RANGE), np.int64))
            for total, weight in zip(sums, (links, links * best, links * count)):
                np.add.at(total, at, weight[row])
        for own in [p for p in held if p != part[-1]] if len(part) else []:
            yield done(own)
    for own in list(held):
        yield done(own)


@lru_cache(1)
def _aligner(a: str, b: bytes) -> Aligner:
    return Aligner(a, b)


def align(documents: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers correspond, in each document and in the whole corpus.

    ``a_file`` is the JSON file of a byte-level BPE tokenizer, ``b_file`` a
    ``sentencepiece`` BPE model with byte fallback; both are read on the driver.

    The first result has one row per row of ``documents``: ``key``, the numbers
    of tokens ``n_a`` and ``n_b``, groups and links; ``n_best``, the links whose
    pair is in as many documents as any pair of the same first id; ``count_sum``,
    the documents of each link's pair, summed; and ``groups_sha256`` of the
    groups' ids.  The second lists the corpus's pairs: ``a, b, n_documents, n_links``.

    Texts that are null, empty, or not given back by both tokenizers have no
    tokens: their figures are 0 and their digest is empty.  Rows that repeat a
    ``key``, or lack one, are documents of their own.
    """
    spark = documents.sparkSession
    with open(a_file, encoding="utf-8") as f, open(b_file, "rb") as g:
        shared = spark.sparkContext.broadcast((f.read(), g.read()))
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, end in slices(batch.column("text"), SLICE_BYTES):
                figures, of_text, pairs = aligner.texts(batch.column("text").slice(first, end - first))
                numbers = number + np.arange(end - first)
                number += end - first
                columns = {
                    "id": batch.column("id").slice(first, end - first),
                    "range": pa.array(numbers >> RANGE_BITS),
                    "place": pa.array(numbers & (RANGE - 1)),
                    **{name: pa.array(x, kind) for (name, kind), x in zip(FIGURES.items(), figures)},
                }
                yield _filled(columns)
                for part in postings(numbers[of_text], pairs) if len(pairs) else []:
                    yield _filled(dict(zip(part.schema.names, part.columns)))

    fields = {"id": to_arrow_type(rows.schema["id"].dataType), "place": pa.int64(), **FIGURES, "pair": pa.int64(), "range": pa.int64(), "plane": pa.int64(), "bitmap": pa.binary(), "n": pa.int64()}

    def _filled(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        size = len(columns["range"])
        return pa.RecordBatch.from_arrays([columns[n] if n in columns else pa.nulls(size, t) for n, t in fields.items()], names=list(fields))

    work = new_work_dir(spark, "alignment")
    schema = f"id {id_type}, place bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, {INDEX}"
    encoded = materialize(rows.mapInArrow(encode, schema), f"{work}/encoded")

    index = encoded.where("pair is not null").select("pair", "range", "plane", "bitmap", "n")
    index = index.repartition("pair", "range").sortWithinPartitions("pair", "range", "plane")
    index = materialize(index.mapInArrow(merged, INDEX), f"{work}/index")
    links = F.when(F.col("plane") == 0, F.col("n")).otherwise(F.col("n") * F.pow(F.lit(2), F.col("plane") - 1).cast("bigint"))
    counts = index.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("n_documents"), F.sum(links).alias("n_links"))
    pairs = counts.select(
        F.shiftright("pair", ID_BITS).alias("a"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), "pair", "n_documents", "n_links"
    )
    pairs = materialize(pairs, f"{work}/pairs")
    # One row for each id of the first tokenizer at most.
    most = F.broadcast(pairs.groupBy("a").agg(F.max("n_documents").alias("most")))
    scored = pairs.join(most, "a").select("pair", "n_documents", (F.col("n_documents") == F.col("most")).cast("bigint").alias("best"))
    sums = (
        index.join(scored, "pair")
        .select("range", "plane", "bitmap", "n_documents", "best")
        .repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(returned, "range bigint, place bigint, n_links bigint, n_best bigint, count_sum bigint")
    )
    texts = encoded.where("pair is null").join(sums, ["range", "place"], "left")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return texts.select(F.col("id").alias(key), "n_a", "n_b", "n_groups", *zero, "groups_sha256"), pairs.drop("pair")
