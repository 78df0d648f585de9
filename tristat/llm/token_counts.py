"""Token counts of whole texts under a public tokenizer, without tokenizing every word anew.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the
space before it, a number, a run of signs), then encodes each alone, so a
text's count is the sum over its pre-tokens.  Most pre-tokens are repeats:

* a table of frequent pre-tokens with their lengths is broadcast: those in the
  tokenizer's own vocabulary, which was learnt from what is frequent;
* the rest, such as frequent words of this corpus alone, are looked up in a
  cache of fixed size in each Python worker, and only what is new there is
  encoded.

Each task sums lengths where the text lies.  Texts are read once, and nothing is
shuffled.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tristat.llm.batches import slices, with_text_columns
from tristat.llm.hashing import between, running

TABLE_SLOTS = 1 << 18
CACHE_SLOTS = 1 << 21

# Pre-tokens of more characters are encoded, not looked up: texts of some thousand
# characters can be constructed so that their hashes are equal.
LONGEST = 256

SPACE, LETTER, NUMBER, OTHER = range(4)

ADDED = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])


@lru_cache(1)
def kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number or other."""
    out = np.full(0x110000, OTHER, np.uint8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    at = np.array(points)
    text = "".join(map(chr, points))
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, text):
            out[at[found.start() : found.end()]] = kind
    return out


def pre_tokens(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where each pre-token starts in the code points of texts that stand end to end.

    ``texts`` holds the start of every text that isn't empty.  A pre-token is a
    run of letters, of numbers or of other signs, with one space before it; one
    of the endings 's 't 're 've 'm 'll 'd; or white space, less the last
    character when more text follows.
    """
    n = len(codes)
    kind = kinds()[codes]
    start = np.empty(n, bool)
    start[1:] = kind[1:] != kind[:-1]
    start[texts] = True
    first = np.zeros(n + 3, bool)
    first[texts] = True
    first[n:] = True

    after_space = np.flatnonzero(start[1:] & ~first[1:n] & (kind[:-1] == SPACE)) + 1
    start[after_space - 1] = True
    start[after_space[codes[after_space - 1] == 32]] = False

    mark = np.flatnonzero((codes == 39) & start)
    mark = mark[~first[mark + 1]]
    mark = mark[kind[mark + 1] == LETTER]
    if len(mark):
        one, two = codes[mark + 1], np.where(first[mark + 2], 0, codes[np.minimum(mark + 2, n - 1)])
        pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        single = np.isin(one, [ord(c) for c in "stmd"])
        start[mark[single | pair] + 1] = False
        rest = np.concatenate([mark[single] + 2, mark[pair] + 3])
        rest = rest[~first[rest]]
        start[rest[kind[rest] == LETTER]] = True
    return np.flatnonzero(start)


class Pieces:
    """The pre-tokens of a slice of texts: their hashes, strings and texts."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "")
        self.text = "".join(texts.to_pylist())
        codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        self.bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
        if len(codes):
            filled = self.bounds[:-1][np.diff(self.bounds) > 0]
            self.starts = pre_tokens(codes, filled)
            self.ends = np.append(self.starts[1:], len(codes))
            self.hashes = between(running(codes), self.starts, self.ends)
        else:
            self.starts = self.ends = np.zeros(0, np.int64)
            self.hashes = np.zeros(0, np.uint64)

    def strings(self, which: np.ndarray) -> list[str]:
        return [self.text[a:b] for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]

    def sums(self, lengths: np.ndarray) -> np.ndarray:
        """Sum of ``lengths`` over each text's pre-tokens."""
        total = np.concatenate([[0], np.cumsum(lengths)])
        return np.diff(total[np.searchsorted(self.starts, self.bounds)])


class LengthTable:
    """Lengths by hash in fixed arrays; an entry takes the place of another of the same slot."""

    def __init__(self, slots: int):
        self.keys, self.lengths = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Lengths, 0 where unknown (no pre-token has length 0)."""
        slot = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        return np.where(self.keys[slot] == hashes, self.lengths[slot], 0)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        slot = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        self.keys[slot] = hashes
        # Of several entries for one slot the last stands; store its own length.
        stays = self.keys[slot] == hashes
        self.lengths[slot[stays]] = lengths[stays]


@lru_cache(2)
def _worker_state(definition: str) -> tuple[Tokenizer, LengthTable]:
    return Tokenizer.from_str(definition), LengthTable(CACHE_SLOTS)


def encoded_lengths(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    return np.array([len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], np.int32)


def frequent_lengths(tokenizer: Tokenizer) -> LengthTable:
    """Lengths of all whole strings in the vocabulary; where two share a slot, that of the lower id stays."""
    table, decoder = LengthTable(TABLE_SLOTS), ByteLevel()
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    pieces = [decoder.decode([p]) for p in sorted(vocabulary, key=vocabulary.get, reverse=True)]
    pieces = [p for p in pieces if p and "\ufffd" not in p and len(p) <= LONGEST]
    if pieces:
        ends = np.cumsum([len(p) for p in pieces])
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        table.put(between(running(codes), np.append(0, ends[:-1]), ends), encoded_lengths(tokenizer, pieces))
    return table


def splits_like_gpt2(definition: dict) -> bool:
    """Whether the tokenizer encodes the pre-tokens found by ``pre_tokens`` one by one."""
    before = definition.get("pre_tokenizer") or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in definition.get("added_tokens", []))
    return bool(
        before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        and not definition.get("normalizer") and plain
    )


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer's JSON, without truncation and padding."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return json.dumps(json.load(f) | {"truncation": None, "padding": None})


def count_tokens(documents: DataFrame, tokenizer_file: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``tokenizer_file`` is the JSON file of a ``tokenizers`` tokenizer, read on
    the driver and broadcast.  Counts equal the library's own without begin, end
    or other added tokens; special strings inside a text count as the library
    reads them by default.  Tokenizers other than byte-level BPE encode every
    whole text.  Null counts as the empty text, which has no tokens.
    """
    definition = read_definition(tokenizer_file)
    parsed = json.loads(definition)
    special = [t["content"] for t in parsed.get("added_tokens", [])]
    by_piece = splits_like_gpt2(parsed)
    table = frequent_lengths(Tokenizer.from_str(definition)) if by_piece else LengthTable(1)
    shared = documents.sparkSession.sparkContext.broadcast((definition, table.keys, table.lengths))

    def start():
        own, known = shared.value[0], LengthTable(1)
        known.keys, known.lengths = shared.value[1:]
        tokenizer, cache = _worker_state(own)

        def lengths(pieces: Pieces) -> np.ndarray:
            out = known.get(pieces.hashes)
            long = np.flatnonzero(pieces.ends - pieces.starts > LONGEST)
            if len(long):
                strings = pieces.strings(long)
                distinct = list(dict.fromkeys(strings))
                each = dict(zip(distinct, encoded_lengths(tokenizer, distinct).tolist()))
                out[long] = [each[s] for s in strings]
            rest = np.flatnonzero(out == 0)
            out[rest] = cache.get(pieces.hashes[rest])
            rest = rest[out[rest] == 0]
            if len(rest):
                new, at, back = np.unique(pieces.hashes[rest], return_index=True, return_inverse=True)
                fresh = encoded_lengths(tokenizer, pieces.strings(rest[at]))
                cache.put(new, fresh)
                out[rest] = fresh[back]
            return out

        def compute(texts: pa.Array) -> list:
            counts = np.zeros(len(texts), np.int64)
            if by_piece:
                for a, b in slices(texts):
                    pieces = Pieces(texts.slice(a, b - a))
                    counts[a:b] = pieces.sums(lengths(pieces))
            whole = np.full(len(texts), not by_piece)
            for token in special if by_piece else []:
                whole |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(whole).tolist():
                counts[i] = encoded_lengths(tokenizer, [texts[i].as_py() or ""])[0]
            return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), counts]

        return compute

    return with_text_columns(documents, text, ADDED, start, keep_text)
