"""Token counts against the tokenizer library itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tristat.llm.token_counts import count_tokens

PIECES = ["'", "s", "t", "re", "ve", "ll", "m", "D", "é", "ß", "12", "½", " ", "  ", "\n", "\t", "\xa0", "́", "!", "_", "世界", "\x1c", "　", "😀", " the", " word", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += [None, "", " ", "\n", "'", "'s", " 's", "the " * 20_000, "x" * 5_000]
    # Words of a and b by the parity of a number's bits, and the other way round: equal under any sum of powers modulo 2^64.
    texts += ["".join(two[n.bit_count() % 2] for n in range(4096)) for two in ("ab", "ba")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, N_Tokens string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, path, keep_text=False).collect()}
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    want = {
        i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)
    }
    assert got == want


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id int, text string")
    assert count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
