"""Words of many texts at once, as positions and hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tristat.llm.batches import utf8
from tristat.llm.hashing import running

# Bytes of lower-case words: digits, ASCII letters and all of non-ASCII characters.
IN_WORD = np.zeros(256, bool)
IN_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
IN_WORD[128:] = True


@dataclass
class Words:
    """Words of texts that stand end to end: byte ranges, running hash sums and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    total: np.ndarray
    first: np.ndarray  # one entry more than texts

    @property
    def text(self) -> np.ndarray:
        """Number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: pa.Array) -> Words:
    """Lower-case words of ``texts``; null has none."""
    data, at = utf8(pc.utf8_lower(texts))
    inside = np.append(IN_WORD[data], False)
    before = np.concatenate([[False], inside[:-1]])
    new = np.zeros(len(inside), bool)
    new[at] = True
    starts, ends = np.flatnonzero(inside & (~before | new)), np.flatnonzero(before & (~inside | new))
    return Words(starts, ends, running(data), np.searchsorted(starts, at))
