"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of leaf blocks.  A bidirectional LSTM reads each block's
tag path and words as hashed vectors and decides with the whole page in view
which blocks are the article.  The model is small and trained from scratch, in
seconds and always alike, on pages made up with known answers.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tristat.llm.batches import with_text_columns
from tristat.llm.html_blocks import Block, leaf_blocks
from tristat.llm.layouts import page

FEATURES = 1 << 13
WIDTH = 16  # of a block's vector and of each direction's state
TRAINING_PAGES = 2400
BATCH = 48

# Steps of a padded batch times its pages, at most: bounds a worker's memory.
CELLS = 1 << 15


@lru_cache(1 << 16)
def _path_features(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple({crc32(p.encode()) % (FEATURES // 2) for p in path}) or (0,)


@lru_cache(1 << 18)
def _word_feature(word: str) -> int:
    return FEATURES // 2 + 64 + crc32(word.lower().encode()) % (FEATURES // 2 - 64)


def features(block: Block) -> tuple[list[int], list[float]]:
    """Hashed features of a block and their weights: path, words, size, share of links, final sign."""
    path = _path_features(block.path)
    words = [_word_feature(w) for w in block.text.split(" ")]
    size = FEATURES // 2 + min(15, len(words).bit_length())
    links = FEATURES // 2 + 16 + min(4, 4 * block.linked // max(1, len(block.text)))
    final = FEATURES // 2 + 32 + (block.text[-1] in ".?!")
    return [*path, *words, size, links, final], [*[1.0] * len(path), *[0.5 / len(words)] * len(words), 0.3, 0.3, 0.3]


@dataclass
class Pages:
    """Feature lists of some pages' blocks, padded to one length."""

    index: np.ndarray
    weight: np.ndarray
    starts: np.ndarray  # of each block's features
    step: np.ndarray  # block's place in its page
    page: np.ndarray
    mask: np.ndarray  # steps x pages


def padded(pages: list[list[Block]]) -> Pages:
    each = [features(b) for blocks in pages for b in blocks]
    sizes = [len(i) for i, _ in each]
    mask = np.zeros((max(map(len, pages)), len(pages)), np.float32)
    for k, blocks in enumerate(pages):
        mask[: len(blocks), k] = 1
    return Pages(
        np.array([i for f, _ in each for i in f]),
        np.array([w for _, f in each for w in f], np.float32),
        np.cumsum([0, *sizes])[:-1],
        np.concatenate([np.arange(len(b)) for b in pages]),
        np.repeat(np.arange(len(pages)), [len(b) for b in pages]),
        mask,
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Labeller:
    """Embeddings, two LSTMs over the blocks (forwards and backwards) and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) * 0.3 / shape[0] ** 0.25).astype(np.float32)

        self.w = {"embed": (rng.normal(size=(FEATURES, WIDTH)) * 0.1).astype(np.float32), "out": draw(2 * WIDTH), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.w |= {f"x{d}": draw(WIDTH, 4 * WIDTH), f"h{d}": draw(WIDTH, 4 * WIDTH), f"c{d}": np.zeros(4 * WIDTH, np.float32)}

    def vectors(self, p: Pages) -> np.ndarray:
        x = np.zeros((*p.mask.shape, WIDTH), np.float32)
        x[p.step, p.page] = np.add.reduceat(self.w["embed"][p.index] * p.weight[:, None], p.starts)
        return x

    def run(self, x: np.ndarray, mask: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """States of direction ``d`` at every step; padding leaves them as they are."""
        h = c = np.zeros(x.shape[1:], np.float32)
        out, kept = np.zeros_like(x), []
        inputs = x @ self.w[f"x{d}"] + self.w[f"c{d}"]
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            z = inputs[t] + h @ self.w[f"h{d}"]
            gates, g, m = sigmoid(z[:, : 3 * WIDTH]), np.tanh(z[:, 3 * WIDTH :]), mask[t][:, None]
            i, f, o = gates[:, :WIDTH], gates[:, WIDTH : 2 * WIDTH], gates[:, 2 * WIDTH :]
            new = f * c + i * g
            tanh = np.tanh(new)
            kept.append((t, h, c, i, f, o, g, tanh))
            h, c = m * o * tanh + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out, kept

    def scores(self, p: Pages) -> np.ndarray:
        """Log-odds that each block belongs to the article."""
        x = self.vectors(p)
        states = np.concatenate([self.run(x, p.mask, d)[0] for d in "fb"], axis=2)
        return (states @ self.w["out"] + self.w["bias"])[p.step, p.page]

    def gradients(self, p: Pages, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, by backpropagation through time."""
        x = self.vectors(p)
        runs = {d: self.run(x, p.mask, d) for d in "fb"}
        states = np.concatenate([runs[d][0] for d in "fb"], axis=2)
        error = np.zeros(p.mask.shape, np.float32)
        error[p.step, p.page] = (sigmoid(states @ self.w["out"] + self.w["bias"])[p.step, p.page] - y) / len(y)
        grad = {"out": np.einsum("tb,tbh->h", error, states), "bias": error.sum(keepdims=True)[0]}
        dx = np.zeros_like(x)
        for k, d in enumerate("fb"):
            dz_all = np.zeros((*p.mask.shape, 4 * WIDTH), np.float32)
            dh = dc = np.zeros(x.shape[1:], np.float32)
            grad[f"h{d}"] = np.zeros_like(self.w[f"h{d}"])
            for t, h, c, i, f, o, g, tanh in reversed(runs[d][1]):
                m = p.mask[t][:, None]
                dh = dh + error[t][:, None] * self.w["out"][k * WIDTH : (k + 1) * WIDTH]
                new = m * dh * o * (1 - tanh**2) + m * dc
                dz = np.concatenate([new * g * i * (1 - i), new * c * f * (1 - f), m * dh * tanh * o * (1 - o), new * i * (1 - g**2)], axis=1)
                dz_all[t] = dz
                grad[f"h{d}"] += h.T @ dz
                dh, dc = dz @ self.w[f"h{d}"].T + (1 - m) * dh, new * f + (1 - m) * dc
            grad[f"x{d}"] = np.einsum("tbi,tbj->ij", x, dz_all)
            grad[f"c{d}"] = dz_all.sum(axis=(0, 1))
            dx += dz_all @ self.w[f"x{d}"].T
        grad["embed"] = np.zeros_like(self.w["embed"])
        sizes = np.diff(np.append(p.starts, len(p.index)))
        np.add.at(grad["embed"], p.index, np.repeat(dx[p.step, p.page], sizes, axis=0) * p.weight[:, None])
        return grad


def labelled_page(rng: random.Random) -> tuple[list[Block], list[bool]]:
    """Blocks of a made-up page and which of them are the article."""
    parts = page(rng)
    marked = "".join(re.sub(r">([^<]+)", r">\1" + "\x01", "<i></i>" + html) if good else html for html, good in parts)
    blocks = leaf_blocks(f"<html><body>{marked}</body></html>")
    labels = ["\x01" in b.text for b in blocks]
    for b in blocks:
        b.text = " ".join(b.text.replace("\x01", "").split()) or "."
    return blocks, labels


@lru_cache(1)
def trained(pages: int = TRAINING_PAGES, seed: int = 1) -> Labeller:
    """A labeller fitted with Adam on ``pages`` made-up pages."""
    rng, model = random.Random(seed), Labeller(seed)
    mean = {k: np.zeros_like(v) for k, v in model.w.items()}
    square = {k: np.zeros_like(v) for k, v in model.w.items()}
    steps = pages // BATCH * 3
    examples = [e for e in (labelled_page(rng) for _ in range(pages)) if e[0]]
    for n in range(1, steps + 1):
        chosen = rng.sample(examples, BATCH)
        grad = model.gradients(padded([b for b, _ in chosen]), np.concatenate([y for _, y in chosen]).astype(np.float32))
        rate = 0.02 * min(1, 2 * (1 - n / (steps + 1)))
        for k, g in grad.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model.w[k] -= rate * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-6)
    return model


def main_texts(pages: list[str | None], model: Labeller) -> list[str]:
    """Main text of each page; pages of similar length are labelled together."""
    blocks = [leaf_blocks(p) if p else [] for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]), reverse=True)
    while order:
        many = max(1, CELLS // len(blocks[order[0]]))
        now, order = order[:many], order[many:]
        good = iter((model.scores(padded([blocks[i] for i in now])) > 0).tolist())
        for i in now:
            out[i] = " ".join(b.text for b in blocks[i] if next(good))
    return out


def extract_main_text(pages: DataFrame, html: str = "html", keep_html: bool = True) -> DataFrame:
    """Append ``text``: each page's article without menus, notices, adverts, forms, comments and markup.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.  A null or empty
    page, or one without an article, has the empty text.  An input column called
    ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained())

    def start():
        def compute(values: pa.Array) -> list:
            out: list[str] = []
            for a in range(0, len(values), 256):
                out += main_texts(values.slice(a, 256).to_pylist(), shared.value)
            return [out]

        return compute

    return with_text_columns(pages, html, StructType([StructField("text", StringType())]), start, keep_html)
